"""Declared schemas of the raw input tables and their readers.

Each raw table is read with an explicit schema rather than an inferred one,
so a publisher that changes a column type fails loudly at the scan instead of
silently changing results downstream. Cells that need parsing stay strings
here; the ``areapanel.functions`` parsers turn them into numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.operators.reshape import keep_columns, require_columns
from areapanel.sources.csv import read_csv

FIRST_POPULATION_YEAR = 2000
LAST_POPULATION_YEAR = 2019
FIRST_UNEMPLOYMENT_YEAR = 2005
LAST_UNEMPLOYMENT_YEAR = 2019


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    # State deaths by cause and year, long form.
    "cause_deaths": T.StructType(
        [T.StructField("year", T.IntegerType())]
        + _strings(["cause_113_name", "cause_name", "state", "deaths", "age_adjusted_rate"])
    ),
    # State population, one column per year.
    "state_population": T.StructType(
        [T.StructField("state_name", T.StringType()), T.StructField("state_fips", T.LongType())]
        + _strings([f"pop_{y}" for y in range(FIRST_POPULATION_YEAR, LAST_POPULATION_YEAR + 1)])
    ),
    # State unemployment rate, one column per year.
    "state_unemployment": T.StructType(
        _strings(["state"])
        + _strings([f"annual_{y}" for y in range(FIRST_UNEMPLOYMENT_YEAR, LAST_UNEMPLOYMENT_YEAR + 1)])
    ),
    # County death extracts, as loaded file by file.
    "county_deaths": T.StructType(
        _strings(["state", "state_code", "county", "county_code"])
        + [T.StructField("year", T.IntegerType())]
        + _strings(["injury_intent", "deaths", "population", "crude_rate", "notes"])
        + [
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("source_file", T.StringType()),
        ]
    ),
    # County unemployment rate, one column per year.
    "county_unemployment": T.StructType(
        _strings(["county", "state_abbr"])
        + _strings([f"annual_{y}" for y in range(FIRST_UNEMPLOYMENT_YEAR, LAST_UNEMPLOYMENT_YEAR + 1)])
    ),
    # State polygons as WKB.
    "state_boundaries": T.StructType(
        [
            T.StructField("ogc_fid", T.LongType()),
            T.StructField("geometry", T.BinaryType()),
            T.StructField("fid", T.LongType()),
            T.StructField("state_name", T.StringType()),
        ]
    ),
    # County polygons as WKB, with census attributes.
    "county_boundaries": T.StructType(
        [T.StructField("ogc_fid", T.LongType()), T.StructField("geometry", T.BinaryType())]
        + _strings(
            [
                "statefp20",
                "countyfp20",
                "countyns20",
                "geoid20",
                "name20",
                "namelsad20",
                "lsad20",
                "classfp20",
                "mtfcc20",
                "csafp20",
                "cbsafp20",
                "metdivfp20",
                "funcstat20",
            ]
        )
        + [T.StructField("aland20", T.LongType()), T.StructField("awater20", T.LongType())]
        + _strings(["intptlat20", "intptlon20"])
    ),
    # Geometry catalog: one row per table holding geometry.
    "geometry_columns": T.StructType(
        [
            T.StructField("f_table_name", T.StringType()),
            T.StructField("f_geometry_column", T.StringType()),
            T.StructField("geometry_type", T.IntegerType()),
            T.StructField("coord_dimension", T.IntegerType()),
            T.StructField("srid", T.IntegerType()),
            T.StructField("geometry_format", T.StringType()),
        ]
    ),
}

STATISTICS = ("cause_deaths", "state_population", "state_unemployment", "county_deaths", "county_unemployment")

BOUNDARY_COLUMNS = {
    "state_boundaries": [f.name for f in SCHEMAS["state_boundaries"].fields],
    "county_boundaries": [f.name for f in SCHEMAS["county_boundaries"].fields],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    The declared types are applied to the declared columns the files
    actually hold (a type that differs fails at the scan). A declared column
    the files lack is left out rather than read as NULLs, so a job that
    needs it, such as a study year's column, fails instead of returning an
    empty result. Only the Parquet footers are read to learn the columns;
    column pruning and filter pushdown apply to whatever the caller selects
    and filters afterwards.
    """
    path = table_path(data_dir, name)
    present = set(spark.read.parquet(path).columns)
    fields = [f for f in SCHEMAS[name].fields if f.name in present]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_csv_table(spark: SparkSession, data_dir: str, name: str, multi_line: bool = True) -> DataFrame:
    """Read one raw table from a publisher's CSV files, ``<name>.csv`` in the data folder.

    Columns may come in any order and others are ignored, but every declared
    one must be there. An empty cell is NULL; a cell that does not fit its
    declared type fails. Without ``multi_line``, cells hold no line breaks and large files are split.
    """
    rows = read_csv(spark, os.path.join(data_dir, f"{name}.csv"), multi_line=multi_line)
    fields = SCHEMAS[name].fields
    require_columns(rows, [f.name for f in fields], f"{name}.csv")
    rows = keep_columns(rows, [f.name for f in fields])
    return rows.select(*(F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in fields))


class Tables:
    """Lazy accessors for the raw tables of one data folder.

    With ``csv``, the five statistics tables are read from the publishers' CSV
    files; boundaries and their catalog hold binary shapes and stay Parquet. A
    CSV file is read by one task, unless ``multi_line`` is False: its cells then hold no line breaks.
    """

    def __init__(self, spark: SparkSession, data_dir: str, csv: bool = False, multi_line: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.csv = csv
        self.multi_line = multi_line

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if self.csv and name in STATISTICS:
            return read_csv_table(self.spark, self.data_dir, name, self.multi_line)
        return read_table(self.spark, self.data_dir, name)
