"""Boundary joins and the geometry catalog of map layers.

Geometry is carried as opaque WKB bytes and never decoded. Boundaries are
attached last, after all ranking, so polygons never travel through the
window shuffles, and an area without a polygon cannot change the classes of
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The pattern that marks a catalog entry or layer as a study map layer:
# word characters, then '_geo_', then digits, anywhere in the name.
GEO_LAYER_PATTERN = r"\w+_geo_\d+"

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("f_table_name", T.StringType()),
        T.StructField("f_geometry_column", T.StringType()),
        T.StructField("geometry_type", T.IntegerType()),
        T.StructField("coord_dimension", T.IntegerType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("geometry_format", T.StringType()),
    ]
)

MULTIPOLYGON = 6
WGS84 = 4326


def attach_boundaries(panel: DataFrame, boundaries: DataFrame, panel_key: str, boundary_key: str,
                      boundary_columns: Sequence[str]) -> DataFrame:
    """Inner-join panel rows to boundary rows on equal keys.

    Spark picks the join: a broadcast hash join when adaptive execution
    measures the boundary side under the broadcast threshold, otherwise a
    sort-merge join, so a large polygon table is never forced into memory.
    """
    b = boundaries.select(*boundary_columns, F.col(boundary_key).alias("_bkey"))
    return panel.join(b, panel[panel_key] == b["_bkey"], "inner").drop("_bkey")


def inherit_catalog(catalog: DataFrame, drop_table: str) -> DataFrame:
    """Catalog rows except the given boundary table's own; NULL names are kept."""
    return catalog.filter(~F.col("f_table_name").eqNullSafe(F.lit(drop_table)))


def register_layers(spark: SparkSession, catalog: DataFrame, layer_names: Sequence[str],
                    srid: int = WGS84) -> DataFrame:
    """Append one catalog entry per layer name: WKB MultiPolygons in 2-D."""
    rows = [(n, "GEOMETRY", MULTIPOLYGON, 2, srid, "WKB") for n in layer_names]
    added = spark.createDataFrame(rows, CATALOG_SCHEMA)
    return catalog.select(*CATALOG_SCHEMA.names).unionByName(added)


def select_geo_layers(df: DataFrame, name_col: str = "f_table_name") -> DataFrame:
    """Rows whose name marks a study map layer; NULL names are not kept."""
    return df.filter(F.col(name_col).rlike(GEO_LAYER_PATTERN))


def level_layer_names(prefix: str, periods: Sequence[int]) -> list[str]:
    return [f"{prefix}_geo_{p % 100:02d}" for p in periods]


def change_layer_names(prefix: str, periods: Sequence[int]) -> list[str]:
    periods = list(periods)
    return [f"{prefix}_diff_geo_{a % 100:02d}_{b % 100:02d}" for a, b in zip(periods, periods[1:])]
