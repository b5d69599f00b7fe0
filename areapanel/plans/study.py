"""Running both studies end to end and storing every output.

Each intermediate that several outputs share (level panels, current county
counts) is written once and read back, which cuts the lineage: later steps
read stored files instead of recomputing the raw-table plan, and a lost
executor costs only the tasks of the current step. Every write replaces its
whole dataset, so a rerun or a restart after a stop ends with exactly the
outputs of one uninterrupted run.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.operators import change_layer_names, level_layer_names
from areapanel.plans import county, layers, quality, state
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow
from areapanel.session import shared_dir
from areapanel.sources import overwrite_partitions, read_table_back, write_table

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("geography", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("period_from", T.IntegerType()),
        T.StructField("period_to", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class StudyPaths:
    """Where a study run stores its outputs, all under one root folder."""

    root: str

    def __getattr__(self, name: str) -> str:
        return os.path.join(self.root, name)


def store(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a dataset and return it read back with the same schema and column order."""
    write_table(df, path, partition_by)
    return read_table_back(spark, path, df.columns, schema=df.schema)


def expected_layers(spark: SparkSession, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per layer the window defines for both studies."""
    rows = []
    for geography, prefix in (("state", layers.STATE_PREFIX), ("county", layers.COUNTY_PREFIX)):
        for name, y in zip(level_layer_names(prefix, window.periods), window.periods):
            rows.append((name, geography, "level", y, y))
        for name, (a, b) in zip(change_layer_names(prefix, window.periods), window.pairs):
            rows.append((name, geography, "change", a, b))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def run_full_study(spark: SparkSession, tables, out_dir: str,
                   window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Build and store both studies from the raw tables; report rows per layer.

    ``tables`` exposes the raw tables as attributes (see
    ``areapanel.sources.Tables``). Outputs under ``out_dir``:
    ``state_levels`` and ``county_levels`` (partitioned by period),
    ``state_changes`` and ``county_changes`` (by period_from),
    ``county_current_counts`` (by period), four layer datasets and
    ``styled_layers`` (by layer), two layer catalogs, and quarantine tables
    of rejected source rows.
    """
    p = StudyPaths(out_dir)

    def side_outputs() -> None:
        # Quarantines of rows that cannot serve as counts, and the layer catalogs.
        write_table(state.event_rejects(tables.cause_deaths, window), p.quarantine_state_deaths)
        write_table(quality.extract_rejects(tables.county_deaths), p.quarantine_county_extracts)
        write_table(county.excluded_row_counts(tables.county_deaths), p.county_excluded_rows)
        write_table(layers.layer_catalog(spark, tables.geometry_columns, "state_boundaries",
                                         layers.STATE_PREFIX, window), p.state_geometry_columns)
        write_table(layers.layer_catalog(spark, tables.geometry_columns, "county_boundaries",
                                         layers.COUNTY_PREFIX, window), p.county_geometry_columns)

    def state_study() -> dict[str, DataFrame]:
        s_levels = store(spark, state.state_study(tables.cause_deaths, tables.state_population,
                                                   tables.state_unemployment, window=window),
                          p.state_levels, ["period"])
        s_changes = store(spark, state.changes(s_levels), p.state_changes, ["period_from"])
        return {
            "state_level_layers": store(spark, layers.state_level_layers(s_levels, tables.state_boundaries),
                                        p.state_level_layers, ["layer"]),
            "state_change_layers": store(spark, layers.state_change_layers(s_changes, tables.state_boundaries),
                                         p.state_change_layers, ["layer"]),
        }

    def county_study() -> dict[str, DataFrame]:
        current = store(spark, county.current_counts(county.extract_rows(tables.county_deaths, repeats=True)),
                         p.county_current_counts, ["period"])
        c_levels = store(spark, county.levels(current, county.unemployment_panel(tables.county_unemployment,
                                                                                   window), window=window),
                          p.county_levels, ["period"])
        c_changes = store(spark, county.changes(c_levels), p.county_changes, ["period_from"])
        drawn = layers.drawn_counties(c_levels, c_changes, tables.county_boundaries).persist(StorageLevel.DISK_ONLY)
        level_layers, change_layers = layers.layers_of_counties(drawn)
        stored = {
            "county_level_layers": store(spark, level_layers, p.county_level_layers, ["layer"]),
            "county_change_layers": store(spark, change_layers, p.county_change_layers, ["layer"]),
        }
        drawn.unpersist()
        return stored

    # The three branches share no outputs, so they run as concurrent Spark
    # jobs: the small state and side jobs fill executors the county jobs
    # leave idle. The checkpoint folder is resolved first, once.
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=3) as pool:
        side = pool.submit(side_outputs)
        state_layers = pool.submit(state_study)
        county_layers = pool.submit(county_study)
        stored = {**state_layers.result(), **county_layers.result()}
        side.result()

    write_table(layers.styled_union(*stored.values()), p.styled_layers, ["layer"])

    counts = None
    for df in stored.values():
        c = df.groupBy("layer").agg(F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    report = expected_layers(spark, window).join(counts, "layer", "left")
    return report.select(
        "layer", "geography", "kind", "period_from", "period_to",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def store_state_panels(spark: SparkSession, tables, out_dir: str,
                       window: StudyWindow = DEFAULT_WINDOW) -> StudyPaths:
    """Store the state level and change panels, partitioned by period."""
    p = StudyPaths(out_dir)
    s_levels = store(spark, state.state_study(tables.cause_deaths, tables.state_population,
                                               tables.state_unemployment, window=window),
                      p.state_levels, ["period"])
    write_table(state.changes(s_levels), p.state_changes, ["period_from"])
    return p


def store_level_rows(spark: SparkSession, tables, out_dir: str, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Store the level and change panels of both studies; return all level rows in one layout."""
    p = store_state_panels(spark, tables, out_dir, window)
    s_levels = read_table_back(spark, p.state_levels, state.LEVEL_COLUMNS)
    current = county.current_counts(county.study_rows(county.extract_rows(tables.county_deaths, repeats=True), window))
    c_levels = store(spark, county.levels(current, county.unemployment_panel(tables.county_unemployment, window), window=window),
                     p.county_levels, ["period"])
    write_table(county.changes(c_levels), p.county_changes, ["period_from"])
    layout = lambda rows, geography: rows.select(
        F.lit(geography).alias("geography"), "area", F.col("area_code").cast("string").alias("area_code"), "period",
        "population", "events", "rate_percent", "covariate_percent", "bimode",
    )
    return layout(s_levels, "state").union(layout(c_levels, "county"))


def rerun_state_period(spark: SparkSession, tables, out_dir: str, period: int,
                       window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Recompute one year of the stored state panels after its sources changed.

    Classes rank within a year, so the year's level rows need only that
    year's source columns. The change rows of the pairs that include the
    year are rebuilt from the stored levels of the neighbouring years.
    Only those partitions are overwritten, and emptied if the sources have no
    rows left for them; every other partition keeps its stored files. Returns the stored level table after the rerun.
    """
    if not window.first <= period <= window.last:
        raise ValueError(f"{period} is outside the study window")
    p = StudyPaths(out_dir)
    one_year = StudyWindow(period, period)
    new_levels = state.state_study(tables.cause_deaths, tables.state_population, tables.state_unemployment,
                                   window=one_year)
    level_schema = new_levels.schema
    overwrite_partitions(new_levels, p.state_levels, ["period"], [(period,)])

    lo, hi = max(window.first, period - 1), min(window.last, period + 1)
    stored = read_table_back(spark, p.state_levels, state.LEVEL_COLUMNS, schema=level_schema).filter(
        F.col("period").between(lo, hi)
    )
    pairs = state.changes(stored).filter(F.col("period_from").between(lo, hi - 1))
    overwrite_partitions(pairs, p.state_changes, ["period_from"], [(y,) for y in range(lo, hi)])
    return read_table_back(spark, p.state_levels, state.LEVEL_COLUMNS, schema=level_schema)


def export_roundtrip(spark: SparkSession, layer_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write layer rows as a dataset partitioned by layer and read them back."""
    return store(spark, layer_rows, out_dir, ["layer"])
