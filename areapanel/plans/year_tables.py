"""The studies as one table per year or pair of years, with the year in names.

This is the layout that the state and county studies were first published in;
maps and notebooks made for it expect exactly these tables and columns.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.operators import period_suffixed_view
from areapanel.plans.county import EVENT_INTENT
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow
from areapanel.sources import read_table_back, write_table

STATE = [("area", "state"), ("area_code", "fips")]
CHANGES = [("rate_percent_diff", "suicide_percent_diff"), ("covariate_percent_diff", "unemployment_percent_diff"), ("bimode", "bimode")]
DICTIONARY = "table_name string, column_name string, position int, rows long, filled long, lowest double, highest double"

#: Per panel: name of its tables and their columns, given the two-digit year, or both years of a pair.
YEAR_LAYOUTS: dict[str, tuple[str, Callable[[str], list[tuple[str, str]]]]] = {
    "state_unemployment": ("state_unemployment", lambda y: [("area", "state"), ("covariate_percent", f"unemployment_percent_20{y}")]),
    "state_population": ("pop_state", lambda y: [*STATE, ("population", f"population_20{y}")]),
    "state_suicides": ("suicide_state", lambda y: [("period", "year"), ("area", "state"), ("events", "deaths")]),
    "state_rates": ("state_pop_suicides", lambda y: [
        *STATE, ("population", f"population_20{y}"), ("events", "suicides"), ("rate_percent", "suicide_percent")]),
    "state_levels": ("state_suicide_unemployment", lambda y: [
        *STATE, ("population", "population"), ("events", "suicides"), ("rate_percent", "suicide_percent"),
        ("covariate_percent", "unemployment_percent"), ("ratio_percent", "suicide_unemployment_ratio_percent"), ("bimode", "bimode")]),
    "county_levels": ("county_suicide_unemployment", lambda y: [
        ("area", "county"), ("area_code", "geoid20"), ("period", "year"), ("injury_intent", "injury_intent"),
        ("events", f"suicides_{y}"), ("population", f"population_{y}"), ("covariate_percent", f"unemployment_percent_{y}"),
        ("rate_percent", f"suicide_percent_{y}"), ("bimode", "bimode")]),
}
PAIR_LAYOUTS: dict[str, tuple[str, Callable[[str, str], list[tuple[str, str]]]]] = {
    "state_changes": ("state_suicide_unemployment_diff", lambda a, b: [
        *STATE, ("population_from", f"population_{a}"), ("population_to", f"population_{b}"),
        ("events_from", f"suicides_{a}"), ("events_to", f"suicides_{b}"), *CHANGES]),
    "county_changes": ("county_suicide_unemployment_diff", lambda a, b: [
        ("area", "county"), ("area_code", "geoid20"), ("events_from", f"suicides_{a}"), ("events_to", f"suicides_{b}"), *CHANGES]),
}


def year_tables(panels: dict[str, DataFrame], window: StudyWindow = DEFAULT_WINDOW) -> dict[str, DataFrame]:
    """Every table of the layouts by its name, from the panels that the layouts name."""
    short = lambda year: f"{year % 100:02d}"
    tables = {}
    for panel, (name, columns) in YEAR_LAYOUTS.items():
        rows = panels[panel].withColumn("injury_intent", F.lit(EVENT_INTENT))
        for y in window.periods:
            tables[f"{name}_{short(y)}"] = period_suffixed_view(rows.where(F.col("period") == y), columns(short(y)))
    for panel, (name, columns) in PAIR_LAYOUTS.items():
        for a, b in window.pairs:
            rows = panels[panel].where(F.col("period_from") == a)
            tables[f"{name}_{short(a)}_{short(b)}"] = period_suffixed_view(rows, columns(short(a), short(b)))
    return tables


def _described(name: str, table: DataFrame) -> list[tuple]:
    """A dictionary entry per column, from one pass over the table."""
    number = lambda c: F.lit(None).cast("double") if isinstance(table.schema[c].dataType, T.StringType) else F.col(c).cast("double")
    found = table.agg(
        F.count(F.lit(1)), *(f(x) for c in table.columns for f, x in ((F.count, F.col(c)), (F.min, number(c)), (F.max, number(c))))
    ).first()
    return [(name, c, i + 1, found[0], *found[3 * i + 1:3 * i + 4]) for i, c in enumerate(table.columns)]


def publish(panels: dict[str, DataFrame], out_dir: str, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Write every table under ``out_dir``; return the data dictionary, one row per table and column."""

    def write(item: tuple[str, DataFrame]) -> list[tuple]:
        name, table = item
        write_table(table, f"{out_dir}/{name}")
        return _described(name, read_table_back(table.sparkSession, f"{out_dir}/{name}", table.columns, schema=table.schema))

    # The tables are small and independent, so they are written as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        entries = [e for found in pool.map(write, year_tables(panels, window).items()) for e in found]
    return next(iter(panels.values())).sparkSession.createDataFrame(entries, DICTIONARY)
