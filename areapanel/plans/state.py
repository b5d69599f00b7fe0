"""The state study: suicide rate against unemployment, per state and year.

Sources are the state cause-of-death table (long), the state population
table (wide) and the state unemployment table (wide). The long panels are
joined on (area, period) with exact names: a spelling that differs between
sources drops out silently, by design, and the diagnostics in
``areapanel.plans.quality`` list those names.

All periods live in one long DataFrame and are processed by one plan; no
step loops over years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions import (
    parse_decimal,
    parse_grouped_whole,
    parse_whole,
    rate_percent,
    ratio_percent,
    rescale_area_code,
    title_case,
)
from areapanel.operators import bivariate_class, pair_periods, unpivot_periods
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow

EVENT_CAUSE = "Suicide"

LEVEL_COLUMNS = [
    "area", "area_code", "period", "population", "events", "rate_percent",
    "covariate_percent", "ratio_percent", "bimode",
]
CHANGE_COLUMNS = [
    "area", "area_code", "period_from", "period_to", "population_from", "population_to",
    "events_from", "events_to", "rate_percent_diff", "covariate_percent_diff", "bimode",
]


def unemployment_panel(unemployment: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """One covariate row per state row and window year.

    ``area`` is the state name in title case, so the publisher's letter case
    does not matter; a cell that is not a plain number becomes NULL.
    """
    return unpivot_periods(
        unemployment,
        [title_case("state").alias("area")],
        lambda y: f"annual_{y}",
        window.periods,
        "covariate_percent",
        parse_decimal,
    )


def population_panel(population: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                     match_names: bool = False) -> DataFrame:
    """One population row per state row and window year, with the state code.

    The name is kept exactly as published, or title-cased like that of the
    other sources with ``match_names``. ``area_code`` is ``state_fips``
    without its three trailing county digits.
    """
    out = unpivot_periods(
        population,
        [(title_case("state_name") if match_names else F.col("state_name")).alias("area"), rescale_area_code("state_fips").alias("area_code")],
        lambda y: f"pop_{y}",
        window.periods,
        "population",
        parse_whole,
    )
    return out.select("area", "area_code", "period", "population")


def _event_rows(cause_deaths: DataFrame, window: StudyWindow, cause: str | None) -> DataFrame:
    rows = cause_deaths.filter(F.col("year").between(window.first, window.last))
    if cause is not None:
        rows = rows.filter(F.col("cause_name") == F.lit(cause))
    # Exact repeated rows of the publisher's file count once.
    return rows.dropDuplicates().withColumn("events", parse_grouped_whole("deaths"))


def event_panel(cause_deaths: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                cause: str | None = EVENT_CAUSE) -> DataFrame:
    """Death counts of one cause (or every cause, with a ``cause`` column).

    Rows whose count does not parse are left out here and reported by
    :func:`event_rejects`.
    """
    rows = _event_rows(cause_deaths, window, cause).filter(F.col("events").isNotNull())
    cols = [title_case("state").alias("area"), F.col("year").alias("period"), "events"]
    if cause is None:
        cols = [F.col("cause_name").alias("cause")] + cols
    return rows.select(*cols)


def event_rejects(cause_deaths: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                  cause: str | None = EVENT_CAUSE) -> DataFrame:
    """Quarantine: kept death rows whose count is missing or not a whole number."""
    rows = _event_rows(cause_deaths, window, cause).filter(F.col("events").isNull())
    reason = F.when(F.col("deaths").isNull(), F.lit("deaths is null")).otherwise(
        F.lit("deaths is not a whole number")
    )
    return rows.select("year", "cause_113_name", "cause_name", "state", "deaths",
                       "age_adjusted_rate", reason.alias("reason"))


def suicide_rates(events: DataFrame, population: DataFrame) -> DataFrame:
    """Deaths per 100 people: events joined to population on (area, period)."""
    extra = [c for c in events.columns if c not in ("area", "period", "events")]
    joined = events.join(population, ["area", "period"], "inner")
    return joined.select(
        *extra, "area", "area_code", "period", "population", "events",
        rate_percent("events", "population").alias("rate_percent"),
    )


def levels(rates: DataFrame, covariate: DataFrame, k: int = 3, strategy: str = "window") -> DataFrame:
    """Rates joined to the covariate, with ratio and the k x k bivariate class.

    Classes rank every joined row of a period (and of a cause, when present)
    by covariate and by rate; ties go by area and then the other measure.
    """
    extra = [c for c in rates.columns if c == "cause"]
    joined = rates.join(covariate, ["area", "period"], "inner").withColumn(
        "ratio_percent", ratio_percent("rate_percent", "covariate_percent")
    )
    classed = bivariate_class(
        joined, "covariate_percent", "rate_percent", by=[*extra, "period"], tie_break=["area"],
        k=k, other_measure_breaks_ties=True, strategy=strategy,
    )
    return classed.select(*extra, *LEVEL_COLUMNS)


def changes(level_rows: DataFrame, k: int = 3, strategy: str = "window") -> DataFrame:
    """Differences between each state's adjacent years, with their own class.

    A state needs rows in both years; the code comes from the earlier year.
    """
    p = pair_periods(
        level_rows, "area",
        ["area_code", "population", "events", "rate_percent", "covariate_percent"],
    )
    diff = p.select(
        F.col("area_a").alias("area"),
        F.col("area_code_a").alias("area_code"),
        F.col("period_a").alias("period_from"),
        F.col("period_b").alias("period_to"),
        F.col("population_a").alias("population_from"),
        F.col("population_b").alias("population_to"),
        F.col("events_a").alias("events_from"),
        F.col("events_b").alias("events_to"),
        (F.col("rate_percent_b") - F.col("rate_percent_a")).alias("rate_percent_diff"),
        (F.col("covariate_percent_b") - F.col("covariate_percent_a")).alias("covariate_percent_diff"),
    )
    classed = bivariate_class(
        diff, "covariate_percent_diff", "rate_percent_diff", by=["period_from"], tie_break=["area"],
        k=k, other_measure_breaks_ties=True, strategy=strategy,
    )
    return classed.select(*CHANGE_COLUMNS)


def window_change(level_rows: DataFrame, window: StudyWindow = DEFAULT_WINDOW, k: int = 3) -> DataFrame:
    """Differences between each state's first and last window year, classed together.

    Intermediate years may be missing; only both end years are needed.
    """
    p = pair_periods(
        level_rows, "area",
        ["area_code", "population", "events", "rate_percent", "covariate_percent"],
        gap=window.last - window.first, first_period=window.first,
    )
    diff = p.select(
        F.col("area_a").alias("area"),
        F.col("area_code_a").alias("area_code"),
        F.col("period_a").alias("period_from"),
        F.col("period_b").alias("period_to"),
        F.col("population_a").alias("population_from"),
        F.col("population_b").alias("population_to"),
        F.col("events_a").alias("events_from"),
        F.col("events_b").alias("events_to"),
        (F.col("rate_percent_b") - F.col("rate_percent_a")).alias("rate_percent_diff"),
        (F.col("covariate_percent_b") - F.col("covariate_percent_a")).alias("covariate_percent_diff"),
    )
    classed = bivariate_class(
        diff, "covariate_percent_diff", "rate_percent_diff", by=["period_from"], tie_break=["area"],
        k=k, other_measure_breaks_ties=True,
    )
    return classed.select(*CHANGE_COLUMNS)


def state_study(cause_deaths: DataFrame, population: DataFrame, unemployment: DataFrame,
                window: StudyWindow = DEFAULT_WINDOW, k: int = 3, cause: str | None = EVENT_CAUSE,
                match_names: bool = False) -> DataFrame:
    """Level rows of the state study from the three raw state tables.

    With ``match_names``, letter case never keeps a state's sources apart.
    """
    rates = suicide_rates(event_panel(cause_deaths, window, cause), population_panel(population, window, match_names))
    return levels(rates, unemployment_panel(unemployment, window), k=k)


def year_columns_of_changes(change_rows: DataFrame, period_from: int) -> DataFrame:
    """One adjacent pair in a per-pair table layout, two-digit years in column names."""
    a, b = f"{period_from % 100:02d}", f"{(period_from + 1) % 100:02d}"
    rows = change_rows.filter(F.col("period_from") == period_from)
    return rows.select(
        F.col("area").alias("state"),
        F.col("area_code").alias("fips"),
        F.col("population_from").alias(f"population_{a}"),
        F.col("population_to").alias(f"population_{b}"),
        F.col("events_from").alias(f"suicides_{a}"),
        F.col("events_to").alias(f"suicides_{b}"),
        F.col("rate_percent_diff").alias("suicide_percent_diff"),
        F.col("covariate_percent_diff").alias("unemployment_percent_diff"),
        "bimode",
    )
