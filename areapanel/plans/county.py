"""The county study: suicide rate against unemployment, per county and year.

County deaths arrive as extract files loaded over many years: each file has
data rows, per-county subtotal rows and footer notes; later files revise or
add rows (``_rev`` and ``_late`` files). The study first reads the data rows
with a declared schema, keeps the current version of each
(county, year, intent), and then joins unemployment by county name and state
abbreviation. Classes rank the counties of one state and year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.functions import (
    after_first_comma,
    first_token,
    pad_code,
    parse_decimal,
    parse_whole,
    rate_percent,
)
from areapanel.operators import bivariate_class, latest_versions, pair_periods, unpivot_periods
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow

EVENT_INTENT = "Suicide"
CODE_WIDTH = 11
CURRENT_KEY = ["area_code", "period", "intent"]

EXTRACT_COLUMNS = [
    "area", "state_abbr", "area_code", "state_code", "period", "intent", "events", "population",
    "crude_rate", "received_at", "source_file",
]
LEVEL_COLUMNS = [
    "area", "area_code", "state_abbr", "period", "population", "events", "rate_percent",
    "covariate_percent", "bimode",
]
LEVEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("area", "area_code", "state_abbr")]
    + [T.StructField("period", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("population", "events")]
    + [T.StructField(c, T.DoubleType()) for c in ("rate_percent", "covariate_percent")]
    + [T.StructField("bimode", T.StringType())]
)
CHANGE_COLUMNS = [
    "area", "state_abbr", "area_code", "period_from", "period_to", "events_from", "events_to",
    "rate_percent_diff", "covariate_percent_diff", "bimode",
]


def is_data_row() -> Column:
    """A data row names an intent and a year; subtotals and footers do not."""
    return F.col("injury_intent").isNotNull() & F.col("year").isNotNull()


def is_subtotal_row() -> Column:
    return F.col("injury_intent").isNull() & (F.col("notes") == F.lit("Total"))


def is_footer_row() -> Column:
    return F.col("county").isNull() & F.col("year").isNull()


def parse_extract(raw: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns of extract rows, without filtering or de-duplication.

    ``keep_raw`` names raw columns to carry along unparsed, such as the
    publisher's ``state`` name or the ``deaths`` cell text.
    """
    return raw.select(
        first_token("county").alias("area"),
        after_first_comma("county").alias("state_abbr"),
        pad_code("county_code", CODE_WIDTH).alias("area_code"),
        "state_code",
        F.col("year").alias("period"),
        F.col("injury_intent").alias("intent"),
        parse_whole("deaths").alias("events"),
        parse_whole("population").alias("population"),
        parse_decimal("crude_rate").alias("crude_rate"),
        "received_at",
        "source_file",
        *[F.col(c).alias(f"raw_{c}") for c in keep_raw],
    )


def extract_rows(county_deaths: DataFrame, keep_raw: tuple[str, ...] = (), repeats: bool = False) -> DataFrame:
    """Typed data rows of all extracts; exact repeated raw rows count once.

    Suppressed (``Suppressed``), missing and other non-numeric counts become
    NULL, never 0, so they cannot pass for a real zero downstream. With ``repeats``, repeated
    rows stay, which saves a shuffle before :func:`current_counts`, as that drops them too.
    """
    rows = county_deaths.filter(is_data_row())
    return parse_extract(rows if repeats else rows.dropDuplicates(), keep_raw)


def excluded_row_counts(county_deaths: DataFrame) -> DataFrame:
    """Subtotal and footer rows left out of the data, counted per extract file."""
    return county_deaths.groupBy("source_file").agg(
        F.count(F.when(is_subtotal_row(), 1)).alias("subtotal_rows"),
        F.count(F.when(is_footer_row(), 1)).alias("footer_rows"),
    )


def study_rows(rows: DataFrame, window: StudyWindow | None = DEFAULT_WINDOW,
               intent: str | None = EVENT_INTENT) -> DataFrame:
    """Extract rows of one intent (or all) inside the window.

    Period and intent are part of the version key, so restricting rows
    before :func:`current_counts` gives the same current rows as restricting
    after it, while both sides of the latest-version join read only the
    study's rows from the scan.
    """
    if window is not None:
        rows = rows.filter(F.col("period").between(window.first, window.last))
    if intent is not None:
        rows = rows.filter(F.col("intent") == F.lit(intent))
    return rows


def current_counts(rows: DataFrame) -> DataFrame:
    """The current row(s) of each (area_code, period, intent): latest received_at wins.

    Raw columns carried by :func:`extract_rows` (``raw_*``) stay attached.
    """
    extra = [c for c in rows.columns if c.startswith("raw_")]
    return latest_versions(rows.select(*EXTRACT_COLUMNS, *extra), CURRENT_KEY, "received_at")


def count_history(rows: DataFrame) -> DataFrame:
    """Every version of every count, with the time ``valid_from`` which and ``valid_to`` which it was current.

    ``valid_to`` is the arrival of the next version, or null. Rows without an arrival time were never current.
    """
    rows = rows.select(*EXTRACT_COLUMNS).where(F.col("received_at").isNotNull()).dropDuplicates()
    # A key has a time per extract that holds it, however many rows it has.
    times = rows.select(*CURRENT_KEY, "received_at").distinct()
    following = F.lead("received_at").over(Window.partitionBy(*CURRENT_KEY).orderBy("received_at"))
    times = times.select(*(F.col(c).alias(f"_{c}") for c in [*CURRENT_KEY, "received_at"]), following.alias("valid_to"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CURRENT_KEY] + [F.col("received_at") == F.col("_received_at")]
    return rows.join(times, same).select(*EXTRACT_COLUMNS, F.col("received_at").alias("valid_from"), "valid_to")


def counts_as_of(history: DataFrame, dates: list[date]) -> DataFrame:
    """The counts that were current at the start of each date, from :func:`count_history`."""
    days = F.array(*(F.lit(d) for d in dates)).cast("array<date>")
    known = F.filter(days, lambda d: (F.col("valid_from") < d.cast("timestamp_ntz")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= d.cast("timestamp_ntz"))
    ))
    return history.select(F.explode(known).alias("as_of"), *EXTRACT_COLUMNS)


def unemployment_panel(unemployment: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """One covariate row per county row and window year; names kept exactly."""
    return unpivot_periods(
        unemployment,
        ["county", "state_abbr"],
        lambda y: f"annual_{y}",
        window.periods,
        "covariate_percent",
        parse_decimal,
    ).select(F.col("county").alias("area"), "state_abbr", "period", "covariate_percent")


def event_rates(current: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                intent: str | None = EVENT_INTENT) -> DataFrame:
    """Current rows of one intent (or all) in the window, with the rate per 100 people."""
    rows = current.filter(F.col("period").between(window.first, window.last))
    if intent is not None:
        rows = rows.filter(F.col("intent") == F.lit(intent))
    return rows.withColumn("rate_percent", rate_percent("events", "population"))


def matched_rates(current: DataFrame, covariate: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                  intent: str | None = EVENT_INTENT) -> DataFrame:
    """County rates joined to unemployment by (area, state_abbr, period), without classes."""
    return event_rates(current, window, intent).join(covariate, ["area", "state_abbr", "period"], "inner")


def levels(current: DataFrame, covariate: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
           intent: str | None = EVENT_INTENT, pooled: bool = False, k: int = 3,
           strategy: str = "sharded") -> DataFrame:
    """County rates joined to unemployment by (area, state_abbr, period), with class.

    Names match exactly, so a trailing space fails to match. Classes rank
    within each state and year, or within each year over all states when
    ``pooled``; ties go by county code. Rankings are sharded, so a state
    holding a large share of all counties is spread over many tasks. With ``intent=None`` every intent is
    its own study and the output starts with an ``intent`` column.
    """
    joined = matched_rates(current, covariate, window, intent)
    group = ([] if intent is not None else ["intent"]) + ([] if pooled else ["state_abbr"]) + ["period"]
    classed = bivariate_class(joined, "covariate_percent", "rate_percent", by=group,
                              tie_break=["area_code"], k=k, strategy=strategy)
    lead = [] if intent is not None else ["intent"]
    return classed.select(*lead, *LEVEL_COLUMNS)


def _change_rows(level_rows: DataFrame, gap: int = 1, first_period: int | None = None) -> DataFrame:
    p = pair_periods(level_rows, "area_code",
                     ["area", "state_abbr", "events", "rate_percent", "covariate_percent"],
                     gap=gap, first_period=first_period)
    return p.select(
        F.col("area_a").alias("area"),
        F.col("state_abbr_a").alias("state_abbr"),
        F.col("area_code_a").alias("area_code"),
        F.col("period_a").alias("period_from"),
        F.col("period_b").alias("period_to"),
        F.col("events_a").alias("events_from"),
        F.col("events_b").alias("events_to"),
        (F.col("rate_percent_b") - F.col("rate_percent_a")).alias("rate_percent_diff"),
        (F.col("covariate_percent_b") - F.col("covariate_percent_a")).alias("covariate_percent_diff"),
    )


def changes(level_rows: DataFrame, k: int = 3, strategy: str = "sharded", only: Column | None = None) -> DataFrame:
    """Differences between each county's adjacent years, classed within state and pair.

    ``only`` is a condition on state_abbr and period_from that keeps whole
    groups; the others are left out before the ranking.
    """
    diff = _change_rows(level_rows)
    if only is not None:
        diff = diff.where(only)
    classed = bivariate_class(diff, "covariate_percent_diff", "rate_percent_diff",
                              by=["state_abbr", "period_from"], tie_break=["area_code"], k=k,
                              strategy=strategy)
    return classed.select(*CHANGE_COLUMNS)


def window_change(level_rows: DataFrame, window: StudyWindow = DEFAULT_WINDOW, k: int = 3,
                  strategy: str = "sharded") -> DataFrame:
    """Difference between the window's first and last year, classed within state.

    Intermediate years may be missing; only both end years are needed.
    """
    diff = _change_rows(level_rows, gap=window.last - window.first, first_period=window.first)
    classed = bivariate_class(diff, "covariate_percent_diff", "rate_percent_diff",
                              by=["state_abbr"], tie_break=["area_code"], k=k, strategy=strategy)
    return classed.select(*CHANGE_COLUMNS)


def year_columns_of_levels(level_rows: DataFrame, period: int, intent: str = EVENT_INTENT) -> DataFrame:
    """One year of county levels in a per-year table layout, two-digit year in names."""
    yy = f"{period % 100:02d}"
    return level_rows.filter(F.col("period") == period).select(
        F.col("area").alias("county"),
        F.col("area_code").alias("geoid20"),
        F.col("period").alias("year"),
        F.lit(intent).alias("injury_intent"),
        F.col("events").alias(f"suicides_{yy}"),
        F.col("population").alias(f"population_{yy}"),
        F.col("covariate_percent").alias(f"unemployment_percent_{yy}"),
        F.col("rate_percent").alias(f"suicide_percent_{yy}"),
        "bimode",
    )
