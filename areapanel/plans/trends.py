"""Reports built on the level panels: class movements, persistence, single tiles
and comparisons between geographies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions import class_label, parse_whole, percent_change, rate_percent, rescale_area_code, title_case
from areapanel.operators import pair_periods, quantile_tile, with_rank
from areapanel.plans import county
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow
from areapanel.sources.tables import FIRST_POPULATION_YEAR, LAST_POPULATION_YEAR

SUPPRESSED = "Suppressed"
SUPPRESSED_COUNTS = (1, 9)  # publishers hide counts in this range


def class_transitions(level_rows: DataFrame, key: str, group: tuple[str, ...] = (),
                      count_name: str = "areas") -> DataFrame:
    """How many areas move from each class in year y to each class in y + 1.

    ``group`` names columns of the year-y row to count within, such as the
    state of a county.
    """
    p = pair_periods(level_rows, key, ["bimode", *group])
    return p.groupBy(
        *[F.col(f"{g}_a").alias(g) for g in group],
        F.col("period_a").alias("period_from"),
        F.col("period_b").alias("period_to"),
        F.col("bimode_a").alias("bimode_from"),
        F.col("bimode_b").alias("bimode_to"),
    ).agg(F.count(F.lit(1)).alias(count_name))


def persistent_high(level_rows: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                    top_class: str = "3.3") -> DataFrame:
    """Counties in the top class in every row of every window year.

    Name and state come from the county's latest-year row (the smallest name
    when there are several).
    """
    rows = level_rows.filter(F.col("period").between(window.first, window.last))
    latest = F.min(F.struct((-F.col("period")).alias("p"), F.col("area").alias("area"),
                            F.col("state_abbr").alias("state_abbr")))
    agg = rows.groupBy("area_code").agg(
        F.count_distinct("period").alias("_years"),
        F.bool_and(F.coalesce(F.col("bimode") == F.lit(top_class), F.lit(False))).alias("_always"),
        F.avg("rate_percent").alias("mean_rate_percent"),
        latest.alias("_latest"),
    )
    return agg.filter((F.col("_years") == len(window.periods)) & F.col("_always")).select(
        "area_code",
        F.col("_latest").getField("area").alias("area"),
        F.col("_latest").getField("state_abbr").alias("state_abbr"),
        F.col("_years").cast("int").alias("years"),
        "mean_rate_percent",
    )


def rate_trend(level_rows: DataFrame, key: str = "area", window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Least-squares slope of each area's rate over the window's years.

    ``years`` counts the rows with a rate; the slope (percentage points per
    year) is NULL with fewer than two of them. One aggregate per area, with
    map-side partial aggregation.
    """
    rows = level_rows.filter(F.col("period").between(window.first, window.last))
    rate = F.col("rate_percent")
    return rows.groupBy(key).agg(
        F.count(rate).alias("years"),
        F.regr_slope(rate, F.col("period").cast("double")).alias("slope_percent_per_year"),
        F.avg(rate).alias("mean_rate_percent"),
    )


def county_rate_trend(current: DataFrame, window: StudyWindow = DEFAULT_WINDOW, k: int = 3,
                      strategy: str = "sharded") -> DataFrame:
    """Least-squares slope of each county's suicide rate, in tiles within its state.

    One aggregate per county code with map-side partial aggregation; the
    name and state come from the county's latest year in the window (the
    greatest name when a year has several). Counties are then cut into
    equal-count tiles of slope within their state, ties by code, NULL slopes
    (rates that do not span two years) first. ``strategy`` picks the tile
    strategy, so a state holding a large share of the counties is ranked by
    many tasks.
    """
    rates = county.event_rates(current, window)
    latest = F.max(F.struct(
        F.col("period"), F.coalesce(F.col("area"), F.lit("")).alias("area"),
        F.coalesce(F.col("state_abbr"), F.lit("")).alias("state_abbr"),
    ))
    per_county = rates.groupBy("area_code").agg(
        latest.alias("_latest"),
        F.count("rate_percent").alias("years"),
        F.regr_slope(F.col("rate_percent"), F.col("period").cast("double")).alias("slope_percent_per_year"),
        F.avg("rate_percent").alias("mean_rate_percent"),
    ).select(
        F.nullif(F.col("_latest.area"), F.lit("")).alias("area"), "area_code",
        F.nullif(F.col("_latest.state_abbr"), F.lit("")).alias("state_abbr"),
        "years", "slope_percent_per_year", "mean_rate_percent",
    )
    tiled = quantile_tile(per_county, "slope_percent_per_year", ["state_abbr"], ["area_code"], k=k,
                          strategy=strategy)
    return tiled.select("area", "area_code", "state_abbr", "years", "slope_percent_per_year",
                        "mean_rate_percent", "tile")


def intent_mix(current: DataFrame) -> DataFrame:
    """Each injury intent's share of a state's county-reported deaths per year.

    County rows are summed per state code, year and intent (map-side
    partial aggregation), so the share window only sees a few rows per
    state and year. ``counties`` counts the county rows, ``reported_counties``
    those with a count; suppressed counts are left out of both sums, and the
    share is NULL when no county of the state reported that year.
    """
    per_intent = current.groupBy("state_code", "period", "intent").agg(
        F.count(F.lit(1)).alias("counties"),
        F.count("events").alias("reported_counties"),
        F.sum("events").alias("events"),
    )
    total = F.sum("events").over(Window.partitionBy("state_code", "period"))
    return per_intent.select(
        "state_code", "period", "intent", "counties", "reported_counties", "events",
        (F.lit(100.0) * F.try_divide(F.col("events").cast("double"), total.cast("double"))).alias("share_percent"),
    )


def unemployment_terciles(panel: DataFrame, k: int = 3) -> DataFrame:
    """State unemployment cut into equal-count tiles per year, ties by area."""
    return quantile_tile(panel, "covariate_percent", ["period"], ["area"], k=k).select(
        "area", "period", "covariate_percent", "tile"
    )


def state_rate_terciles(rates: DataFrame, k: int = 3) -> DataFrame:
    """State suicide rates cut into equal-count tiles per year, ties by area."""
    return quantile_tile(rates, "rate_percent", ["period"], ["area"], k=k).select(
        "area", "area_code", "period", "rate_percent", "tile"
    )


def county_rate_terciles(current: DataFrame, window: StudyWindow = DEFAULT_WINDOW, k: int = 3,
                         strategy: str = "sharded") -> DataFrame:
    """County suicide rates cut into tiles per state and year, ties by code."""
    rates = county.event_rates(current, window)
    return quantile_tile(rates, "rate_percent", ["state_abbr", "period"], ["area_code"], k=k, strategy=strategy).select(
        "area", "area_code", "state_abbr", "period", "rate_percent", "tile"
    )


def county_vs_state(current: DataFrame, state_rates: DataFrame,
                    window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each county's rate as a percentage of its state's rate in the same year.

    The county rows carry the publisher's state spelling, which is title-cased.
    """
    c = county.event_rates(current, window).select(
        "area", "area_code", "period", title_case("raw_state").alias("_state"), F.col("rate_percent").alias("county_rate_percent"),
    )
    s = state_rates.select(F.col("area").alias("_s_area"), F.col("period").alias("_s_period"),
                           F.col("rate_percent").alias("state_rate_percent"))
    joined = c.join(s, (c["_state"] == s["_s_area"]) & (c["period"] == s["_s_period"]), "inner")
    return joined.select(
        "area", "area_code", "period", "county_rate_percent", "state_rate_percent",
        (F.lit(100.0) * F.try_divide(F.col("county_rate_percent"), F.col("state_rate_percent")))
        .alias("relative_percent"),
    )


def population_history(population: DataFrame, first: int = FIRST_POPULATION_YEAR,
                       last: int = LAST_POPULATION_YEAR) -> DataFrame:
    """Every year of the population table in long form, with growth from the previous year.

    Growth is computed across the columns of each wide row before the
    unpivot, so no window or shuffle is needed.
    """
    years = list(range(first, last + 1))
    parsed = {y: parse_whole(f"pop_{y}") for y in years}
    items = []
    for y in years:
        growth = percent_change(parsed[y], parsed[y - 1]) if y - 1 in parsed else F.lit(None).cast("double")
        items.append(F.struct(F.lit(y).alias("period"), parsed[y].alias("population"),
                              growth.alias("growth_percent")))
    long = population.select(
        F.col("state_name").alias("area"), rescale_area_code("state_fips").alias("area_code"),
        F.inline(F.array(*items)),
    )
    return long.select("area", "area_code", F.col("period").cast("int").alias("period"),
                       "population", "growth_percent")


def class_sensitivity(current: DataFrame, covariate: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """County classes with suppressed counts left out and taken at both ends of what they can hide.

    ``current`` carries the publisher's ``raw_deaths`` text.
    """
    hidden = F.coalesce(F.col("raw_deaths") == SUPPRESSED, F.lit(False))
    rows = county.matched_rates(current, covariate, window).withColumn("suppressed", hidden)
    group = ["state_abbr", "period"]
    rows = quantile_tile(rows, "covariate_percent", group, ["area_code"], name="_covariate", strategy="sharded")
    for name, count in (("bimode", None), ("bimode_low", SUPPRESSED_COUNTS[0]), ("bimode_high", SUPPRESSED_COUNTS[1])):
        events = F.when(F.col("suppressed"), F.lit(count).cast("long")).otherwise(F.col("events"))
        rows = quantile_tile(rows.withColumn("_rate", rate_percent(events, "population")), "_rate", group, ["area_code"],
                             name="_tile", strategy="sharded").withColumn(name, class_label("_covariate", "_tile"))
    return rows.select(
        "area", "area_code", "state_abbr", "period", "suppressed", "bimode", "bimode_low", "bimode_high",
        ((F.col("bimode") == F.col("bimode_low")) & (F.col("bimode") == F.col("bimode_high"))).alias("stable"),
    )


def class_revisions(rows: DataFrame, covariate: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Counties whose classes differ between their first publication and now.

    A year is first published from the extract rows received before the end of
    the year after it; rows without a time of receipt only count for now.
    """
    published = F.col("received_at") < F.make_date(F.col("period") + 2, F.lit(1), F.lit(1))

    def classes(kept: DataFrame, name: str) -> DataFrame:
        found = county.levels(county.current_counts(county.study_rows(kept, window)), covariate, window)
        return found.where(F.col("area_code").isNotNull()).groupBy("area_code", "period").agg(
            F.array_sort(F.collect_set("bimode")).alias(name)
        )

    both = classes(rows.where(published), "first_classes").join(classes(rows, "current_classes"), ["area_code", "period"], "full")
    none = F.array().cast("array<string>")
    listed = both.select("area_code", "period", *(F.coalesce(c, none).alias(c) for c in ("first_classes", "current_classes")))
    return listed.where(F.col("first_classes") != F.col("current_classes"))


def association(rows: DataFrame, by: list[str]) -> DataFrame:
    """How strongly rate and covariate go together within each group.

    Pearson's correlation of the two measures and of their ranks, where equal
    values share their average rank, and the least-squares slope of the rate.
    Only rows with both measures count. The correlations are NULL if a measure
    has a single value, the slope if the covariate has.
    """
    measures = ["covariate_percent", "rate_percent"]
    rows = rows.select(*by, *measures).dropna(subset=measures)
    for m in measures:
        rows = with_rank(rows, m, by, [], "_position", "_size").drop("_size")
        shared = rows.groupBy(*by, m).agg(F.avg("_position").alias(f"_rank_{m}"))
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*by, m]]
        rows = rows.drop("_position").alias("a").join(shared.alias("b"), same).select("a.*", f"b._rank_{m}")
    varies = {m: F.min(m) != F.max(m) for m in measures}
    both = varies[measures[0]] & varies[measures[1]]
    correlation = lambda x, y: F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("areas"),
        F.when(both, correlation(*measures)).alias("correlation"),
        F.when(both, correlation(*(f"_rank_{m}" for m in measures))).alias("rank_correlation"),
        F.when(varies["covariate_percent"], F.regr_slope("rate_percent", "covariate_percent")).alias("slope"),
    )
