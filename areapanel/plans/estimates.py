"""Estimates for county counts that publishers hide, and for rates that swing by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions import title_case

HIDDEN = "Suppressed"  # stands in the extracts for counts of 1 to 9
LEAST, MOST = 1, 9
GROUP = ["state", "period"]


def complete_counts(current: DataFrame, state_events: DataFrame) -> DataFrame:
    """Share out what a state's total leaves over among the counties whose count is unknown.

    ``current`` holds current county rows with the raw texts ``raw_state`` and ``raw_deaths``,
    ``state_events`` the states' counts. Within a state and year all unknown counts are
    one factor times the population, suppressed ones at least 1 and at most 9. The factor is
    chosen so that everything adds up to the total; ``reconciled`` tells whether that is possible.
    If not, unknown counts take their lowest or highest values; without a total they stay NULL.
    """
    people = F.greatest(F.coalesce("population", F.lit(1)), F.lit(1))
    cells = current.withColumns({
        "state": title_case("raw_state"), "_people": people,
        "_hidden": F.col("events").isNull() & F.coalesce(F.col("raw_deaths") == HIDDEN, F.lit(False)),
    })
    totals = state_events.groupBy(F.col("area").alias("state"), "period").agg(F.sum("events").alias("_total"))
    found = cells.join(_factors(cells, totals), GROUP, "left")
    share = F.col("_factor") * F.col("_people")
    # A factor without bound stands for the highest values.
    bounded = F.when(share.isNotNull(), F.greatest(F.lit(float(LEAST)), F.least(F.lit(float(MOST)), share)))
    estimate = F.when(F.col("_hidden"), bounded).otherwise(share)
    return found.select(
        "area", "area_code", "state_abbr", "state", "period", "population", "events",
        F.coalesce(F.col("events").cast("double"), estimate).alias("completed_events"),
        F.coalesce("_reconciled", F.lit(False)).alias("reconciled"),
    )


def _factors(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Factor of each state and year that has a total.

    With a growing factor, a suppressed count leaves its lowest value at
    ``LEAST / population`` and reaches its highest at ``MOST / population``; between these bends the sum is a
    straight line. Running sums over the bends give that line, and the factor is where it meets the total.
    Counties of equal population share their bends, so a state has no more of them than different populations.
    """
    unknown = F.col("events").isNull()
    sums = cells.groupBy(*GROUP).agg(
        F.sum(F.coalesce("events", F.when(F.col("_hidden"), LEAST).otherwise(0))).alias("_lowest"),
        F.sum(F.coalesce("events", F.when(F.col("_hidden"), MOST).otherwise(0))).alias("_highest"),
        F.sum(F.when(unknown & ~F.col("_hidden"), F.col("_people")).otherwise(0)).alias("_free"),  # counts without bounds
    ).join(totals, GROUP)
    alike = cells.where("_hidden").groupBy(*GROUP, "_people").agg(F.count("*").alias("_n"))
    size, people = F.col("_n"), F.col("_people")
    bend = lambda value, level, slope: F.struct((F.lit(value) / people).alias("at"), level.alias("level"), slope.alias("slope"))
    bends = alike.select(*GROUP, F.inline(F.array(bend(LEAST, -LEAST * size, size * people), bend(MOST, MOST * size, -size * people))))
    bends = bends.groupBy(*GROUP, "at").agg(F.sum("level").alias("level"), F.sum("slope").alias("slope"))
    before = Window.partitionBy(*GROUP).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = bends.select(*GROUP, "at", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("level", "slope"))).join(sums, GROUP)
    level, slope = F.col("_lowest") + F.col("level"), F.col("_free") + F.col("slope")
    # The first bend at which the sum reaches the total ends the line that meets it.
    reached = lines.where(level + slope * F.col("at") >= F.col("_total")).groupBy(*GROUP).agg(
        F.min_by(F.coalesce(F.try_divide((F.col("_total") - level).cast("double"), slope.cast("double")), F.col("at")), "at").alias("_met")
    )
    beyond = F.when(F.col("_free") > 0, (F.col("_total") - F.col("_highest")) / F.col("_free")).otherwise(float("inf"))
    factor = F.when(F.col("_total") <= F.col("_lowest"), 0.0).otherwise(F.coalesce("_met", beyond))
    possible = (F.col("_total") >= F.col("_lowest")) & ((F.col("_free") > 0) | (F.col("_total") <= F.col("_highest")))
    return sums.join(reached, GROUP, "left").select(*GROUP, factor.alias("_factor"), possible.alias("_reconciled"))


def smooth_rates(completed: DataFrame) -> DataFrame:
    """Move each county's rate towards that of its state and year, the more the smaller the county is.

    How far follows from how much the counties' rates differ beyond chance
    (empirical Bayes with the method of moments). Rows without a count or population take no part and get NULLs.
    """
    events, people = F.col("completed_events"), F.col("population")
    takes_part = F.coalesce((events >= 0) & (people >= 1), F.lit(False))
    rows = completed.withColumn("_rate", F.when(takes_part, events / people))
    used = rows.where("_rate is not null")
    means = used.groupBy(*GROUP).agg((F.sum("completed_events") / F.sum("population")).alias("_mean"), F.avg("population").alias("_size"))
    same = lambda other: [rows[c].eqNullSafe(other[c]) for c in GROUP]
    apart = F.pow(F.col("_rate") - F.col("_mean"), 2)
    spread = used.alias("u").join(means.alias("m"), [F.col(f"u.{c}").eqNullSafe(F.col(f"m.{c}")) for c in GROUP]).groupBy(
        *(F.col(f"u.{c}").alias(c) for c in GROUP)
    ).agg(
        F.first("_mean").alias("_mean"),
        F.greatest(F.lit(0.0), F.sum(people * apart) / F.sum("population") - F.first("_mean") / F.first("_size")).alias("_spread"),
    )
    weight = F.when(F.col("_rate").isNotNull(), F.when(F.col("_spread") > 0, F.col("_spread") / (F.col("_spread") + F.col("_mean") / people)).otherwise(0.0))
    return rows.join(spread, same(spread), "left").select(
        *(rows[c] for c in completed.columns if c != "reconciled"), (100 * F.col("_rate")).alias("rate_percent"), weight.alias("own_weight"),
        (100 * (F.col("_mean") + weight * (F.col("_rate") - F.col("_mean")))).alias("smoothed_percent"),
    )
