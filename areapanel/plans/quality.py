"""Data-quality reports on the raw sources and the joins between them.

Inner joins on names and codes drop unmatched rows silently, duplicate keys
multiply rows, and suppressed county counts hide deaths. These reports make
each of those effects visible so a reader can judge the maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions import pad_code, parse_whole, title_case
from areapanel.plans import county
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow

ELEVEN_DIGITS = r"^[0-9]{11}\z"
DIGITS = r"^[0-9]+\z"


def extract_rejects(county_deaths: DataFrame) -> DataFrame:
    """Rows of the extracts that cannot serve as counts, each with its first reason.

    Reasons, in order: ``footer`` (no county and no year), ``subtotal``
    (no intent, notes 'Total'), ``incomplete`` (otherwise no intent or no
    year), ``suppressed`` (deaths 'Suppressed'), ``not_numeric`` (deaths or
    population not a whole number). Repeated rows are all listed.
    """
    deaths_ok = parse_whole("deaths").isNotNull()
    population_ok = parse_whole("population").isNotNull()
    reason = (
        F.when(county.is_footer_row(), "footer")
        .when(county.is_subtotal_row(), "subtotal")
        .when(F.col("injury_intent").isNull() | F.col("year").isNull(), "incomplete")
        .when(F.col("deaths") == F.lit("Suppressed"), "suppressed")
        .when(~deaths_ok | ~population_ok, "not_numeric")
    )
    return county_deaths.select(
        "source_file", "received_at", "county_code", "year", "injury_intent", "deaths",
        "population", reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def code_repair(county_deaths: DataFrame, boundaries: DataFrame) -> DataFrame:
    """County codes of data rows that are not exactly 11 digits, with their repair.

    ``padded_code`` restores lost leading zeros; it is NULL when the code
    holds a non-digit or is longer than 11 characters.
    """
    codes = (
        county_deaths.filter(county.is_data_row())
        .filter(F.col("county_code").isNotNull() & ~F.col("county_code").rlike(ELEVEN_DIGITS))
        .groupBy(F.col("county_code").alias("raw_code"))
        .agg(F.count(F.lit(1)).alias("data_rows"))
        .withColumn(
            "padded_code",
            F.when(
                F.col("raw_code").rlike(DIGITS) & (F.length("raw_code") <= county.CODE_WIDTH),
                pad_code("raw_code", county.CODE_WIDTH),
            ),
        )
    )
    geoids = boundaries.select(F.col("geoid20").alias("_geoid")).distinct()
    joined = codes.join(geoids, codes["padded_code"] == geoids["_geoid"], "left")
    return joined.select("raw_code", "padded_code", "data_rows",
                         F.col("_geoid").isNotNull().alias("has_boundary"))


def load_audit(county_deaths: DataFrame) -> DataFrame:
    """Per extract file: arrival times and counts of each kind of row.

    Identical rows are first counted in one aggregate over all columns, with
    map-side partial aggregation, so a file that repeats one row many times
    never lands on one task; every other count is then taken from those
    weighted distinct rows.
    """
    grouped = county_deaths.groupBy(*county_deaths.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w = F.col("_copies")
    return grouped.groupBy("source_file").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.sum(w).alias("rows"),
        F.coalesce(F.sum(F.when(county.is_data_row(), w)), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(F.sum(F.when(county.is_subtotal_row(), w)), F.lit(0)).cast("bigint").alias("subtotal_rows"),
        F.coalesce(F.sum(F.when(county.is_footer_row(), w)), F.lit(0)).cast("bigint").alias("footer_rows"),
        F.sum(w - F.lit(1)).alias("repeated_rows"),
        F.coalesce(
            F.sum(F.when(county.is_data_row() & (F.col("deaths") == F.lit("Suppressed")), w)), F.lit(0)
        ).cast("bigint").alias("suppressed_rows"),
    )


def late_arrivals(county_deaths: DataFrame) -> DataFrame:
    """Data rows received on or after January 1 of the data year + 2.

    ``days_late`` counts whole days from January 1 of the year after the
    data year.
    """
    rows = county_deaths.filter(county.is_data_row())
    received = F.to_date("received_at")
    late = received >= F.make_date(F.col("year") + 2, F.lit(1), F.lit(1))
    return rows.filter(late).select(
        "source_file", "county_code", "year", "injury_intent", "deaths", "received_at",
        F.datediff(received, F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))).alias("days_late"),
    )


def revision_history(extract_rows: DataFrame) -> DataFrame:
    """Keys with at least two distinct versions: first and current counts.

    When several versions share the earliest (or latest) time, the smallest
    non-NULL count among them is reported.
    """
    rows = extract_rows.select(*county.EXTRACT_COLUMNS).dropDuplicates()
    first = F.min(F.struct(F.col("received_at").alias("t"), F.col("events").isNull().alias("missing"),
                           F.col("events").alias("events")))
    last = F.max(F.struct(F.col("received_at").alias("t"), F.col("events").isNotNull().alias("present"),
                          (-F.col("events")).alias("negated")))
    agg = rows.groupBy(*county.CURRENT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return agg.filter(F.col("versions") >= 2).select(
        "area_code", "period", "intent", "versions", "first_received_at", "last_received_at",
        F.col("_first").getField("events").alias("first_events"),
        (-F.col("_last").getField("negated")).alias("current_events"),
    )


def suppression_share(county_deaths: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                      intent: str = county.EVENT_INTENT) -> DataFrame:
    """Share of current county cells of one intent hidden by suppression, per state and year."""
    rows = county.extract_rows(county_deaths, keep_raw=("deaths",), repeats=True)
    current = county.current_counts(county.study_rows(rows, window, intent))
    suppressed = F.col("raw_deaths") == F.lit("Suppressed")
    return current.groupBy("state_abbr", F.col("period")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(suppressed, 1)).alias("suppressed"),
        F.count(F.when(F.col("events").isNull() & ~F.coalesce(suppressed, F.lit(False)), 1)).alias("unknown"),
    ).withColumn("share_percent", F.lit(100.0) * F.col("suppressed") / F.col("cells"))


def approx_reporting_counties(county_deaths: DataFrame) -> DataFrame:
    """Distinct counties with any data row, per state code and year.

    Counted in two aggregates (distinct codes per group, then their count),
    both with map-side partial aggregation, so the count is exact at any
    scale and a state holding many rows is spread over many tasks.
    """
    codes = county_deaths.filter(county.is_data_row()).select(
        "state_code", "year", pad_code("county_code", county.CODE_WIDTH).alias("code")
    ).distinct()
    return codes.groupBy("state_code", "year").agg(F.count("code").alias("counties"))


def approx_rate_deciles(current: DataFrame, window: StudyWindow = DEFAULT_WINDOW,
                        accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of county rates per state and year.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so no group is ever collected into one task; its rank
    error is at most n / accuracy.
    """
    rates = county.event_rates(current, window).filter(F.col("rate_percent").isNotNull())
    fractions = [q / 10 for q in range(1, 10)]
    agg = rates.groupBy("state_abbr", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate_percent", fractions, accuracy).alias("_values"),
    )
    return agg.select(
        "state_abbr", "period", F.posexplode("_values").alias("_q", "value"), "n"
    ).select("state_abbr", "period", (F.col("_q") + 1).cast("int").alias("q"), "n", "value")


def state_name_map(cause_deaths: DataFrame, unemployment: DataFrame) -> DataFrame:
    """Every raw state spelling with its title-case name and how many rows carry it.

    Each table is first reduced to one row per spelling, so the title-case
    expression runs once per distinct spelling.
    """
    a = cause_deaths.groupBy(F.col("state").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    b = unemployment.groupBy(F.col("state").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    both = a.unionByName(b).groupBy("raw_name").agg(F.sum("rows").alias("rows"))
    return both.select("raw_name", title_case("raw_name").alias("name"), "rows")


def unmatched_state_names(events: DataFrame, population: DataFrame, unemployment: DataFrame,
                          boundaries: DataFrame) -> DataFrame:
    """Names present in some but not all four state sources."""
    sources = [
        ("in_deaths", events.select("area")),
        ("in_population", population.select("area")),
        ("in_unemployment", unemployment.select("area")),
        ("in_boundaries", boundaries.select(F.col("state_name").alias("area"))),
    ]
    parts = None
    for flag, df in sources:
        part = df.distinct().select("area", *[F.lit(f == flag).alias(f) for f, _ in sources])
        parts = part if parts is None else parts.unionByName(part)
    flags = [f for f, _ in sources]
    agg = parts.groupBy("area").agg(*[F.max(f).alias(f) for f in flags])
    return agg.filter(~(F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2]) & F.col(flags[3])))


def unmatched_counties(current: DataFrame, unemployment: DataFrame, boundaries: DataFrame,
                       window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Counties with suicide rows that lack an unemployment row or a polygon."""
    keys = county.event_rates(current, window).select("area_code", "area", "state_abbr").distinct()
    unemp = unemployment.select(F.col("county").alias("_u_area"), F.col("state_abbr").alias("_u_abbr"),
                                F.lit(True).alias("has_unemployment")).distinct()
    geo = boundaries.select(F.col("geoid20").alias("_geoid"), F.lit(True).alias("has_boundary")).distinct()
    joined = keys.join(
        unemp, (keys["area"] == unemp["_u_area"]) & (keys["state_abbr"] == unemp["_u_abbr"]), "left"
    ).join(geo, keys["area_code"] == geo["_geoid"], "left")
    out = joined.select(
        "area_code", "area", "state_abbr",
        F.coalesce("has_unemployment", F.lit(False)).alias("has_unemployment"),
        F.coalesce("has_boundary", F.lit(False)).alias("has_boundary"),
    )
    return out.filter(~(F.col("has_unemployment") & F.col("has_boundary")))


def duplicate_panel_keys(events: DataFrame, population: DataFrame, unemployment: DataFrame) -> DataFrame:
    """(source, area, period) keys with more than one row in a state source panel."""
    parts = [
        events.select(F.lit("deaths").alias("source"), "area", "period"),
        population.select(F.lit("population").alias("source"), "area", "period"),
        unemployment.select(F.lit("unemployment").alias("source"), "area", "period"),
    ]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = allp.groupBy("source", "area", "period").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


def panel_gaps(state_levels: DataFrame, county_levels: DataFrame,
               window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Window years missing from each area's level series.

    Each area's present years are gathered (at most the window's length),
    and the window years not among them are exploded into rows.
    """
    years = F.array(*[F.lit(y) for y in window.periods])

    def gaps(df: DataFrame, geography: str, key: str) -> DataFrame:
        present = df.filter(F.col("period").between(window.first, window.last)).groupBy(
            F.col(key).cast("string").alias("area_key")
        ).agg(F.collect_set("period").alias("_present"))
        return present.select(
            F.lit(geography).alias("geography"), "area_key",
            F.explode(F.array_except(years, "_present")).alias("period"),
        )

    return gaps(state_levels, "state", "area").unionByName(gaps(county_levels, "county", "area_code"))


def state_county_consistency(current: DataFrame, state_events: DataFrame,
                             window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """State suicide counts against the sum of their counties' current counts.

    County rows are summed per raw state spelling first, so the title-case
    expression runs once per spelling and year, then summed again per
    normalised name. The two sides meet in a full outer join.
    """
    rows = county.event_rates(current, window)
    by_raw = rows.groupBy("raw_state", "period").agg(
        F.sum("events").alias("_events"),
        F.count(F.when(F.col("events").isNull(), 1)).alias("_suppressed"),
    )
    county_side = by_raw.groupBy(title_case("raw_state").alias("area"), "period").agg(
        F.coalesce(F.sum("_events"), F.lit(0)).cast("bigint").alias("county_events"),
        F.sum("_suppressed").cast("bigint").alias("suppressed_cells"),
    )
    state_side = state_events.groupBy("area", "period").agg(F.sum("events").alias("state_events"))
    joined = state_side.join(county_side, ["area", "period"], "full_outer")
    return joined.select(
        "area", "period", "state_events", "county_events", "suppressed_cells",
        (F.col("state_events") - F.col("county_events")).alias("gap"),
    )


def subtotal_check(county_deaths: DataFrame) -> DataFrame:
    """Subtotals of the extracts that their rows cannot add up to.

    Each row allows a range of counts: a suppressed one 1 to 9, a number itself,
    anything else any count. An intent with several rows counts once, with all that any
    of them allows.
    """
    key = ["source_file", "area_code", "period"]
    deaths = parse_whole("deaths")
    hidden = F.col("deaths") == "Suppressed"
    rows = county_deaths.where(F.col("county_code").isNotNull() & F.col("year").isNotNull()).select(
        "source_file", pad_code("county_code", county.CODE_WIDTH).alias("area_code"), F.col("year").alias("period"), "injury_intent",
        F.when(county.is_subtotal_row(), deaths).alias("subtotal"),
        F.coalesce(F.when(hidden, 1), deaths, F.lit(0)).alias("least"), F.coalesce(F.when(hidden, 9), deaths).alias("most"),
    )
    intents = rows.where("injury_intent is not null").groupBy(*key, "injury_intent").agg(
        F.min("least").alias("least"), F.when(F.count("most") == F.count("*"), F.max("most")).alias("most")
    )
    ranges = intents.groupBy(*key).agg(
        F.sum("least").alias("lowest"), F.when(F.count("most") == F.count("*"), F.sum("most")).alias("highest"), F.lit(True).alias("any")
    )
    subtotals = rows.where("subtotal is not null").select(*key, "subtotal").distinct()
    same = [subtotals[c].eqNullSafe(ranges[c]) for c in key]
    found = subtotals.join(ranges, same, "left").select(
        *(subtotals[c] for c in key), "subtotal", F.coalesce("lowest", F.lit(0)).alias("lowest"),
        F.when(F.col("any").isNull(), 0).otherwise(F.col("highest")).alias("highest"),
    )
    problem = F.when(F.col("subtotal") > F.col("highest"), "missing").when(F.col("subtotal") < F.col("lowest"), "excess")
    return found.withColumn("problem", problem).where("problem is not null")
