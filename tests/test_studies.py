"""The state and county studies on hand-made fixtures with known answers."""

import pytest
from pyspark.sql import functions as F

from areapanel.plans import county, state
from areapanel.plans.window import StudyWindow
from fixtures import county_tables, state_tables

WINDOW = StudyWindow(2007, 2008)


def approx_rows(rows, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


def test_state_levels_golden(spark):
    deaths, population, unemployment = state_tables(spark)
    levels = state.state_study(deaths, population, unemployment, window=WINDOW)
    got = approx_rows(
        levels.orderBy("period", "area")
        .select("area", "area_code", "period", "rate_percent", "covariate_percent", "ratio_percent", "bimode")
        .collect()
    )
    assert got == [
        ("Alder", 1, 2007, 0.01, 4.0, 0.25, "1.1"),
        ("Birch", 2, 2007, 0.02, 5.0, 0.4, "2.2"),
        ("Cedar Of North", 4, 2007, 0.03, 3.0, 1.0, "1.3"),
        ("Dune", 5, 2007, 0.015, 6.0, 0.25, "2.1"),
        ("Elm", 6, 2007, 0.025, 8.0, 0.3125, "3.2"),
        ("Alder", 1, 2008, 0.014, 6.0, 0.233333, "1.1"),
        ("Birch", 2, 2008, 0.018, 5.5, 0.327273, "1.2"),
        ("Cedar Of North", 4, 2008, 0.031, 7.0, 0.442857, "2.3"),
        ("Dune", 5, 2008, 0.017, 7.0, 0.242857, "3.1"),
    ]


def test_state_changes_golden_and_gaps(spark):
    deaths, population, unemployment = state_tables(spark)
    levels = state.state_study(deaths, population, unemployment, window=WINDOW)
    got = approx_rows(
        state.changes(levels).orderBy("area")
        .select("area", "period_from", "period_to", "rate_percent_diff", "covariate_percent_diff", "bimode")
        .collect()
    )
    # Elm has no 2008 level row (its 2008 count does not parse), so it has no change row.
    assert got == [
        ("Alder", 2007, 2008, 0.004, 2.0, "2.3"),
        ("Birch", 2007, 2008, -0.002, 0.5, "1.1"),
        ("Cedar Of North", 2007, 2008, 0.001, 4.0, "3.1"),
        ("Dune", 2007, 2008, 0.002, 1.0, "1.2"),
    ]


def test_unparsed_counts_are_quarantined(spark):
    deaths, _, _ = state_tables(spark)
    rejects = state.event_rejects(deaths, WINDOW).collect()
    assert [(r.state, r.deaths, r.reason) for r in rejects] == [("Elm", "n/a", "deaths is not a whole number")]


def test_missing_year_column_is_an_error(spark):
    _, _, unemployment = state_tables(spark)
    with pytest.raises(ValueError):
        state.unemployment_panel(unemployment.drop("annual_2008"), WINDOW)


def test_duplicate_keys_multiply(spark):
    deaths, population, unemployment = state_tables(spark)
    extra = spark.createDataFrame([(2007, "Suicide (other code)", "Suicide", "Birch", "40", "x")], deaths.schema)
    levels = state.state_study(deaths.unionByName(extra), population, unemployment, window=WINDOW)
    assert levels.filter((F.col("area") == "Birch") & (F.col("period") == 2007)).count() == 2


def test_county_levels_pooled_golden(spark):
    deaths, unemployment = county_tables(spark)
    current = county.current_counts(county.extract_rows(deaths))
    levels = county.levels(current, county.unemployment_panel(unemployment, StudyWindow(2007, 2007)),
                           window=StudyWindow(2007, 2007), pooled=True)
    got = approx_rows(levels.orderBy("area").select("area", "area_code", "period", "rate_percent",
                                                    "covariate_percent", "bimode").collect())
    assert got == [
        ("Ash County", "00000041001", 2007, 0.02, 5.0, "1.2"),
        ("Bay County", "00000041003", 2007, 0.03, None, "1.3"),
        ("Cove County", "00000041005", 2007, None, 7.5, "3.1"),
        ("Dale County", "00000006001", 2007, 0.01, 6.0, "2.1"),
    ]


def test_county_extract_drops_subtotals_and_footers(spark):
    deaths, _ = county_tables(spark)
    rows = county.extract_rows(deaths)
    assert rows.count() == 5
    counts = county.excluded_row_counts(deaths).collect()
    assert [(r.source_file, r.subtotal_rows, r.footer_rows) for r in counts] == [("a.txt", 1, 1)]


def test_later_revision_replaces_and_replay_is_idempotent(spark):
    import datetime

    deaths, _ = county_tables(spark)
    late = spark.createDataFrame(
        [("Oak", "00041", "Ash County, OR", "41001", 2007, "Suicide", "11", "50000", "22.0", None,
          datetime.datetime(2010, 1, 1), "a_rev.txt")],
        deaths.schema,
    )
    current = county.current_counts(county.extract_rows(deaths.unionByName(late)))
    ash = current.filter((F.col("area") == "Ash County") & (F.col("intent") == "Suicide")).collect()
    assert [(r.events, r.source_file) for r in ash] == [(11, "a_rev.txt")]
    from areapanel.operators import apply_in_order

    again = apply_in_order(current, county.extract_rows(late), county.CURRENT_KEY)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.collect()))
