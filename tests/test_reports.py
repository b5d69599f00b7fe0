"""Reports on hand-built edge rows with answers worked out by hand.

All rows here are made up for the tests.
"""

import datetime

import pytest

from areapanel.plans import county, quality, trends
from areapanel.sources.tables import SCHEMAS

T0 = datetime.datetime(2008, 6, 1)


def extract(spark, rows):
    full = []
    for r in rows:
        base = dict(state="Oak", state_code="00041", county="Ash County, OR", county_code="00041000001",
                    year=2007, injury_intent="Suicide", deaths="10", population="50000", crude_rate="20.0",
                    notes=None, received_at=T0, source_file="a.txt")
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, SCHEMAS["county_deaths"])


def test_reject_reasons_take_the_first_match(spark):
    df = extract(spark, [
        dict(county=None, year=None, injury_intent=None, notes="Footer text", deaths=None),
        dict(injury_intent=None, notes="Total"),
        dict(injury_intent=None, notes=None),
        dict(year=None),
        dict(deaths="Suppressed", population="Not Applicable"),
        dict(deaths="Missing"),
        dict(population="Not Applicable"),
        dict(deaths=" 12 "),
        dict(deaths="12.0"),
    ])
    got = [r.reason for r in quality.extract_rejects(df).collect()]
    assert got == ["footer", "subtotal", "incomplete", "incomplete", "suppressed", "not_numeric", "not_numeric"]


def test_revision_history_breaks_time_ties_by_smallest_count(spark):
    t1, t2 = datetime.datetime(2008, 1, 1), datetime.datetime(2010, 1, 1)
    df = extract(spark, [
        dict(deaths="9", received_at=t1), dict(deaths="Suppressed", received_at=t1, source_file="b.txt"),
        dict(deaths="7", received_at=t2, source_file="r1.txt"), dict(deaths="5", received_at=t2, source_file="r2.txt"),
        dict(deaths="5", received_at=t2, source_file="r2.txt"),
    ])
    got = quality.revision_history(county.extract_rows(df)).collect()
    assert [(r.versions, r.first_events, r.current_events) for r in got] == [(4, 9, 5)]
    current = county.current_counts(county.extract_rows(df)).collect()
    assert sorted(r.events for r in current) == [5, 7]


def test_late_arrival_boundary(spark):
    df = extract(spark, [
        dict(received_at=datetime.datetime(2009, 1, 1, 0, 0, 0)),
        dict(received_at=datetime.datetime(2008, 12, 31, 23, 59, 59)),
        dict(received_at=datetime.datetime(2010, 3, 1, 12, 0, 0)),
    ])
    got = sorted(r.days_late for r in quality.late_arrivals(df).collect())
    assert got == [366, 790]


def test_panel_gaps_and_persistence(spark):
    rows = []
    for code, years, classes in [("A", [2007, 2009], ["3.3", "3.3"]),
                                 ("B", [2007, 2008, 2009, 2010, 2011], ["3.3"] * 5),
                                 ("C", [2007, 2008, 2009, 2010, 2011], ["3.3"] * 4 + ["3.2"])]:
        for y, b in zip(years, classes):
            rows.append((f"{code} County", code, "OR", y, 100, 1, 1.0 * y, 5.0, b))
    levels = spark.createDataFrame(rows, county.LEVEL_SCHEMA)
    gaps = quality.panel_gaps(levels.limit(0).select(
        "area", "period"), levels)
    assert sorted((r.area_key, r.period) for r in gaps.collect()) == [("A", 2008), ("A", 2010), ("A", 2011)]
    high = trends.persistent_high(levels).collect()
    assert [(r.area_code, r.years, r.mean_rate_percent) for r in high] == [("B", 5, pytest.approx(2009.0))]


def test_code_repair(spark):
    df = extract(spark, [dict(county_code="41000001"), dict(county_code="41000001"),
                         dict(county_code="4100A001"), dict(county_code="123456789012")])
    boundaries = spark.createDataFrame([(1, "00041000001")], "ogc_fid bigint, geoid20 string")
    got = sorted(tuple(r) for r in quality.code_repair(df, boundaries).collect())
    assert got == [("123456789012", None, 1, False), ("41000001", "00041000001", 2, True),
                   ("4100A001", None, 1, False)]


def test_intent_mix_leaves_suppressed_counts_out(spark):
    df = extract(spark, [
        dict(deaths="10"),
        dict(county_code="00041000002", county="Elm County, OR", deaths="Suppressed"),
        dict(injury_intent="Homicide", deaths="30"),
        dict(state_code="00006", county_code="00006000001", county="Fir County, WM", deaths="Suppressed"),
    ])
    mix = trends.intent_mix(county.current_counts(county.extract_rows(df)))
    got = sorted(tuple(r) for r in mix.collect())
    assert got == [
        ("00006", 2007, "Suicide", 1, 0, None, None),
        ("00041", 2007, "Homicide", 1, 1, 30, pytest.approx(75.0)),
        ("00041", 2007, "Suicide", 2, 1, 10, pytest.approx(25.0)),
    ]


@pytest.mark.parametrize("strategy", ["window", "sharded"])
def test_county_rate_trend_slopes_and_tiles(spark, strategy):
    df = extract(spark, [
        dict(county="Ashe County, OR", deaths="500"),
        dict(year=2009, deaths="1500"),
        dict(county_code="00041000002", county="Elm County, OR", deaths="700"),
        dict(county_code="00041000003", county="Fir County, OR", year=2008, deaths="1000"),
        dict(county_code="00041000003", county="Fir County, OR", year=2008, deaths="1000"),
        dict(county_code="00041000003", county="Fir County, OR", year=2010, deaths="1000"),
        dict(county_code="00041000004", county="Oak County, OR", year=2012, deaths="100"),
    ])
    trend = trends.county_rate_trend(county.current_counts(county.extract_rows(df)), strategy=strategy)
    got = sorted((r.area_code, r.area, r.years, r.slope_percent_per_year, r.tile) for r in trend.collect())
    assert got == [
        ("00041000001", "Ash County", 2, pytest.approx(1.0), 3),
        ("00041000002", "Elm County", 1, None, 1),
        ("00041000003", "Fir County", 2, pytest.approx(0.0), 2),
    ]


def test_association_with_ties_and_constant_groups(spark):
    rows = [("a", 1.0, 10.0), ("a", 2.0, 20.0), ("a", 2.0, 60.0), ("a", 4.0, 30.0), ("a", None, 1.0), ("b", 1.0, 5.0), ("b", 1.0, 6.0), ("c", 1.0, None)]
    df = spark.createDataFrame(rows, "g string, covariate_percent double, rate_percent double")
    got = {r.g: r for r in trends.association(df, ["g"]).collect()}
    # Ranks in a: 1, 2.5, 2.5, 4 and 1, 2, 4, 3; deviations multiply to 3 with squares 4.5 and 5.
    assert got["a"].areas == 4 and got["a"].rank_correlation == pytest.approx(3 / (4.5 * 5) ** 0.5)
    # Means 2.25 and 30: products 20, squares 4.75 and 1400.
    assert got["a"].slope == pytest.approx(20 / 4.75) and got["a"].correlation == pytest.approx(20 / (4.75 * 1400) ** 0.5)
    assert tuple(got["b"]) == ("b", 2, None, None, None) and set(got) == {"a", "b"}
