"""Year tables, CSV sources, name matching and class checks, with answers worked out by hand.

All rows here are made up for the tests.
"""

import os
import tempfile
from datetime import datetime

import pytest

from areapanel.plans import county, layers, quality, state, trends, year_tables
from areapanel.plans.window import StudyWindow
from areapanel.sources import SCHEMAS, Tables, read_csv
from areapanel.sources.tables import STATISTICS

YEARS = StudyWindow(2007, 2008)


def extract(name, code, year, deaths, population="1000", received=datetime(2008, 6, 1)):
    return ("s", "00001", f"{name} County, AA", code, year, "Suicide", deaths, population, "1", None, received, "f")


def county_rows(spark, rows):
    return county.extract_rows(spark.createDataFrame(rows, SCHEMAS["county_deaths"]), keep_raw=("deaths",))


def unemployment(spark, rates):
    cells = [(f"{name} County", "AA", *[rate] * 15) for name, rate in rates.items()]
    return county.unemployment_panel(spark.createDataFrame(cells, SCHEMAS["county_unemployment"]), YEARS)


def test_classes_under_suppression(spark):
    # Rates with hidden counts as null, 1 and 9: A 0.5 always, B 1.0 always, C hidden.
    rows = [extract("A", "01", 2007, "5"), extract("B", "02", 2007, "10"), extract("C", "03", 2007, "Suppressed")]
    found = trends.class_sensitivity(county.current_counts(county_rows(spark, rows)), unemployment(spark, {"A": "1", "B": "2", "C": "3"}), YEARS)
    got = {r.area: (r.suppressed, r.bimode, r.bimode_low, r.bimode_high, r.stable) for r in found.collect()}
    assert got == {
        "A County": (False, "1.2", "1.2", "1.1", False),
        "B County": (False, "2.3", "2.3", "2.3", True),
        "C County": (True, "3.1", "3.1", "3.2", False),
    }


def test_classes_changed_by_later_extracts(spark):
    late = datetime(2010, 1, 1)
    rows = [extract("A", "01", 2007, "10"), extract("B", "02", 2007, "20"), extract("C", "03", 2007, "30"),
            extract("B", "02", 2007, "40", received=late), extract("D", "04", 2008, "10", received=late)]
    found = trends.class_revisions(county_rows(spark, rows), unemployment(spark, {"A": "1", "B": "2", "C": "3", "D": "4"}), YEARS)
    got = {(int(r.area_code), r.period): (r.first_classes, r.current_classes) for r in found.collect()}
    assert got[2, 2007] == (["2.2"], ["2.3"]) and got[3, 2007] == (["3.3"], ["3.2"])
    # 2008 closed at the start of 2010, when D's only row came in.
    assert got[4, 2008] == ([], ["1.1"]) and len(got) == 3


def test_names_that_differ_in_case_are_matched(spark):
    deaths = spark.createDataFrame([(2007, "x", "Suicide", "VALE OF THE SEA", "5", "1")], SCHEMAS["cause_deaths"])
    people = spark.createDataFrame([("Vale of the Sea", 6000, *["1000"] * 20)], SCHEMAS["state_population"])
    rates = spark.createDataFrame([("vale of the sea", *["4.0"] * 15)], SCHEMAS["state_unemployment"])
    shapes = spark.createDataFrame([(1, b"x", 1, "Vale of The Sea")], SCHEMAS["state_boundaries"])
    assert state.state_study(deaths, people, rates, YEARS).count() == 0
    found = layers.matched_state_maps(state.state_study(deaths, people, rates, YEARS, match_names=True), shapes).collect()
    assert [(r.area, r.area_code, r.bimode, bytes(r.geometry)) for r in found] == [("Vale Of The Sea", 6, "1.1", b"x")]


def test_year_tables_have_the_published_columns(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    events, people = state.event_panel(t.cause_deaths, YEARS), state.population_panel(t.state_population, YEARS)
    covariate = state.unemployment_panel(t.state_unemployment, YEARS)
    rates = state.suicide_rates(events, people)
    levels = state.levels(rates, covariate)
    rows = [extract("A", "01", 2007, "5"), extract("A", "01", 2008, "7")]
    counties = county.levels(county.current_counts(county_rows(spark, rows)), unemployment(spark, {"A": "1"}), YEARS)
    out = tempfile.mkdtemp(prefix="areapanel-years-")
    found = year_tables.publish({
        "state_unemployment": covariate, "state_population": people, "state_suicides": events, "state_rates": rates, "state_levels": levels,
        "state_changes": state.changes(levels), "county_levels": counties, "county_changes": county.changes(counties),
    }, out, YEARS).collect()
    assert len({r.table_name for r in found}) == len(os.listdir(out)) == 14
    county_table = [(r.column_name, r.position, r.rows, r.filled, r.lowest, r.highest) for r in found if r.table_name == "county_suicide_unemployment_diff_07_08"]
    assert county_table[:4] == [
        ("county", 1, 1, 1, None, None), ("geoid20", 2, 1, 1, None, None), ("suicides_07", 3, 1, 1, 5.0, 5.0), ("suicides_08", 4, 1, 1, 7.0, 7.0),
    ]


def test_statistics_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="areapanel-csv-")
    header = ["extra", *reversed(SCHEMAS["county_deaths"].names)]
    cells = {"county": 'A ""x"" County, AA', "notes": "two\nlines", "deaths": " 5\t", "state": "NA", "year": "2007",
             "received_at": "2008-01-02 03:04:05.000006", "source_file": "a\\b"}
    with open(f"{folder}/county_deaths.csv", "w", encoding="utf-8") as file:
        file.write(",".join(header) + "\n" + ",".join(f'"{cells.get(c, "")}"' for c in header) + "\n")
    (row,) = Tables(spark, folder, csv=True).county_deaths.collect()
    assert (row.county, row.notes, row.deaths, row.state, row.year, row.injury_intent) == ('A "x" County, AA', "two\nlines", " 5\t", "NA", 2007, None)
    assert row.received_at == datetime(2008, 1, 2, 3, 4, 5, 6) and row.source_file == "a\\b"
    assert county.extract_rows(Tables(spark, folder, csv=True).county_deaths.fillna({"injury_intent": "Suicide"})).first().events == 5
    with open(f"{folder}/state_population.csv", "w", encoding="utf-8") as file:
        file.write("state_name,state_fips\nX,6000\n")
    with pytest.raises(ValueError, match="pop_2000"):
        Tables(spark, folder, csv=True).state_population
    with pytest.raises(Exception, match="MALFORMED|alformed"):
        read_csv(spark, f"{folder}/county_deaths.csv", multi_line=False).collect()
    assert "county_boundaries" not in STATISTICS


def test_county_changes_and_their_classes(spark):
    # Rates 1, 2, 3 become 4, 2, 1; unemployment stays, so its tiles follow the county codes.
    rows = [extract(n, c, y, str(d)) for n, c, a, b in (("A", "01", 10, 40), ("B", "02", 20, 20), ("C", "03", 30, 10)) for y, d in ((2007, a), (2008, b))]
    levels = county.levels(county.current_counts(county_rows(spark, rows)), unemployment(spark, {"A": "1", "B": "2", "C": "3"}), YEARS)
    want = {"A County": (10, 40, 3.0, 0.0, "1.3"), "B County": (20, 20, 0.0, 0.0, "2.2"), "C County": (30, 10, -2.0, 0.0, "3.1")}
    for found in (county.changes(levels), county.window_change(levels, YEARS)):
        got = {r.area: (r.events_from, r.events_to, round(r.rate_percent_diff, 9), r.covariate_percent_diff, r.bimode) for r in found.collect()}
        assert got == want


def test_county_sums_against_state_counts(spark):
    # Two known counties and a hidden one against a state total of 40.
    rows = [extract("A", "01", 2007, "10"), extract("B", "02", 2007, "20"), extract("C", "03", 2007, "Suppressed")]
    counties = county.extract_rows(spark.createDataFrame([("aa land", *r[1:]) for r in rows], SCHEMAS["county_deaths"]), keep_raw=("state",))
    states = spark.createDataFrame([("Aa Land", 2007, 40)], "area string, period int, events long")
    found = quality.state_county_consistency(county.current_counts(counties), states, YEARS).collect()
    assert [tuple(r) for r in found] == [("Aa Land", 2007, 40, 30, 1, 10)]


def test_csv_files_without_line_breaks_can_be_split(spark, tmp_dir):
    columns = SCHEMAS["cause_deaths"].names
    with open(f"{tmp_dir}/cause_deaths.csv", "w", encoding="utf-8") as file:
        file.write(",".join(columns) + "\n" + '2007,"a, ""b""",Suicide,Ash,"1,500",\n' * 3)
    whole, split = (Tables(spark, tmp_dir, csv=True, multi_line=m).cause_deaths for m in (True, False))
    assert split.collect() == whole.collect() and split.first().deaths == "1,500"
