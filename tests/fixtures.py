"""Small hand-made input tables in the raw layouts, with known answers.

All names, codes and counts here are invented for the tests.
"""

from areapanel.sources.tables import SCHEMAS


def _wide(prefix, first, last, values_by_year):
    return {f"{prefix}{y}": values_by_year.get(y) for y in range(first, last + 1)}


def state_tables(spark):
    """A two-year state study with case noise, separators, gaps and a tie."""
    pop = [
        ("Alder", 1000, {2006: "90000", 2007: "100000", 2008: "100000"}),
        ("Birch", 2000, {2006: "190000", 2007: "200000", 2008: "200000"}),
        ("Cedar Of North", 4000, {2006: "390000", 2007: "400000", 2008: "400000"}),
        ("Dune", 5000, {2006: "9900000", 2007: "10000000", 2008: "10000000"}),
        ("Elm", 6000, {2006: "490000", 2007: "500000", 2008: "500000"}),
        ("Fir", 8000, {2006: "50000", 2007: "50000", 2008: "50000"}),
    ]
    pop_rows = []
    for name, fips, vals in pop:
        wide = _wide("pop_", 2000, 2019, vals)
        pop_rows.append({"state_name": name, "state_fips": fips, **wide})
    population = spark.createDataFrame(pop_rows, SCHEMAS["state_population"])

    deaths = [
        (2006, "Suicide", "Alder", "7"),
        (2007, "Cancer", "Alder", "99"),
        (2007, "Suicide", "ALDER", "10"),
        (2007, "Suicide", "Birch", "40"),
        (2007, "Suicide", "Cedar of North", "120"),
        (2007, "Suicide", "Dune", "1,500"),
        (2007, "Suicide", "Elm", "125"),
        (2007, "Suicide", "Fir", "5"),
        (2007, "Suicide", "United States", "1,800"),
        (2008, "Suicide", "Alder", "14"),
        (2008, "Suicide", "Birch", "36"),
        (2008, "Suicide", "Cedar of North", "124"),
        (2008, "Suicide", "Dune", "1,700"),
        (2008, "Suicide", "Elm", "n/a"),
    ]
    cause_deaths = spark.createDataFrame(
        [(y, f"{c} (code)", c, s, d, None) for y, c, s, d in deaths], SCHEMAS["cause_deaths"]
    )

    unemp = [
        ("alder", {2007: "4.0", 2008: "6.0"}),
        ("birch", {2007: "5.0", 2008: "5.5"}),
        ("cedar of north", {2007: "3.0", 2008: "7.0"}),
        ("dune", {2007: "6.0", 2008: "7.0"}),
        ("elm", {2007: "8.0", 2008: "9.0"}),
    ]
    unemployment = spark.createDataFrame(
        [{"state": s, **_wide("annual_", 2005, 2019, v)} for s, v in unemp], SCHEMAS["state_unemployment"]
    )
    return cause_deaths, population, unemployment


def county_tables(spark):
    """One county year with a suppressed count, a blank covariate and another state."""
    import datetime

    t = datetime.datetime(2008, 6, 1)
    rows = [
        ("Oak", "00041", "Ash County, OR", "41001", 2007, "Suicide", "10", "50000", "20.0", None, t, "a.txt"),
        ("Oak", "00041", "Ash County, OR", "41001", 2007, "Homicide", "2", "50000", "4.0", None, t, "a.txt"),
        ("Oak", "00041", "Bay County, OR", "41003", 2007, "Suicide", "30", "100000", "30.0", None, t, "a.txt"),
        ("Oak", "00041", "Cove County, OR", "41005", 2007, "Suicide", "Suppressed", "8000", "Suppressed",
         None, t, "a.txt"),
        ("Palm", "00006", "Dale County, CA", "06001", 2007, "Suicide", "20", "200000", "10.0", None, t, "a.txt"),
        ("Oak", "00041", "Ash County, OR", "41001", 2007, None, "12", "50000", "24.0", "Total", t, "a.txt"),
        (None, None, None, None, None, None, None, None, None, "Footer note", t, "a.txt"),
    ]
    county_deaths = spark.createDataFrame(rows, SCHEMAS["county_deaths"])
    unemp = [
        ("Ash County", "OR", {2007: "5.0"}),
        ("Bay County", "OR", {2007: ""}),
        ("Cove County", "OR", {2007: "7.5"}),
        ("Dale County", "CA", {2007: "6.0"}),
    ]
    county_unemployment = spark.createDataFrame(
        [{"county": c, "state_abbr": a, **_wide("annual_", 2005, 2019, v)} for c, a, v in unemp],
        SCHEMAS["county_unemployment"],
    )
    return county_deaths, county_unemployment
