"""Approximate jobs: results within their stated error bounds of brute force."""

import os

from pyspark.sql import functions as F

from areapanel import jobs

DATA_FOLDERS = ["odd", "sf0.01"]


def test_rate_deciles_within_rank_bound(spark, data_root):
    for folder in DATA_FOLDERS:
        data = os.path.join(data_root, folder)
        got = jobs.approx_rate_deciles(spark, data).collect()
        rates = {}
        levels = jobs._current(spark, data).filter(
            (F.col("intent") == "Suicide") & F.col("period").between(2007, 2011)
        ).select("state_abbr", "period", (F.lit(100.0) * F.try_divide(F.col("events").cast("double"),
                                                                      F.col("population").cast("double")))
                 .alias("r")).filter(F.col("r").isNotNull()).collect()
        for r in levels:
            rates.setdefault((r.state_abbr, r.period), []).append(r.r)
        assert {(r.state_abbr, r.period) for r in got} == set(rates)
        for r in got:
            values = sorted(rates[(r.state_abbr, r.period)])
            n = len(values)
            assert r.n == n
            ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert ranks, "value must be one of the group's rates"
            target = r.q * n / 10
            assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_reporting_counties_exact(spark, data_root):
    data = os.path.join(data_root, "odd")
    got = {(r.state_code, r.year): r.counties for r in jobs.approx_reporting_counties(spark, data).collect()}
    raw = spark.read.parquet(os.path.join(data, "county_deaths.parquet")).filter(
        F.col("injury_intent").isNotNull() & F.col("year").isNotNull()
    ).collect()
    want = {}
    for r in raw:
        key = (r.state_code, r.year)
        want.setdefault(key, set())
        if r.county_code is not None:
            code = r.county_code if len(r.county_code) >= 11 else r.county_code.rjust(11, "0")
            want[key].add(code)
    assert got == {k: len(v) for k, v in want.items()}


def test_approx_county_levels_equal_exact(spark, data_root):
    data = os.path.join(data_root, "odd")
    a = jobs.approx_county_levels(spark, data)
    b = jobs.county_levels(spark, data)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
