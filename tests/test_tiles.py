"""Equal-count tiles: both strategies against a brute-force ntile."""

import random

import pytest

from areapanel.operators import bivariate_class, quantile_tile


def brute_tiles(rows, k):
    """ntile(k) by hand: rows are (group, value, tie) sorted NULLs first."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, items in groups.items():
        items.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0.0, r[2]))
        n = len(items)
        q, m = divmod(n, k)
        pos = 0
        for t in range(1, k + 1):
            size = q + (1 if t <= m else 0)
            for r in items[pos:pos + size]:
                out[r[2]] = t
            pos += size
    return out


def make_rows(seed, n, groups, null_share, distinct_values):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of all rows, as a hot key would.
        g = "hot" if rng.random() < 0.34 else f"g{rng.randrange(groups)}"
        v = None if rng.random() < null_share else float(rng.randrange(distinct_values))
        rows.append((g, v, f"id{i:06d}"))
    return rows


@pytest.mark.parametrize("k", [2, 3, 4, 5, 7])
@pytest.mark.parametrize("strategy", ["window", "sharded"])
def test_tiles_match_brute_force(spark, k, strategy):
    rows = make_rows(k, 600, 4, 0.2, 15)
    df = spark.createDataFrame(rows, "g string, v double, id string")
    got = {r.id: r.tile for r in quantile_tile(df, "v", ["g"], ["id"], k=k, strategy=strategy).collect()}
    assert got == brute_tiles(rows, k)


def test_sharded_handles_tiny_groups_and_null_groups(spark):
    rows = [("a", 1.0, "x1"), ("a", None, "x2"), (None, 3.0, "x3"), (None, 3.0, "x4"), ("b", 2.0, "x5")]
    df = spark.createDataFrame(rows, "g string, v double, id string")
    got = {r.id: r.tile for r in quantile_tile(df, "v", ["g"], ["id"], k=3, strategy="sharded").collect()}
    assert got == {"x2": 1, "x1": 2, "x3": 1, "x4": 2, "x5": 1}


def test_tile_sizes_differ_by_at_most_one_and_never_fall(spark):
    rows = make_rows(11, 1000, 3, 0.1, 40)
    df = spark.createDataFrame(rows, "g string, v double, id string")
    out = quantile_tile(df, "v", ["g"], ["id"], k=3, strategy="sharded").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r)
    for items in by_group.values():
        sizes = [sum(1 for r in items if r.tile == t) for t in (1, 2, 3)]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        items.sort(key=lambda r: (r.v is not None, r.v or 0.0, r.id))
        assert [r.tile for r in items] == sorted(r.tile for r in items)


def test_results_survive_repartitioning(spark):
    rows = make_rows(5, 400, 5, 0.15, 10)
    df = spark.createDataFrame(rows, "g string, v double, id string")
    base = {r.id: r.tile for r in quantile_tile(df, "v", ["g"], ["id"]).collect()}
    again = {r.id: r.tile for r in quantile_tile(df.repartition(13), "v", ["g"], ["id"]).collect()}
    assert base == again


def test_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([("a", 1.0, "p"), ("a", 2.0, "q")], "g string, v double, id string")
    for strategy in ("window", "sharded"):
        got = {r.id: r.tile for r in quantile_tile(df, "v", ["g"], ["id"], strategy=strategy).collect()}
        assert got == {"p": 1, "q": 2}


def test_bivariate_strategies_agree(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(3)}", rng.choice([None, 1.0, 2.0, 3.0, rng.random()]),
             rng.choice([None, 5.0, rng.random()]), f"a{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, x double, y double, area string")
    w = {r.area: r.bimode for r in bivariate_class(df, "x", "y", ["g"], ["area"], other_measure_breaks_ties=True).collect()}
    s = {r.area: r.bimode for r in bivariate_class(df, "x", "y", ["g"], ["area"], other_measure_breaks_ties=True,
                                                  strategy="sharded").collect()}
    assert w == s


def test_one_dominant_group_is_ranked_exactly(spark):
    rows = [("big", i, float((i * 37) % 500)) for i in range(900)] + [("small", i, float(i)) for i in range(1000, 1004)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {r.id: r.tile for r in quantile_tile(df, "v", ["g"], ["id"], k=3, strategy="sharded").collect()}
    ranked = sorted(rows[:900], key=lambda r: (r[2], r[1]))
    assert [got[r[1]] for r in ranked] == [1] * 300 + [2] * 300 + [3] * 300
    assert [got[i] for i in range(1000, 1004)] == [1, 1, 2, 3]
