"""Rate clusters and the unemployment effect, against brute force."""

import math
import random

import numpy as np
import pytest

from areapanel.operators.neighbours import nearest_neighbours
from areapanel.plans.effects import rate_clusters, unemployment_effect


def point(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def brute_force(places, k):
    found = {}
    for by, key, lat, lon in places:
        others = [(sum((a - b) ** 2 for a, b in zip(point(lat, lon), point(*o[2:]))), o[1]) for o in places if o[0] == by and o[1] != key]
        found[by, key] = {o for _, o in sorted(others)[:k]}
    return found


@pytest.mark.parametrize("k", [1, 8])
def test_nearest_neighbours_match_all_pairs(spark, k):
    rnd = random.Random(k)
    spots = [(rnd.uniform(40, 42), rnd.uniform(-5, 5)) for _ in range(150)]  # a crowd
    spots += [(rnd.uniform(-90, 90), rnd.choice((-180.0, 179.99, rnd.uniform(-180, 180)))) for _ in range(40)]
    spots += [(90.0, 0.0), (89.9, 170.0), (89.9, -10.0), (-90.0, 5.0)] + [(10.0, 20.0)] * 12  # poles and ties
    places = [(2007, f"{i:03}", *spot) for i, spot in enumerate(spots)] + [(2008, f"{i:03}", *spot) for i, spot in enumerate(spots[:5])]
    places += [(2009, "alone", 1.0, 1.0)]
    given = spark.createDataFrame(places, "period int, code string, lat double, lon double").repartition(4)
    found = {(p[0], p[1]): set() for p in places}
    for r in nearest_neighbours(given, "code", "period", "lat", "lon", k).collect():
        found[r.period, r.code].add(r.near)
    assert found == brute_force(places, k)


def test_hot_and_cold_spots(spark):
    # Two groups of three, one with high rates; the last county has no place.
    rates = [(f"c{i}", 2007, 3.0 if i < 3 else 1.0) for i in range(6)] + [("c0", 2007, 5.0), ("c1", 2007, None), ("lost", 2007, 99.0), ("one", 2008, 1.0)]
    places = [(i, f"c{i}", "+10.5" if i < 3 else " -10.5", f"{i}") for i in range(6)] + [(9, "c0", "80", "80"), (10, "lost", "91", "0"), (11, "one", "0", "0")]
    found = {r.area_code: r for r in rate_clusters(
        spark.createDataFrame(rates, "area_code string, period int, rate_percent double"),
        spark.createDataFrame(places, "ogc_fid long, geoid20 string, intptlat20 string, intptlon20 string"), neighbours=2).collect()}
    assert found.keys() == {*(f"c{i}" for i in range(6)), "one"}
    assert [found[f"c{i}"].cluster for i in range(6)] == ["HH"] * 3 + ["LL"] * 3
    assert found["c0"].rate_percent == 4.0 and found["c1"].neighbour_rate_percent == 3.5
    assert (found["one"].neighbours, found["one"].neighbour_rate_percent, found["one"].cluster) == (0, None, None)


def dense(rows):
    """Slope and error from the full design matrix."""
    counties, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[c == r[0] for c in counties] + [p == r[1] for p in periods] for r in rows], float)
    x, y = np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    left = x - design @ np.linalg.lstsq(design, x, rcond=None)[0]
    if np.abs(left).max() < 1e-9:
        return None, None
    full = np.column_stack([design, x])
    fit = np.linalg.lstsq(full, y, rcond=None)[0]
    free = len(rows) - np.linalg.matrix_rank(full)
    residual = ((y - full @ fit) ** 2).sum()
    return fit[-1], (residual / free / (left**2).sum()) ** 0.5 if free else None


def test_unemployment_effect_matches_the_dense_solution(spark):
    rnd = random.Random(7)
    states = {}
    for s in range(25):
        size, years = rnd.randint(1, 9), rnd.randint(1, 6)
        rows = [(f"c{c}", 2005 + t, round(rnd.uniform(2, 12), 1), rnd.uniform(0, 0.05)) for c in range(size) for t in range(years) if rnd.random() < 0.8]
        states[f"S{s}"] = rows + rows[: s % 3]
    states["sum"] = [(f"c{c}", 2005 + t, 1.1 * c + 0.3 * t, rnd.random()) for c in range(5) for t in range(5)]
    states["apart"] = [(f"c{c}", 2005 + t + 3 * (c % 2), round(rnd.uniform(2, 12), 1), rnd.random()) for c in range(8) for t in range(3)]
    states = {s: rows for s, rows in states.items() if rows}
    data = [(s, *r) for s, rows in states.items() for r in rows] + [("S1", "c0", 2006, None, 0.1), ("none", "c0", 2006, 1.0, None)]
    given = spark.createDataFrame(data, "state_abbr string, area_code string, period int, covariate_percent double, rate_percent double")
    found = {r.state_abbr: r for r in unemployment_effect(given.repartition(4), list(range(2005, 2020))).collect()}
    assert found.keys() == states.keys()
    for state, rows in states.items():
        slope, error = dense(rows)
        assert (found[state].counties, found[state].observations) == (len({r[0] for r in rows}), len(rows))
        assert found[state].slope == (slope if slope is None else pytest.approx(slope, abs=1e-9))
        assert found[state].std_error == (error if error is None else pytest.approx(error, abs=1e-9))
    assert found["sum"].slope is None and found["apart"].std_error
