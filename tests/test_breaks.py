"""Trend breaks and natural classes, against trying every possibility."""

import random
from itertools import combinations

import numpy as np
import pytest

from areapanel.operators.breaks import natural_breaks, trend_pieces
from areapanel.plans.state_shapes import natural_classes, rate_joinpoints


def best_breaks(years, values):
    n, options = len(years), []
    for k in range(4):
        for at in combinations(years, k):
            between = [-1, *(years.index(b) for b in at), n]
            if k and min(b - a - 1 for a, b in zip(between, between[1:])) < 2:
                continue
            basis = np.array([[1, x - 2000, *(max(0, x - b) for b in at)] for x in years], float)
            q, _ = np.linalg.qr(basis)
            y = np.array(values)
            left = ((y - q @ (q.T @ y)) ** 2).sum()
            score = -np.inf if left < 1e-20 else n * np.log(left / n) + 2 * (k + 1) * np.log(n)
            options.append((score, k, at))
    return min(options)[2]


def test_trend_breaks_match_every_choice():
    rnd = random.Random(8)
    for n in (2, 3, 4, 5, 8, 12, 20, 20, 20, 20):
        years = sorted(rnd.sample(range(2000, 2020), n))
        turns = [rnd.uniform(-1, 1) for _ in range(4)]
        values = [sum(t * max(0, y - s) for t, s in zip(turns, (1999, 2005, 2010, 2014))) * 1e-3 + rnd.gauss(0, 1e-3) for y in years]
        pieces = trend_pieces(years, values)
        assert tuple(p[0] for p in pieces[1:]) == best_breaks(years, values)
        assert [pieces[0][0], pieces[-1][1]] == [years[0], years[-1]]


def test_known_trends(spark):
    rows = [("up", 2000 + i, 0.01 * min(i, 6) - 0.02 * max(0, i - 6)) for i in range(14)]
    rows += [("up", 2000, None), ("one", 2003, 1.0), ("two", 2003, 1.0), ("two", 2005, 3.0), ("two", 2005, 5.0), ("none", 2001, None)]
    found = sorted(map(tuple, rate_joinpoints(spark.createDataFrame(rows, "area string, period int, rate_percent double")).collect()))
    assert found == [
        ("one", 2003, 2003, None), ("two", 2003, 2005, pytest.approx(1.5)),
        ("up", 2000, 2006, pytest.approx(0.01)), ("up", 2006, 2013, pytest.approx(-0.02)),
    ]


def best_cuts(values):
    distinct = sorted(set(values))
    if len(distinct) <= 3:
        return distinct[:-1]
    spread = lambda part: sum((v - sum(part) / len(part)) ** 2 for v in part)
    options = []
    for a, b in combinations(distinct[:-1], 2):
        parts = [v for v in values if v <= a], [v for v in values if a < v <= b], [v for v in values if v > b]
        options.append((sum(map(spread, parts)), a, b))
    least = min(options)[0]
    return list(min((a, b) for s, a, b in options if s <= least * (1 + 1e-9)))


def test_natural_breaks_match_every_cut():
    rnd = random.Random(9)
    for size in (1, 2, 3, 4, 6, 15, 40):
        for step in (1, 0.5, 0.001):
            values = [rnd.randint(0, 12) * step + 1000 for _ in range(size)]
            distinct, counts = np.unique(values, return_counts=True)
            assert natural_breaks(distinct, counts) == best_cuts(values)
    assert natural_breaks(np.array([1.0, 2.0, 3.0, 4.0]), np.ones(4, int)) == [1.0, 2.0]


def test_classes_follow_gaps(spark):
    rates = [0.1, 0.11, 0.5, 0.51, 0.9, None]
    rows = [(f"s{i}", i, 2007, r, c) for i, (r, c) in enumerate(zip(rates, [5.0, 5.0, None, 9.0, 5.0, 9.0]))] + [("t", 9, 2008, 1.0, 1.0)]
    given = spark.createDataFrame(rows, "area string, area_code long, period int, rate_percent double, covariate_percent double")
    found = {r.area: r.bimode for r in natural_classes(given).collect()}
    assert found == {"s0": "1.1", "s1": "1.1", "s2": None, "s3": "2.2", "s4": "1.3", "s5": None, "t": "1.1"}
