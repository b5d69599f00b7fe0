"""Completed counts, smoothed rates and repaired names, against direct computation."""

import random
from collections import defaultdict

import pytest

from areapanel.plans.estimates import complete_counts, smooth_rates
from areapanel.plans.names import repair_names

CELLS = "area string, area_code string, state_abbr string, period int, population long, events long, raw_state string, raw_deaths string"


def completed(spark, cells, totals):
    current = spark.createDataFrame([(a, a, "XX", p, n, e, s, d) for a, s, p, n, e, d in cells], CELLS).repartition(3)
    states = spark.createDataFrame(totals, "area string, period int, events long")
    return {r.area: r for r in complete_counts(current, states).collect()}


def test_remainder_is_shared_by_population(spark):
    cells = [
        # 100 - 80 = 20 left over: 9 for the largest, then 2 : 1 for the others.
        ("a", "ASH", 2007, 1000, 80, "80"), ("b", "ASH", 2007, 90_000, None, "Suppressed"),
        ("c", "Ash", 2007, 2000, None, "Suppressed"), ("d", "ash", 2007, 1000, None, "Missing"),
        ("e", "Ash", 2008, 10, None, "Suppressed"), ("f", "Ash", 2008, None, 3, "3"),  # total too small
        ("g", "Elm", 2007, 10, None, "Suppressed"), ("h", "Elm", 2007, 10, None, "Suppressed"),  # total too large
        ("i", "Oak", 2007, 10, None, "Suppressed"), ("j", None, 2007, 10, 4, "4"),  # no total
        ("k", "Fir", 2007, 10, 4, "4"),
    ]
    totals = [("Ash", 2007, 100), ("Ash", 2008, 3), ("Elm", 2007, 10), ("Elm", 2007, 30), ("Fir", 2007, 4)]
    found = completed(spark, cells, totals)
    share = {a: (r.completed_events, r.reconciled) for a, r in found.items()}
    assert share["b"] == (9.0, True)
    assert share["c"] == (pytest.approx(22 / 3), True) and share["d"] == (pytest.approx(11 / 3), True)
    assert share["e"] == (1.0, False) and share["f"] == (3.0, False)
    assert share["g"] == share["h"] == (9.0, False)
    assert share["i"] == (None, False) and share["j"] == (4.0, False) and share["k"] == (4.0, True)


def test_completed_counts_match_bisection(spark):
    rnd = random.Random(5)
    cells, totals = [], []
    for group in range(60):
        kinds = [("Suppressed", "Missing", "7"), ("Suppressed", "7"), ("Suppressed",)][group % 3]
        for i in range(rnd.randint(1, 12)):
            text = rnd.choice(kinds)
            cells.append((f"{group}-{i}", f"S{group}", 2007, rnd.choice((None, 0, 5, 100, 100, rnd.randint(1, 10**6))), 7 if text == "7" else None, text))
        totals.append((f"S{group}", 2007, rnd.randint(0, 130)))
    found = completed(spark, cells, totals)
    groups = defaultdict(list)
    for area, state, _, people, events, text in cells:
        groups[state].append((area, max(people or 1, 1), events, text))
    for state, _, total in totals:
        def share(factor):
            bounded = lambda n, text: min(9, max(1, factor * n)) if text == "Suppressed" else factor * n
            return {a: e if e is not None else bounded(n, text) for a, n, e, text in groups[state]}
        low, high = 0.0, 1e6
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(share(middle).values()) < total else (low, middle)
        want = share(high if total > sum(share(0).values()) else 0)
        for area, count in want.items():
            assert found[area].completed_events == pytest.approx(count, abs=1e-6)
            assert found[area].reconciled == (abs(sum(want.values()) - total) < 1e-6)


def test_small_counties_move_to_their_states_rate(spark):
    rows = [("a", 2007, 1000, 30.0), ("b", 2007, 100_000, 100.0), ("c", 2007, 50, 0.0), ("d", 2007, None, 5.0), ("e", 2007, 10, None), ("f", 2008, 10, 1.0)]
    given = spark.createDataFrame(rows, "area string, period int, population long, completed_events double").selectExpr(
        "area", "area area_code", "'XX' state_abbr", "cast(null as string) state", "period", "population", "cast(null as long) events", "completed_events", "true reconciled")
    found = {r.area: r for r in smooth_rates(given).collect()}
    used = [(n, e) for _, p, n, e in rows[:3]]
    mean = sum(e for _, e in used) / sum(n for n, _ in used)
    spread = sum(n * (e / n - mean) ** 2 for n, e in used) / sum(n for n, _ in used) - mean / (sum(n for n, _ in used) / 3)
    assert spread > 0
    for area, (n, e) in zip("abc", used):
        weight = spread / (spread + mean / n)
        assert found[area].own_weight == pytest.approx(weight)
        assert found[area].smoothed_percent == pytest.approx(100 * (mean + weight * (e / n - mean)))
    assert found["a"].own_weight > found["c"].own_weight
    assert found["d"].smoothed_percent is found["d"].rate_percent is found["e"].own_weight is None
    assert found["f"].own_weight == 0 and found["f"].smoothed_percent == pytest.approx(10)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repaired_names_match_all_pairs(spark):
    rnd = random.Random(6)
    make = lambda: "".join(rnd.choices("abé ", k=rnd.randint(0, 6)))
    deaths = [(make(), rnd.choice(("AA", "BB"))) for _ in range(90)] + [(None, "AA"), ("x", None)]
    counties = [(make(), rnd.choice(("AA", "BB", "CC"))) for _ in range(60)]
    counties += [counties[0]]
    names = {d for d in deaths if None not in d}
    near = defaultdict(dict)
    for area, state in names - set(counties):
        for candidate in {c for c, s in counties if s == state}:
            if distance(area, candidate) <= 2:
                near[area, state][candidate] = distance(area, candidate)
    want = set()
    for (area, state), found in near.items():
        free = [n for c, n in found.items() if (c, state) not in names]
        for c, n in found.items():
            others = min(f[c] for (_, s), f in near.items() if s == state and c in f)
            taken = (c, state) in names
            want.add((area, state, c, n, taken, not taken and n == min(free) and n == others))
    got = repair_names(spark.createDataFrame(deaths, "area string, state_abbr string"), spark.createDataFrame(counties, "county string, state_abbr string")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50
