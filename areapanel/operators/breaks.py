"""Best cuts of short series: years in which a trend changes, and gaps between groups of values."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations

import numpy as np

EXACT = 1e-20  # squared deviations below which a fit counts as exact
GAP = 3  # places between two breaks, so that two other points lie between them


@lru_cache(maxsize=1000)
def _bases(years: tuple[int, ...], most: int) -> list[tuple[tuple[int, ...], np.ndarray]]:
    """Break years, few and early ones first, each with the columns of its broken lines."""
    x = np.array(years, float) - years[0]
    found = []
    for count in range(most + 1):
        for at in combinations(range(2, len(years) - 2), count):
            if all(b - a >= GAP for a, b in zip(at, at[1:])):
                found.append((at, np.column_stack([np.ones_like(x), x, *(np.maximum(0, x - x[i]) for i in at)])))
    return found


def trend_pieces(years: list[int], values: list[float], most: int = 3) -> list[tuple[int, int, float | None]]:
    """Straight pieces of the broken line that fits a series best: first year, last year and slope.

    ``years`` ascend. Breaks are years of the series with at least two others on either side. Each
    further break has to lower the squared deviations enough to pay for itself (Bayesian information
    criterion); of equally good fits the one with fewer, then earlier breaks holds.
    """
    n = len(years)
    if n == 1:
        return [(years[0], years[0], None)]
    y = np.array(values) - np.mean(values)
    best, chosen, slopes = math.inf, (), np.empty(0)
    for at, basis in _bases(tuple(years), most):
        fit = np.linalg.lstsq(basis, y, rcond=None)[0]
        left = float(((y - basis @ fit) ** 2).sum())
        score = -math.inf if left < EXACT else n * math.log(left / n) + 2 * (len(at) + 1) * math.log(n)
        if score < best - 1e-9:
            best, chosen, slopes = score, at, np.cumsum(fit[1:])
        if best == -math.inf:
            break
    ends = [years[0], *(years[i] for i in chosen), years[-1]]
    return list(zip(ends, ends[1:], slopes.tolist()))


def natural_breaks(values: np.ndarray, counts: np.ndarray, classes: int = 3) -> list[float]:
    """Highest value of each class but the last, for the classes with the least squared deviation from their means.

    ``values`` are distinct and ascend, ``counts`` tell how often each occurs. Of equally good cuts the one
    whose first class ends lowest holds, then the one whose second does, and so on. If there are no
    more values than classes, each is its own.
    """
    n = len(values)
    if n <= classes:
        return values[:-1].tolist()
    weights = np.r_[0, np.cumsum(counts)].astype(np.longdouble)
    centred = values.astype(np.longdouble) - np.average(values, weights=counts)
    sums, squares = (np.r_[0, np.cumsum(counts * centred**power)] for power in (1, 2))

    def deviation(start: int, stops: np.ndarray) -> np.ndarray:
        """Of the class from ``start`` up to each of ``stops``."""
        total = sums[stops] - sums[start]
        return np.maximum(0, squares[stops] - squares[start] - total**2 / (weights[stops] - weights[start]))

    # rest[c][i]: least deviation of the values from i on in c classes.
    rest = [np.full(n + 1, np.inf, np.longdouble) for _ in range(classes + 1)]
    rest[0][n] = 0
    for c in range(1, classes + 1):
        for i in range(n):
            stops = np.arange(i + 1, n + 1)
            rest[c][i] = (deviation(i, stops) + rest[c - 1][stops]).min()
    limit, start, spent, cuts = rest[classes][0] * (1 + 1e-9), 0, 0, []
    for c in range(classes - 1, 0, -1):
        stops = np.arange(start + 1, n + 1)
        sizes = deviation(start, stops)
        first = int(np.argmax(spent + sizes + rest[c][stops] <= limit))
        spent, start = spent + sizes[first], int(stops[first])
        cuts.append(float(values[start - 1]))
    return cuts
