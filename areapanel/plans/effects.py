"""How county rates hang together: in space, and with unemployment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions import parse_decimal
from areapanel.operators.neighbours import nearest_neighbours
from areapanel.session import cut_lineage

STATE = ["state_abbr"]
COUNTY = ["state_abbr", "area_code"]


def rate_clusters(rates: DataFrame, boundaries: DataFrame, neighbours: int = 8) -> DataFrame:
    """Compare each county's rate, and the mean rate of its nearest neighbours, with the mean of the year.

    Two letters say whether each is high (H) or low (L): ``HH`` marks a hot spot, ``LL`` a cold spot.
    Counties without a rate or a place are left out throughout.
    """
    lat, lon = parse_decimal("intptlat20"), parse_decimal("intptlon20")
    places = boundaries.groupBy(F.col("geoid20").alias("area_code")).agg(F.min_by(F.struct(lat.alias("lat"), lon.alias("lon")), "ogc_fid").alias("place"))
    places = places.select("area_code", "place.*").where("lat between -90 and 90 and lon between -180 and 180")
    means = rates.groupBy("area_code", "period").agg(F.avg("rate_percent").alias("rate_percent")).where("rate_percent is not null")
    placed = cut_lineage(means.join(places, "area_code"))
    near = nearest_neighbours(placed, "area_code", "period", "lat", "lon", neighbours)
    theirs = placed.select("period", F.col("area_code").alias("near"), F.col("rate_percent").alias("near_rate"))
    around = near.join(theirs, ["period", "near"]).groupBy("area_code", "period").agg(
        F.count("*").cast("int").alias("neighbours"), F.avg("near_rate").alias("neighbour_rate_percent")
    )
    overall = placed.groupBy("period").agg(F.avg("rate_percent").alias("mean"))
    letter = lambda rate: F.when(F.col(rate) > F.col("mean"), "H").otherwise("L")
    return placed.join(around, ["area_code", "period"], "left").join(overall, "period").select(
        "area_code", "period", "rate_percent", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_rate_percent",
        F.when(F.col("neighbours") > 0, F.concat(letter("rate_percent"), letter("neighbour_rate_percent"))).alias("cluster"),
    )


def _period_sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over counties that tell how periods and measures go together once each county's means are taken away."""
    sums: dict[str, list] = {}
    for part in parts:
        for state, rows in part.groupby("state_abbr"):
            counts, x, y = (np.array(rows[c].tolist(), float) for c in ("counts", "x", "y"))
            n = counts.sum(axis=1, keepdims=True)
            within = np.diag(counts.sum(axis=0)) - (counts / n).T @ counts
            measures = [(m - counts * m.sum(axis=1, keepdims=True) / n).sum(axis=0) for m in (x, y)]
            own = [len(rows), n.sum(), within, *measures]
            sums[state] = [a + b for a, b in zip(sums[state], own)] if state in sums else own
    if sums:
        yield pd.DataFrame([(s, int(c), int(n), w.ravel().tolist(), x.tolist(), y.tolist()) for s, (c, n, w, x, y) in sums.items()],
                           columns=["state_abbr", "counties", "observations", "within", "x", "y"])


def _period_effects(rows: pd.DataFrame) -> pd.DataFrame:
    """What each period adds to the two measures in one state, and how many coefficients are independent.

    Periods are linked if a county has both. Each separate set of linked periods
    has one constant that the counties' constants can stand for.
    """
    within = np.sum([np.array(w) for w in rows["within"]], axis=0).reshape(len(rows["x"].iloc[0]), -1)
    seen = np.flatnonzero(np.diag(within) > 1e-9)
    group = {p: p for p in seen}
    for p in seen:
        for q in seen:
            if within[p, q] < -1e-12 and group[p] != group[q]:
                old, new = group[p], group[q]
                group = {r: new if g == old else g for r, g in group.items()}
    inverse = np.linalg.pinv(within, rcond=1e-12, hermitian=True)
    x, y = (inverse @ np.sum([np.array(m) for m in rows[c]], axis=0) for c in ("x", "y"))
    counties = int(rows["counties"].sum())
    independent = counties + len(seen) - len(set(group.values()))
    return pd.DataFrame([(rows["state_abbr"].iloc[0], counties, int(rows["observations"].sum()), independent, x.tolist(), y.tolist())],
                        columns=["state_abbr", "counties", "observations", "independent", "period_x", "period_y"])


def unemployment_effect(level_rows: DataFrame, periods: list[int]) -> DataFrame:
    """Least-squares slope of the rate on unemployment per state, with a constant for every county and period.

    The counties' constants are taken away as means, so that only sums per pair of
    periods remain to be solved, whatever the number of counties. ``slope`` is NULL if unemployment itself is a sum
    of such constants, ``std_error`` also if no observations are left to estimate it from.
    """
    seen = level_rows.select(*COUNTY, "period", F.col("covariate_percent").alias("x"), F.col("rate_percent").alias("y")).dropna()
    seen = cut_lineage(seen)
    place = F.array_position(F.array(*map(F.lit, periods)), F.col("period")).cast("int")
    now = [F.col("period") == p for p in periods]
    counties = seen.groupBy(*COUNTY).agg(
        F.array(*(F.count_if(c).cast("double") for c in now)).alias("counts"),
        *(F.array(*(F.sum(F.when(c, F.col(m)).otherwise(0.0)) for c in now)).alias(m) for m in ("x", "y")),
    )
    sums = counties.mapInPandas(_period_sums, "state_abbr string, counties long, observations long, within array<double>, x array<double>, y array<double>")
    effects = cut_lineage(sums.groupBy(*STATE).applyInPandas(
        _period_effects, "state_abbr string, counties long, observations long, independent long, period_x array<double>, period_y array<double>"
    ))
    # What is left of both measures once the periods' effects are taken away varies around a mean per county.
    left = seen.join(effects, STATE).select(
        *COUNTY, *((F.col(m) - F.element_at(f"period_{m}", place)).alias(m) for m in ("x", "y")), (F.col("x") * F.col("x")).alias("size")
    )
    n = F.count("*")
    spread = left.groupBy(*COUNTY).agg(
        (n * F.var_pop("x")).alias("xx"), (n * F.covar_pop("x", "y")).alias("xy"), (n * F.var_pop("y")).alias("yy"), F.sum("size").alias("size")
    ).groupBy(*STATE).agg(*(F.sum(c).alias(c) for c in ("xx", "xy", "yy", "size")))
    determined = F.col("xx") > 1e-20 * F.col("size")  # more than rounding leaves
    slope = F.when(determined, F.col("xy") / F.col("xx"))
    free = F.col("observations") - F.col("independent") - 1
    residual = F.greatest(F.lit(0.0), F.col("yy") - slope * F.col("xy"))
    error = F.when(determined & (free > 0), F.sqrt(residual / free / F.col("xx")))
    return effects.join(spread, STATE).select("state_abbr", "counties", "observations", slope.alias("slope"), error.alias("std_error"))
