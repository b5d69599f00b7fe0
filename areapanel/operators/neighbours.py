"""Nearest neighbours on a sphere, found through grid cells instead of comparing all pairs."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.session import cut_lineage

FINEST = 20  # halvings of the sphere's radius down to the smallest cells, about 6 m wide on the earth
PER_CELL = 3


def _cells(level: int, reach: int = 0) -> Column:
    """Cells around a point of the unit sphere, each as an array of three numbers."""
    own = F.array(*(F.floor(F.col(c) * 2.0**level) for c in ("_x", "_y", "_z")))
    steps = F.array(*(F.array(*map(F.lit, step)) for step in product(range(-reach, reach + 1), repeat=3)))
    return F.transform(steps, lambda step: F.zip_with(own, step, lambda side, by: side + by))


def nearest_neighbours(places: DataFrame, key: str, by: str, lat: str, lon: str, k: int = 8) -> DataFrame:
    """The ``k`` nearest other places of the same ``by`` for each place, or all if there are fewer.

    ``key`` is unique within ``by`` and breaks ties; ``lat`` and ``lon`` are degrees. Returns
    ``by``, ``key`` and ``near``, the neighbour's key, a row per pair.

    The sphere lies in a grid of cubes, so neither the poles nor the 180th meridian
    matter. A place looks into the cubes around its own: all places within a cube's width are there.
    Places that find too few of them go on with cubes twice as wide. The first cubes are as
    wide as it takes to hold ``PER_CELL`` places on average where there are any, which keeps the pairs
    compared in proportion to the places.
    """
    north, east = F.radians(F.col(lat)), F.radians(F.col(lon))
    points = cut_lineage(places.select(
        F.col(by).alias("_by"), F.col(key).alias("_key"),
        (F.cos(north) * F.cos(east)).alias("_x"), (F.cos(north) * F.sin(east)).alias("_y"), F.sin(north).alias("_z"),
    ))
    filled = points.agg(F.count("*"), *(F.approx_count_distinct(F.struct("_by", _cells(level))) for level in range(FINEST + 1))).first()
    level = max((n for n in range(FINEST + 1) if filled[0] > PER_CELL * filled[n + 1]), default=0)

    waiting, found = points, []
    while True:
        last = level < 0  # a cube then holds half the sphere, and its neighbours all of it
        asking = waiting.select("*", F.explode(_cells(level, 1)).alias("_cell"))
        near = points.select("_by", *(F.col(c).alias(f"{c}2") for c in ("_key", "_x", "_y", "_z")), F.explode(_cells(level)).alias("_cell"))
        apart = reduce(Column.__add__, (F.pow(F.col(c) - F.col(f"{c}2"), 2) for c in ("_x", "_y", "_z")))
        pairs = asking.join(near, ["_by", "_cell"]).where(F.col("_key") != F.col("_key2")).withColumn("_apart", apart)
        if not last:
            pairs = pairs.where(F.col("_apart") <= 4.0**-level)
        rank = F.row_number().over(Window.partitionBy("_by", "_key").orderBy("_apart", "_key2"))
        # Spark drops all but the first k candidates of a place before it shuffles them.
        best = cut_lineage(pairs.withColumn("_rank", rank).where(F.col("_rank") <= k).select("_by", "_key", "_key2", "_rank"))
        if last:
            found.append(best)
            break
        done = best.where(F.col("_rank") == k).select("_by", "_key")
        found.append(best.join(done, ["_by", "_key"], "left_semi"))
        waiting = cut_lineage(waiting.join(done, ["_by", "_key"], "left_anti"))
        if waiting.isEmpty():
            break
        level -= 1
    return reduce(DataFrame.union, found).select(F.col("_by").alias(by), F.col("_key").alias(key), F.col("_key2").alias("near"))
