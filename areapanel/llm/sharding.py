"""Shard assignment by jump consistent hashing.

A row's shard depends on its key and the number of shards only. Appending a
shard moves about ``1 / shards`` of the rows, all of them into the new shard,
and no ring table has to be stored or shipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MULTIPLIER = np.uint64(2862933555777941757)  # the generator's constant in the published algorithm
SLOT_GROUP_ROWS = 50_000


def jump_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket (0 to ``buckets`` - 1) of each unsigned 64-bit key.

    Every key walks its own pseudo-random sequence of jumps; the last jump
    that stays below ``buckets`` names the bucket. All keys still below the
    limit advance together, which takes about ln(buckets) steps.
    """
    state = keys.astype(np.uint64)
    bucket = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    ahead = np.zeros(len(state), np.int64)
    while len(moving):
        bucket[moving] = ahead
        state = state * MULTIPLIER + np.uint64(1)
        ahead = ((ahead + 1) * (float(1 << 31) / ((state >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        on = ahead < buckets
        moving, state, ahead = moving[on], state[on], ahead[on]
    return bucket


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a long ``key``; a null key counts as 0."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def assign(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(jump_buckets(part.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return assign(F.coalesce(key.cast("long"), F.lit(0).cast("long")))


def number_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot",
                 group_rows: int = SLOT_GROUP_ROWS) -> DataFrame:
    """Add a gapless position (long, from 0) of each row within its shard.

    Shards are few and grow with the data, so each is split into groups of
    about ``group_rows`` rows by a hash of ``order``. Rows are numbered inside
    their group, and a small table of group sizes gives each group's offset.
    Rows equal in ``order`` get neighbouring slots in any order.
    """
    total = rows.count()
    groups = max(1, total // group_rows)
    cut = rows.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = cut.groupBy(shard, "_group").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(shard, "_group").orderBy(*order)
    numbered = cut.withColumn("_place", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, [shard, "_group"])
        .withColumn(slot, F.col("_offset") + F.col("_place"))
        .drop("_group", "_offset", "_place")
    )


def write_shards(rows: DataFrame, path: str, key: str, shards: int) -> None:
    """Store ``rows`` as one Parquet folder ``shard=N`` per shard, whole rows included.

    A shard's rows may come from several tasks and then fill several files.
    """
    rows.withColumn("shard", shard_of(F.xxhash64(key), shards)).write.partitionBy("shard").parquet(path)
