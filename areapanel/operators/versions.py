"""Keeping the current version of each key when rows are revised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: Sequence[str], order_col: str = "received_at") -> DataFrame:
    """Rows carrying the latest ``order_col`` of their key; exact repeats once.

    Rows tied at the latest time are all kept. A NULL time counts as earlier
    than any other, so it only stays while its key has no dated row. NULL key values form their own
    key, as in SQL grouping. Whole rows are shuffled once, by their key: as it is
    one struct, which also equals itself where it holds NULLs, Spark joins the latest
    times and drops repeats in the same place. Both can spill, so the rows of
    a key need not fit in memory.
    """
    others = [c for c in df.columns if c not in key]
    keyed = df.select(F.struct(*key).alias("_key"), *others)
    latest = keyed.groupBy("_key").agg(F.max(order_col).alias("_latest"))
    current = F.coalesce(F.col(order_col) >= F.col("_latest"), F.col("_latest").isNull())
    kept = keyed.join(latest, "_key").where(current).drop("_latest").dropDuplicates()
    return kept.select(*(F.col(f"_key.{c}") if c in key else F.col(c) for c in df.columns))


def apply_in_order(stored: DataFrame, incoming: DataFrame, key: Sequence[str],
                   order_col: str = "received_at") -> DataFrame:
    """Merge incoming rows into stored current rows: later rows replace earlier.

    Equal to replaying every row in ``order_col`` order, and idempotent:
    merging rows that were already merged changes nothing.
    """
    return latest_versions(stored.unionByName(incoming.select(*stored.columns)), key, order_col)
