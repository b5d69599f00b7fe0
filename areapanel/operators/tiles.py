"""Equal-count tiles and bivariate classes.

A ranking sorts the rows of a group ascending by a measure, NULLs first,
with tie-break columns making the order total, and cuts it into ``k``
consecutive tiles whose sizes differ by at most one, the larger tiles first
(the ``ntile`` rule). Two strategies give identical results; the caller picks
one by what bounds its groups, never by how many rows there are:

``window``
    ``ntile(k)`` over a window partitioned by the group. One task holds a
    whole group, which suits groups of fixed size (the states of a year).

``sharded``
    For groups that grow with the data (the counties of a state). The rows are range-partitioned on
    (group, measure, tie-breaks), so a large group, a run of tied values or
    a block of NULLs is spread over many tasks by Spark's sampled range
    bounds. Each row's global position comes from
    ``monotonically_increasing_id`` over the sorted partitions, the range
    data is checkpointed so positions are stable, and a small table of
    per-partition counts (at most partitions + groups rows) turns positions
    into exact ranks within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.functions import class_label
from areapanel.session import cut_lineage

STRATEGIES = ("window", "sharded")


def _sort_keys(value: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(value).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]


def tile_of_rank(rank: Column, n: Column, k: int) -> Column:
    """The ``ntile(k)`` tile of 1-based ``rank`` among ``n`` rows.

    With ``q = n div k`` and ``m = n mod k`` the first ``m`` tiles hold
    ``q + 1`` rows and the others ``q``.
    """
    q = F.floor(n / F.lit(k))
    m = n - q * F.lit(k)
    big = m * (q + F.lit(1))
    in_big = F.floor((rank - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    in_small = m + F.floor((rank - F.lit(1) - big) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(rank <= big, in_big).otherwise(in_small).cast("int")


def quantile_tile(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    tie_break: Sequence[str] = (),
    k: int = 3,
    name: str = "tile",
    strategy: str = "window",
) -> DataFrame:
    """Add column ``name`` with the tile (1..k) of ``value`` within each ``by`` group."""
    if strategy == "window":
        w = Window.partitionBy(*by).orderBy(*_sort_keys(value, tie_break))
        return df.withColumn(name, F.ntile(k).over(w))
    if strategy == "sharded":
        return _sharded_tile(df, value, list(by), list(tie_break), k, name)
    raise ValueError(f"strategy must be one of {STRATEGIES}")


def _sharded_tile(df: DataFrame, value: str, by: list[str], tie_break: list[str], k: int,
                  name: str) -> DataFrame:
    ranked = with_rank(df, value, by, tie_break, "_rank", "_n")
    return ranked.withColumn(name, tile_of_rank(F.col("_rank"), F.col("_n"), k)).drop("_rank", "_n")


def with_rank(df: DataFrame, value: str, by: list[str], tie_break: list[str], name: str, size: str) -> DataFrame:
    """Add each row's position (from 1) in the order of its ``by`` group, and the group's ``size``, by the sharded strategy."""
    spark = df.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + _sort_keys(value, tie_break)
    ordered = cut_lineage(
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # One row per (partition, group): groups are contiguous in the global
    # order, so there are at most partitions + groups such rows.
    counts = ordered.groupBy("_part", *by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{c}") for c in by],
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*by)).alias("_size"),
    )
    cond = [F.col("_part") == F.col("_s_part")] + [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in by]
    ranked = ordered.join(counts, cond, "inner")
    rank = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    out = ranked.withColumns({name: rank, size: F.col("_size")})
    return out.drop("_part", "_pos", "_s_part", *[f"_s_{c}" for c in by], "_first", "_offset", "_size")


def _sharded_tile_pair(df: DataFrame, measures: list[tuple[str, list[str]]], by: list[str], k: int) -> DataFrame:
    """Add ``_tile_u`` and ``_tile_r`` for two measures with their tie-breaks.

    The rows are stored once. Only their number, group, measures and tie-breaks are
    sorted, for both measures together, and the tiles are joined back.
    """
    rows = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
    ties = [f"_tie_{i}" for i in range(len(measures[0][1]))]
    one = lambda name, value, tie_break: F.struct(
        F.lit(name).alias("_measure"), F.col(value).alias("_value"), *(F.col(c).alias(t) for c, t in zip(tie_break, ties))
    )
    both = F.array(*(one(name, *measure) for name, measure in zip(("u", "r"), measures)))
    ranked = with_rank(rows.select("_row", *by, F.inline(both)), "_value", [*by, "_measure"], ties, "_rank", "_n")
    tile = tile_of_rank(F.col("_rank"), F.col("_n"), k)
    tiles = ranked.groupBy("_row").agg(*(F.max(F.when(F.col("_measure") == m, tile)).alias(f"_tile_{m}") for m in ("u", "r")))
    return rows.join(tiles, "_row").drop("_row")


def bivariate_class(
    df: DataFrame,
    covariate: str,
    rate: str,
    by: Sequence[str],
    tie_break: Sequence[str],
    k: int = 3,
    name: str = "bimode",
    other_measure_breaks_ties: bool = False,
    strategy: str = "window",
) -> DataFrame:
    """Add ``name`` = '<covariate tile>.<rate tile>', each ranked within ``by``.

    Ties are broken by ``tie_break`` and, when ``other_measure_breaks_ties``,
    then by the other measure.
    """
    tb_cov = list(tie_break) + ([rate] if other_measure_breaks_ties else [])
    tb_rate = list(tie_break) + ([covariate] if other_measure_breaks_ties else [])
    if strategy == "sharded":
        out = _sharded_tile_pair(df, [(covariate, tb_cov), (rate, tb_rate)], list(by), k)
    else:
        out = quantile_tile(df, covariate, by, tb_cov, k, "_tile_u", strategy)
        out = quantile_tile(out, rate, by, tb_rate, k, "_tile_r", strategy)
    return out.withColumn(name, class_label("_tile_u", "_tile_r")).drop("_tile_u", "_tile_r")
