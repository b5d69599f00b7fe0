"""Connected components of a graph given as a table of links, by alternating star operations.

Every step replaces links by links to smaller neighbours, without losing a
connection, until each node is linked to the smallest node of its component.
Links stay distributed; the driver only compares a count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.llm.batches import stored


def _large_stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    joined = both.join(least, "node").where(F.col("other") > F.col("node"))
    return joined.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_stars(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one orderable type, in any order and with
    repeats and self-links. Returns ``node`` and ``component``, its smallest
    node, for every node but the smallest ones. Unlinked nodes do not appear.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before, links = state, stored(_small_stars(_large_stars(links)), "links")
