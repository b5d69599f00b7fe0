"""Matching texts that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deletions(text: Column, edits: int) -> Column:
    """Hashes of all strings that up to ``edits`` deleted characters leave of a text."""
    found = level = F.array(text)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, lambda t: F.transform(
            F.sequence(F.lit(0), F.greatest(F.length(t) - 1, F.lit(0))),
            lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t))),
        ))))
        found = F.array_union(found, level)
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def join_near_texts(left: DataFrame, right: DataFrame, left_text: str, right_text: str, by: str, edits: int = 2) -> DataFrame:
    """Pairs of rows with equal ``by`` whose texts are at most ``edits`` edits apart, with their number as ``edits``.

    An edit inserts, deletes or replaces one character. Two such texts have a string in
    common that is left when up to ``edits`` characters are deleted from each, so the rows meet
    in a join on these strings instead of every row with every other. A text of n characters has
    about n²/2 of them for two edits: meant for names. Both inputs hold distinct rows, without NULLs,
    and share no column but ``by``.
    """
    keyed = lambda df, text: df.select("*", F.explode(_deletions(F.col(text), edits)).alias("_key"))
    met = keyed(left, left_text).join(keyed(right, right_text), [by, "_key"]).drop("_key").distinct()
    return met.withColumn("edits", F.levenshtein(left_text, right_text)).where(F.col("edits") <= edits)
