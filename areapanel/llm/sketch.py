"""Document fingerprints as threshold-scaled sketches.

A sketch keeps every shingle hash in the lowest fixed fraction of the hash
range. Its size follows the document's, so two sketches show how much of the
shorter document lies in the longer one, however unequal they are; and the
sketch of several documents together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.llm.words import let, span, words

SHINGLE_WORDS = 5
KEPT_ONE_IN = 2
LOWEST = -(1 << 63)


def sketch(text: Column, shingle: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """Sorted array of the distinct hashes kept for ``text``.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has an empty sketch. So may one of very few words, if none of its hashes is kept.
    """

    def hashes(w: Column) -> Column:
        whole = F.when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<bigint>"))
        at = lambda i: F.xxhash64(*(w[i + k] for k in range(shingle)))
        return F.when(F.size(w) < shingle, whole).otherwise(F.transform(span(F.size(w) - (shingle - 1)), at))

    kept = F.filter(let(words(text), hashes), lambda h: h < LOWEST + (1 << 64) // one_in)
    return F.array_sort(F.array_distinct(kept))


def containment(left: Column, right: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other has; 1 for two empty sketches, 0 for one."""
    smaller = F.least(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right)) / F.greatest(smaller, F.lit(1))
    return F.when(smaller > 0, shared).otherwise((F.size(left) == F.size(right)).cast("double"))


def as_text(found: Column) -> Column:
    """A sketch as hexadecimal digits, 16 per hash."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by ascending ``key``; the last row gets the first.

    ``key`` is a long; a null key comes first, and rows with equal keys follow
    each other in the order of ``columns``. Rows are dealt into as many key
    ranges as the session has shuffle partitions. Each range also receives
    the first row of the next one, so no task needs a global order.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.withColumn("_key", F.coalesce(F.col(key), F.lit(LOWEST)))
    cuts = placed.agg(F.percentile_approx("_key", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or [0]
    cuts = sorted(set(cuts))
    wide = int(len(cuts) ** 0.5) + 1
    blocks = [cuts[i:i + wide] for i in range(0, len(cuts), wide)]
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b <= F.col("_key")))
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    block = below(longs([b[0] for b in blocks]))
    rest = below(F.element_at(F.array(*(longs(b) for b in blocks)), F.greatest(F.col("_block"), F.lit(1))))
    placed = placed.withColumn("_block", block).withColumn(
        "_range", F.when(F.col("_block") == 0, 0).otherwise((F.col("_block") - 1) * wide + rest)
    )
    firsts = placed.groupBy("_range").agg(F.min("_key").alias("first")).orderBy("_range").collect()
    if not firsts:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    before = {r["first"]: firsts[i - 1]["_range"] for i, r in enumerate(firsts)}
    to_previous = F.create_map(*(F.lit(x).cast(t) for first, to in before.items() for x, t in ((first, "long"), (to, "int"))))
    copies = F.array(
        F.struct(F.lit(False).alias("copy"), F.col("_range").cast("int").alias("range")),
        F.struct(F.lit(True).alias("copy"), to_previous[F.col("_key")].alias("range")),
    )
    dealt = placed.withColumn("_to", F.explode(F.filter(copies, lambda c: c["range"].isNotNull())))
    order = Window.partitionBy("_to.range").orderBy("_to.copy", "_key", *columns)
    followed = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return followed.where(~F.col("_to.copy")).drop("_key", "_block", "_range", "_to")


def fingerprint_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version whose last quarter comes from the next document.

    Returns ``key``, ``n_chars``, ``edited_sha256``, both fingerprints, and the
    containment of the document with its edited version (``near_edited``) and
    with the next document (``near_next``). A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    pairs = with_next(docs.select(F.col(key).alias("_id"), body.alias("body")), "_id", ["body"])
    # Texts are sketched after they have been dealt out, which is less to shuffle than their sketches.
    pairs = pairs.withColumns({"sketch": sketch(F.col("body")), "next_sketch": sketch(F.col("next_body"))})
    moved = F.floor(F.length("body") / 4).cast("int")
    edited = F.concat(
        F.substring("body", F.lit(1), F.length("body") - moved), F.substring("next_body", F.lit(1), moved)
    )
    return (
        pairs.withColumn("edited", edited).withColumn("edited_sketch", sketch(F.col("edited"))).select(
            F.col("_id").alias(key),
            F.length("body").cast("long").alias("n_chars"),
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            as_text(F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )
