"""Removal of long repeated passages with a compacted De Bruijn graph over words.

Every run of ``window`` words is an edge of the graph, from its first words to
its last ones. Runs of edges that every text follows alike are paths without
branches; they are stored, joined and decided as one item, with the coordinates
of their earliest source. Single edges are only compared next to branches, by a
join with the earliest source of each edge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.llm.anchors import Hasher, text_bytes, word_units
from areapanel.llm.batches import sliced
from areapanel.llm.repeats import named, repeated_ranges, rewritten

WINDOW_WORDS = 50
ANCHOR_WORDS = 20


def _branch_edges(texts: DataFrame, window: int) -> DataFrame:
    """One row per edge in the open pieces of the texts."""

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_text"):
            data, cuts = text_bytes(part.column("_text"))
            units, starts = word_units(data, cuts)
            begins = np.searchsorted(starts, cuts)
            pieces = part.column("ranges")
            at = np.repeat(np.arange(len(part)), pieces.value_lengths().to_numpy(zero_copy_only=False))
            first, last = (pieces.flatten().field(n).to_numpy() for n in ("first", "last"))
            count = last - first + 1
            start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(at, count)
            edges = Hasher(units)(start + begins[at], start + begins[at] + window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(edges.view(np.int64)), part.column("_doc").take(pa.array(at)), part.column("_row").take(pa.array(at)),
                 pa.array(start.astype(np.int32))],
                ["edge", "_doc", "_row", "first"],
            )

    return texts.mapInArrow(expand, "edge long, _doc long, _row int, first int")


def _cut_words(text: bytes, gone: list[tuple[int, int]]) -> tuple[bytes, int]:
    found = text.split()
    size = len(found)
    for start, end in reversed(gone):
        del found[start:end]
    return b" ".join(found), size


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                           anchor: int = ANCHOR_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts in a row with a smaller key.

    Adds to ``docs`` (or to its columns ``keep``) ``kept``, the remaining words
    joined by one space; ``size``, the number of words before; and ``removed``,
    an array of the removed stretches (``start`` and ``length`` in words).
    Columns of these names are replaced.

    ASCII white space separates words, and a null text has none. ``key`` is a
    long; null is the lowest key, and rows with equal keys don't remove each
    other's words. Passages are judged on the texts as given, not on what is
    left of them.
    """
    texts = named(docs, key, text)

    def settle(unsettled: DataFrame) -> DataFrame:
        edges = _branch_edges(unsettled, window)
        sources = edges.groupBy("edge").agg(F.min("_doc").alias("source"))
        return edges.join(sources, "edge").where(F.col("source") < F.col("_doc")).withColumn("last", F.col("first"))

    ranges = repeated_ranges(texts, window, anchor, True, False, settle)
    return rewritten(docs, ranges, key, text, keep, window, _cut_words, T.StringType())
