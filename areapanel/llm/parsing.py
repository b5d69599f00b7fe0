"""Removal of repeated byte strings by prefix-free parsing and suffix order.

Rolling-hash triggers, which depend on nothing but the bytes around them, cut
the texts into phrases. Equal phrases are one entry of a dictionary, so a
highly repetitive corpus shrinks before anything is sorted. Two suffixes of the
corpus compare by what leads up to their next trigger, in dictionary order, and
then by what follows, in the order of the parse. As strings of a fixed length
are sought, both orders are only as deep as that length. Strings are equal if
no place between them in either order has a shorter common prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.llm.anchors import Hasher, text_bytes
from areapanel.llm.batches import sliced, stored, whole_groups
from areapanel.llm.repeats import RANGE, named, repeated, repeated_ranges, rewritten

WINDOW_BYTES = 100
TRIGGER_BYTES = 30
DEPTH = 16  # string starts that are compared together; they share all but DEPTH - 1 bytes
SORTED_ROWS = 1 << 16  # largest group with a common core that one task sorts in memory


def _open_strings(texts: DataFrame, window: int) -> DataFrame:
    """String starts of the open pieces, in groups of up to ``DEPTH`` neighbours.

    A group starts at a multiple of ``DEPTH`` bytes before its trigger, so equal
    strings fall in equal groups. Per group: hash of the bytes common to its
    strings (``core``), the bytes before it, last one first, and after it.
    """

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_text"):
            data, cuts = text_bytes(part.column("_text"))
            pieces = part.column("ranges")
            at = np.repeat(np.arange(len(part)), pieces.value_lengths().to_numpy(zero_copy_only=False))
            first, last, place = (pieces.flatten().field(n).to_numpy() for n in ("first", "last", "place"))
            low, high = (place - last) // DEPTH, (place - first) // DEPTH
            count = high - low + 1
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at, first, last, place = (np.repeat(x, count) for x in (at, first, last, place))
            top = place - (np.repeat(low, count) + step) * DEPTH  # latest start a string of the group can have
            first, last = np.maximum(first, top - DEPTH + 1), np.minimum(last, top)
            begin = top + cuts[at]
            padded = np.concatenate([np.zeros(DEPTH, np.uint8), data, np.zeros(DEPTH + window, np.uint8)])
            near = np.arange(DEPTH - 1)
            before = padded[DEPTH + begin[:, None] - 1 - near]
            after = padded[DEPTH + begin[:, None] + window - DEPTH + 1 + near]
            core = Hasher(padded.astype(np.uint64))(DEPTH + begin, DEPTH + begin + window - DEPTH + 1)
            fixed = lambda x: pa.FixedSizeBinaryArray.from_buffers(pa.binary(DEPTH - 1), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(core.view(np.int64)), fixed(before), fixed(after), part.column("_doc").take(pa.array(at)),
                 part.column("_row").take(pa.array(at)), *(pa.array(x.astype(np.int32)) for x in (first, last, top))],
                ["core", "before", "after", "_doc", "_row", "first", "last", "top"],
            )

    return texts.mapInArrow(expand, f"core long, before binary, after binary, {RANGE}, top int")


def _sorted_prefixes(core: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``strings`` (rows of bytes) within equal ``core``, and each one's common prefix with the one before; -1 at a new core."""
    wide = np.zeros((len(strings), DEPTH), np.uint8)
    wide[:, :-1] = strings
    high, low = wide.view(">u8").astype(np.uint64).T
    order = np.lexsort((low, high, core))
    differ = strings[order[1:]] != strings[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), DEPTH)
    common[core[order[1:]] != core[order[:-1]]] = -1
    return order, np.append(-1, common)


def _classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """Number of each string's class of equal prefixes of ``depth`` bytes."""
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(common < depth)
    return found


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "core"):
        core, doc, row, first, last, top = (table.column(n).to_numpy() for n in ("core", "_doc", "_row", "first", "last", "top"))
        order = {}
        for side in ("before", "after"):
            found = np.frombuffer(b"".join(table.column(side).to_pylist()), np.uint8).reshape(-1, DEPTH - 1)
            order[side] = _sorted_prefixes(core, found)
        lowest, highest = np.full(len(core), np.iinfo(np.int32).max), np.full(len(core), -1)
        for ahead in range(DEPTH):
            start = top - ahead
            held = np.flatnonzero((start >= first) & (start <= last))
            left, right = _classes(*order["before"], ahead)[held], _classes(*order["after"], DEPTH - 1 - ahead)[held]
            again = held[repeated(left * (len(core) + 1) + right, doc[held], row[held], start[held], True)]
            lowest[again] = start[again]
            highest[again] = np.maximum(highest[again], start[again])
        # Strings between two covered neighbours lie within them, as they are longer than a group.
        hit = highest >= 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[hit]), pa.array(row[hit]), pa.array(lowest[hit].astype(np.int32)), pa.array(highest[hit].astype(np.int32))],
            ["_doc", "_row", "first", "last"],
        )


def _settle_frequent(strings: DataFrame) -> DataFrame:
    """The same for cores of any frequency: Spark finds the earliest source of each string, combining rows before it moves them."""
    ahead = F.col("top") - F.col("start")
    single = strings.withColumn("start", F.explode(F.sequence("first", "last"))).select(
        "core", F.substring("before", F.lit(1), ahead).alias("left"), F.substring("after", F.lit(1), DEPTH - 1 - ahead).alias("right"),
        "_doc", "_row", "start",
    )
    string = ["core", "left", "right"]
    own = single.groupBy(*string, "_doc", "_row").agg(F.min("start").alias("own"))
    sources = single.groupBy(*string).agg(F.min("_doc").alias("source"))
    again = single.join(own, [*string, "_doc", "_row"]).join(sources, string).where("source < _doc or own < start")
    return again.select("_doc", "_row", F.col("start").alias("first"), F.col("start").alias("last"))


def _cut_bytes(text: bytes, gone: list[tuple[int, int]]) -> tuple[bytes, int]:
    kept, at = [], 0
    for start, end in gone:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), len(text)


def drop_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES,
                          trigger: int = TRIGGER_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a row with a smaller key, or further to the front of the
    same text. Adds to ``docs`` (or to its columns ``keep``) ``kept``, the
    remaining bytes (binary, since a cut may split a character); ``size``, the
    number of UTF-8 bytes before; and ``removed``, an array of the maximal
    removed stretches (``start`` and ``length`` in bytes). Columns of these
    names are replaced.

    A null text counts as empty. ``key`` is a long; null is the lowest key, and
    different texts with equal keys don't remove each other's bytes. Strings are
    judged on the texts as given, and never reach from one text into the next.
    """
    if window < trigger + DEPTH:
        raise ValueError(f"window must be at least {trigger + DEPTH} bytes")

    def settle(unsettled: DataFrame) -> DataFrame:
        strings = _open_strings(unsettled, window)
        frequent = stored(strings.groupBy("core").count().where(F.col("count") > SORTED_ROWS).select("core"), "frequent-cores")
        rare = strings.join(F.broadcast(frequent), "core", "left_anti")
        settled = rare.repartition("core").sortWithinPartitions("core").mapInArrow(_settle, RANGE)
        if frequent.isEmpty():
            return settled
        return settled.union(_settle_frequent(strings.join(F.broadcast(frequent), "core", "left_semi")))

    ranges = repeated_ranges(named(docs, key, text), window, trigger, False, True, settle)
    return rewritten(docs, ranges, key, text, keep, window, _cut_bytes, T.BinaryType())
