"""Finding text that also stands earlier in a corpus, piece by piece.

The texts are cut into pieces, runs of windows with a common anchor (see
``anchors``). A piece that also occurs earlier as a whole is decided at once.
A piece whose anchor occurs nowhere else, or only in equal pieces, needs no
more work either. What remains are the ends of repeated passages, where equal
anchors have different surroundings; only these ``open`` pieces are compared
window by window, each operator by its own method.

Rows are named by ``_doc``, the document's key with null as the lowest one, and
``_row``, a hash of its text. Positions count from the start of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from areapanel.llm.anchors import MIXER, pieces, text_bytes, word_units
from areapanel.llm.batches import sliced, stored

LOWEST = -(1 << 63)
RANGE = "_doc long, _row int, first int, last int"


def named(docs: DataFrame, key: str, text: str, *others: str) -> DataFrame:
    """``_doc``, ``_row`` and ``_text`` of every row; a null text counts as empty."""
    return docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("_doc"), F.hash(text).alias("_row"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
        *others,
    )


def repeated(group: np.ndarray, doc: np.ndarray, row: np.ndarray, first: np.ndarray, within: bool) -> np.ndarray:
    """Which items have an equal one (same ``group``) in a document with a smaller key or, if ``within``, earlier in their own text."""
    order = np.lexsort((first, row, doc, group))
    group, doc, row, first = (x[order] for x in (group, doc, row, first))
    new = np.append(True, group[1:] != group[:-1])[: len(group)]
    head = lambda begins: np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
    found = doc > doc[head(new)]
    if within:
        own = new | np.append(True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]))[: len(group)]
        found |= first > first[head(own)]
    result = np.empty(len(found), bool)
    result[order] = found
    return result


def _cut(part: pa.RecordBatch, length: int, gram: int, words: bool, within: bool) -> pa.RecordBatch:
    """Pieces of a batch of texts. Those that repeat an earlier one of the batch are ``covered``;
    neighbouring ones are merged, and they get a key of their own, so that no frequent piece fills one group.
    """
    units, cuts = text_bytes(part.column("_text"))
    if words:
        units, starts = word_units(units, cuts)
        cuts = np.searchsorted(starts, cuts)
    else:
        units = units.astype(np.uint64)
    found = list(pieces(units, cuts[1:], length, gram))
    names = ("row", "first", "last", "place", "anchor", "content")
    at, first, last, place, anchor, content = (
        np.concatenate([f[n] for f in found]) if found else np.zeros(0, np.int64) for n in names
    )
    anchor, content = anchor.astype(np.uint64), content.astype(np.uint64)
    doc, row = part.column("_doc").to_numpy()[at], part.column("_row").to_numpy()[at]
    first, last, place = first - cuts[at], last - cuts[at], place - cuts[at]
    covered = repeated(anchor * MIXER + content, doc, row, first, within)
    joined = covered & np.append(False, covered[:-1] & (at[1:] == at[:-1]) & (last[:-1] + 1 == first[1:]))[: len(at)]
    heads = np.flatnonzero(~joined)
    last = last[np.append(heads[1:], len(at)) - 1] if len(heads) else last
    own = (content + np.arange(len(at), dtype=np.uint64)) * MIXER
    anchor = np.where(covered, own, anchor)
    return pa.RecordBatch.from_arrays(
        [pa.array(x[heads].view(np.int64)) for x in (anchor, content)] + [pa.array(doc[heads]), pa.array(row[heads])]
        + [pa.array(x.astype(np.int32)) for x in (first[heads], last, place[heads])] + [pa.array(covered[heads])],
        ["anchor", "content", "_doc", "_row", "first", "last", "place", "covered"],
    )


def judged_pieces(texts: DataFrame, length: int, gram: int, words: bool, within: bool) -> DataFrame:
    """Pieces whose windows all occur earlier (``covered``) and those that stay open, stored once.

    ``first`` and ``last`` are window starts, in words or bytes.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_text"):
            yield _cut(part, length, gram, words, within)

    found = texts.mapInArrow(cut, f"anchor long, content long, {RANGE}, place int, covered boolean").repartition("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy("_doc", "_row", "first")
    earlier = F.first("_doc").over(equal) < F.col("_doc")
    if within:
        own = Window.partitionBy("anchor", "content", "_doc", "_row").orderBy("first")
        earlier |= F.first("first").over(own) < F.col("first")
    around = Window.partitionBy("anchor")
    judged = found.withColumn("covered", F.col("covered") | earlier).withColumn(
        "open", F.min("content").over(around) != F.max("content").over(around)
    )
    return stored(judged.where("covered or open").select("_doc", "_row", "first", "last", "place", "covered"), "pieces")


def with_ranges(texts: DataFrame, ranges: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join to every text the list of its ranges, as array column ``ranges``."""
    listed = ranges.groupBy("_doc", "_row").agg(F.collect_set(F.struct(*columns)).alias("ranges"))
    return texts.join(listed, ["_doc", "_row"], how)


def repeated_ranges(texts: DataFrame, length: int, gram: int, words: bool, within: bool,
                    settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Ranges of window starts whose windows all occur earlier.

    ``settle`` gets the texts with their open pieces (``ranges`` of first, last
    and place) and returns the ranges among them that occur earlier.
    """
    judged = judged_pieces(texts, length, gram, words, within)
    unsettled = with_ranges(texts, judged.where(~F.col("covered")), ["first", "last", "place"], "inner")
    columns = ["_doc", "_row", "first", "last"]
    return judged.where("covered").select(*columns).union(settle(unsettled).select(*columns))


def spans(ranges: list[dict[str, int]] | None, length: int) -> list[tuple[int, int]]:
    """Start and end of the maximal stretches that the windows of ``ranges`` cover."""
    found: list[tuple[int, int]] = []
    for start, end in sorted((r["first"], r["last"] + length) for r in ranges or ()):
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def rewritten(docs: DataFrame, ranges: DataFrame, key: str, text: str, keep: list[str] | None, window: int,
              cut: Callable[[bytes, list[tuple[int, int]]], tuple[bytes, int]], kind: T.DataType) -> DataFrame:
    """Rows of ``docs`` with what ``cut`` leaves of their text.

    ``cut`` gets the text in UTF-8 and the stretches to remove; it returns the
    rest and the length before removal. Adds ``kept`` of type ``kind``,
    ``size`` (long) and ``removed`` (array of ``start`` and ``length``) to the
    columns ``keep`` (default: all); columns of these names are replaced.
    """
    own = [c for c in (docs.columns if keep is None else keep) if c not in ("kept", "size", "removed")]
    rows = named(docs.withColumn("_own", F.struct(*own)), key, text, "_own")
    stretch = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())])
    schema = T.StructType([
        *docs.select(*own).schema, T.StructField("kept", kind), T.StructField("size", T.LongType()),
        T.StructField("removed", T.ArrayType(stretch)),
    ])
    types = to_arrow_schema(schema).types[len(own):]

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_text"):
            kept, sizes, removed = [], [], []
            for body, found in zip(part.column("_text").to_pylist(), part.column("ranges").to_pylist()):
                gone = spans(found, window)
                rest, size = cut(body.encode("utf-8", "surrogatepass"), gone)
                kept.append(rest)
                sizes.append(size)
                removed.append([{"start": a, "length": b - a} for a, b in gone])
            added = [pa.array(kept, pa.binary()).cast(types[0]), pa.array(sizes), pa.array(removed, types[2])]
            yield pa.RecordBatch.from_arrays([*part.column("_own").flatten(), *added], schema.names)

    return with_ranges(rows, ranges, ["first", "last"], "left").select("_own", "_text", "ranges").mapInArrow(apply, schema)
