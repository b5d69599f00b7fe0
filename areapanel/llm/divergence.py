"""How far the word use of the sources of a language lies apart.

Counting goes over the texts once: each task builds postings in memory, puts
them out as runs sorted by term when they reach a bound, and starts anew. The
runs go to shards by the hash of their term, where Spark's sort merges them and
one pass adds up neighbours, so neither texts nor single occurrences are ever
shuffled. Differences between sources start from what they would be if no term
occurred, and are corrected term by term.

All probabilities are whole numbers of billionths, so sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.llm.batches import sliced, stored

BLOCK_TERMS = 1_000_000  # distinct (group, term) entries held in memory
PIECE_BYTES = 1 << 22  # of a long text that are split into terms at once
CELLS = 1 << 20  # of the table of terms and sources that are compared at once
SCALE, PRIOR = 1_000_000_000, 5
KEYS, COUNTS = ["lang", "term", "source"], ["documents", "occurrences"]
RUN = "lang string, term string, source string, documents long, occurrences long"
# Terms are runs of letters and non-ASCII characters; the table puts a space for any other byte and a small letter for a capital.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text in UTF-8, in one or more lists."""
    text = text.translate(TERM_BYTES)
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + PIECE_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop].split()
        start = stop


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of blocks of documents: for each block and source a run sorted by term."""
    documents: dict[tuple[str, str], Counter] = {}
    occurrences: dict[tuple[str, str], Counter] = {}

    def spill() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in documents.items():
            order = sorted(found)
            counts = [pa.array(map(held.__getitem__, order), pa.int64(), size=len(order)) for held in (found, occurrences[lang, source])]
            names = [pa.repeat(pa.scalar(name, pa.string()), len(order)) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([names[0], pa.array(order, pa.binary()).cast(pa.string()), names[1], *counts], [*KEYS, *COUNTS])
        documents.clear()
        occurrences.clear()

    for part in sliced(batches, "text"):
        columns = [part.column(c).to_pylist() for c in ("lang", "source")]
        for lang, source, text in zip(*columns, part.column("text").cast(pa.binary()).to_pylist()):
            once: set[bytes] = set()
            total = occurrences.setdefault((lang, source), Counter())
            for found in terms(text):
                total.update(found)
                once.update(found)
            documents.setdefault((lang, source), Counter()).update(once)
        if sum(map(len, documents.values())) > BLOCK_TERMS:
            yield from spill()
    yield from spill()


def _merged(least: int):
    """Sum sorted runs per term and source, and keep the terms that enough documents of their language have."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = _sums(pa.concat_tables([held, rows]) if held else rows)
            # The last term may go on in the next batch. It has a row per source at most.
            last = _starts(held, KEYS[:2])[-1]
            yield from _frequent(held.slice(0, last), least)
            held = held.slice(last)
        if held:
            yield from _frequent(held, least)

    return run


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Index of each row of a sorted table that differs from the one before in any key."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for key in keys:
        column = rows.column(key).combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _sums(rows: pa.Table) -> pa.Table:
    """Add up neighbouring rows of equal keys."""
    starts = _starts(rows, KEYS)
    counts = [pa.array(np.add.reduceat(rows.column(c).to_numpy(), starts)) for c in COUNTS]
    return pa.table([*rows.select(KEYS).take(starts).columns, *counts], [*KEYS, *COUNTS])


def _frequent(rows: pa.Table, least: int) -> list[pa.RecordBatch]:
    if not len(rows):
        return []
    starts = _starts(rows, KEYS[:2])
    documents = np.add.reduceat(rows.column("documents").to_numpy(), starts)
    return rows.filter(pa.array(np.repeat(documents >= least, np.diff(np.r_[starts, len(rows)])))).to_batches()


def term_frequencies(docs: DataFrame, min_documents: int = 30) -> DataFrame:
    """Occurrences of every term in each source of a language: ``lang``, ``term``, ``source``, ``documents``, ``occurrences``.

    Terms are runs of letters and non-ASCII characters with A to Z lower-cased.
    A language keeps those that at least ``min_documents`` of its documents have.
    """
    source = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    runs = source.mapInArrow(_runs, RUN)
    return runs.repartition("lang", "term").sortWithinPartitions(*KEYS).mapInArrow(_merged(min_documents), RUN)


def _share(count: Column, total: Column, size: Column) -> Column:
    """Smoothed probability in billionths, from 1; exact for any counts."""
    whole = lambda c: c.cast("decimal(18,0)")
    count, total, size = whole(count), whole(total), whole(size)
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR), total + PRIOR * size)


def _corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of sources: how much farther apart the terms of the batches put them than terms without occurrences would."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            plain = np.array(rows.column("plain")[0].as_py(), np.int64)
            total = sums.setdefault(lang, np.zeros((len(plain),) * 2, np.int64))
            step = max(1, CELLS // len(plain))
            for start in range(0, len(rows), step):
                part = rows.slice(start, step).column("shares")
                shares = np.tile(plain, (len(part), 1))
                found = part.flatten()
                at = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                shares[at, found.field("place").to_numpy()] = found.field("share").to_numpy()
                for i in range(len(plain)):
                    total[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0) - len(part) * np.abs(plain - plain[i])
    for lang, total in sums.items():
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         ["lang", "place", "other", "correction"])


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the word use of the sources of each language.

    ``docs`` has the columns ``text``, ``lang`` and ``source``; nulls count as
    empty strings, other columns are ignored, repeated rows count each time.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has
    a row per other source of the language, with the summed difference of all
    term probabilities. Part ``term`` has the ``top_terms`` terms that the source uses more than its
    language does, with the difference. Values are billionths; ranks start at 1, ties go by item.
    """
    counted = stored(term_frequencies(docs, min_documents), "frequencies")
    by_term = counted.groupBy("lang", "term").agg(F.sum("occurrences").alias("all_occurrences"))
    sizes = by_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_occurrences").alias("lang_total"))
    totals = counted.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    # One row per source and language. The result has a row per pair of these, so they fit wherever it does.
    groups = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    plain = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.withColumns({"plain": plain, "place": place}), "groups")

    shares = counted.join(F.broadcast(groups), ["lang", "source"]).withColumn("share", _share(F.col("occurrences"), F.col("total"), F.col("terms")))
    lists = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "plain"))), lambda g: g["plain"]).alias("plain"))
    rows = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("shares")).join(F.broadcast(lists), "lang")
    corrections = rows.select("lang", "plain", "shares").mapInArrow(_corrections, "lang string, place int, other int, correction long")
    corrections = corrections.groupBy("lang", "place", "other").agg(F.sum("correction").alias("correction"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("plain").alias("other_plain"))
    pairs = groups.join(other, "lang").where(F.col("place") != F.col("other")).join(corrections, ["lang", "place", "other"], "left")
    apart = F.col("terms") * F.abs(F.col("plain") - F.col("other_plain")) + F.coalesce("correction", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", apart.alias("value"))

    common = _share(F.col("all_occurrences"), F.col("lang_total"), F.col("terms"))
    more = shares.join(by_term, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - common).alias("value")
    ).where(F.col("value") > 0)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))
