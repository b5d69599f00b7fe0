"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has a bit set where most of the text's shingle hashes have it
set, so similar texts differ in few bits. Fingerprints that differ in at most
``distance`` bits agree on at least one of ``distance`` + 1 blocks of bits;
they meet in the group of that block's value. Each group is sorted by Gray
rank, which brings similar bit patterns together, and a tree is built over it
whose nodes hold the bits that all fingerprints below share. A search sums the
differing bits on its way down and leaves out a whole subtree once they exceed
the distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.llm.batches import sliced, stored, whole_groups
from areapanel.llm.components import components

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
FAN_OUT = 8
FRONTIER = 1 << 20


def simhash(texts: list[str], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprint of each text over its lower-cased word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased, and only ASCII white space separates words. A text
    with fewer words than a shingle is one shingle.
    """
    hashes, sizes = [], []
    for text in texts:
        found = text.encode("utf-8", "surrogatepass").lower().split()
        joined = b" ".join(found)
        ends = np.cumsum([len(w) + 1 for w in found]) - 1
        starts = [0, *(ends[: max(0, len(found) - shingle)] + 1).tolist()] if found else []
        stops = ends[min(shingle, len(found)) - 1:].tolist() if found else []
        hashes.extend([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)])
        sizes.append(len(starts))
    sizes = np.array(sizes, np.int64)
    prints = np.zeros(len(texts), np.uint64)
    if hashes:
        codes = np.array(hashes, np.uint64)
        filled = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[filled]
        found = np.zeros(len(starts), np.uint64)
        for bit in np.arange(64, dtype=np.uint64):  # one bit at a time, as all at once would take 64 times the memory
            most = 2 * np.add.reduceat((codes >> bit) & np.uint64(1), starts) > sizes[filled].astype(np.uint64)
            found |= most.astype(np.uint64) << bit
        prints[filled] = found
    return prints


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, group: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Tree levels from the leaves to one root per group.

    Per node: ``bits`` shared by all codes below it (``known`` says which), the
    first code below it (``leaf``), and its children in the level before.
    """
    every = np.full(len(codes), ~np.uint64(0))
    levels = [{"bits": codes, "known": every, "leaf": np.arange(len(codes)), "group": group}]
    while True:
        low = levels[-1]
        heads = np.flatnonzero(np.r_[True, low["group"][1:] != low["group"][:-1]])
        if len(heads) == len(low["group"]):
            return levels
        place = np.arange(len(low["group"])) - np.repeat(heads, np.diff(np.r_[heads, len(low["group"])]))
        first = np.flatnonzero(place % FAN_OUT == 0)
        ones = np.bitwise_and.reduceat(low["bits"], first)
        known = np.bitwise_and.reduceat(low["known"], first) & ~(ones ^ np.bitwise_or.reduceat(low["bits"], first))
        levels.append({
            "bits": ones & known, "known": known, "leaf": low["leaf"][first], "group": low["group"][first],
            "child": first, "children": np.diff(np.r_[first, len(low["group"])]),
        })


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b``; ``label`` holds each item's smallest known member."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(label, a, b)
        while not np.array_equal(up := label[label], label):
            label[:] = up


def linked(codes: np.ndarray, group: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For codes sorted by group and Gray rank: the first code that each is connected to within its group.

    A subtree whose open bits fit in the remaining distance is linked as a
    whole. The search front is cut into parts of bounded size.
    """
    levels, label = _levels(codes, group), np.arange(len(codes))
    top = levels[-1]
    root = np.searchsorted(top["group"], group)
    known = top["known"][root]
    differing = np.bitwise_count((codes ^ top["bits"][root]) & known).astype(np.int64)
    fronts = [(len(levels) - 1, np.arange(len(codes)), root, differing)]
    while fronts:
        depth, query, node, differing = fronts.pop()
        level = levels[depth]
        open_bits = np.bitwise_count(~level["known"][node])
        # Links point to earlier codes; later ones make their own search.
        near = (differing <= distance) & (level["leaf"][node] < query)
        whole = near & (differing + open_bits <= distance)
        _join(label, query[whole], level["leaf"][node[whole]])
        rest = np.flatnonzero(near & ~whole)
        if not depth or not len(rest):
            continue
        for part in np.array_split(rest, -(-len(rest) * FAN_OUT // FRONTIER)):
            parent, count = node[part], level["children"][node[part]]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            child = np.repeat(level["child"][parent], count) + step
            asked, low = np.repeat(query[part], count), levels[depth - 1]
            fresh = low["known"][child] & ~np.repeat(level["known"][parent], count)
            more = np.bitwise_count((codes[asked] ^ low["bits"][child]) & fresh)
            fronts.append((depth - 1, asked, child, np.repeat(differing[part], count) + more))
    return label


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has one column of distinct longs. At most one link per
    fingerprint and block is returned, not every pair of a group.
    """
    blocks = distance + 1
    code = F.col(prints.columns[0])
    width = -(-64 // blocks)
    block = lambda b: F.shiftrightunsigned(code, b * width).bitwiseAND(F.lit((1 << min(width, 64 - b * width)) - 1))
    # A band is a block's number and value; values take up to 62 bits if only few bits may differ.
    bands = prints.select(code.alias("code"), F.explode(F.array(*(F.xxhash64(F.lit(b), block(b)) for b in range(blocks)))).alias("band"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "band"):
            codes, group = (table.column(c).to_numpy().view(np.uint64) for c in ("code", "band"))
            order = np.lexsort((gray_rank(codes), group))
            codes, group = codes[order], np.unique(group[order], return_inverse=True)[1]
            first = linked(codes, group, distance)
            found = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[found].view(np.int64)), pa.array(codes[first[found]].view(np.int64))], ["code", "near"]
            )

    return bands.repartition("band").sortWithinPartitions("band").mapInArrow(search, "code long, near long")


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns ``key``, ``text_hash``, ``fingerprint`` (long) and ``component_id``,
    the smallest key among all rows reachable over links of at most
    ``distance`` differing bits. Null and empty texts have fingerprint 0 and
    are linked like others. Repeated rows stay. A null key never names a group
    unless all its keys are null.
    """
    source = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_text"))

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_text"):
            found = simhash([t or "" for t in part.column("_text").to_pylist()], shingle)
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(found.view(np.int64))], ["_key", "text_hash", "fingerprint"])

    kind = dict(source.dtypes)["_key"]
    rows = stored(source.mapInArrow(prints, f"_key {kind}, text_hash long, fingerprint long"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("_key").alias("least"))
    found = components(near_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(found, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(F.col("_key").alias(key), "text_hash", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest key (then text hash), with all its columns."""
    grouped = group_near_duplicates(docs, key, text, shingle, distance)
    row = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col("text_hash").alias("hash"))
    # Groups without any key are told apart by nothing but their fingerprint.
    named = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = grouped.groupBy("component_id", named.alias("_alone")).agg(F.min(row).alias("_row")).select(
        F.col("_row.key").alias("_key"), F.col("_row.hash").alias("_hash")
    )
    rows = docs.withColumn("_text_hash", F.xxhash64(text))
    joined = rows.join(kept, rows[key].eqNullSafe(kept["_key"]) & (rows["_text_hash"] == kept["_hash"]), "left_semi")
    return joined.dropDuplicates([key, "_text_hash"]).drop("_text_hash")
