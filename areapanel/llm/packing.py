"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted. Documents are placed longest first
into the fullest open sequence that still has room; when none has, a new
sequence of the size with the least cost for the tokens still to place is
opened. At the end every sequence shrinks to the smallest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
FIXED_COST = 64
ATTENTION_SPAN = 16_384  # sequence length at which attention costs as much as all other layers
GROUP_ROWS = 50_000


def sequence_cost(capacity: int) -> float:
    """Cost of running one sequence, in positions: linear layers, quadratic attention and a fixed share."""
    return capacity + capacity**2 / ATTENTION_SPAN + FIXED_COST


def pack_lengths(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items given longest first; none may exceed the largest capacity.

    Returns each item's bin, its offset in the bin, and the final capacity of each bin.
    Open bins are kept by remaining room; ``rooms`` has bit r set while a bin
    with r free positions exists, so the best fit is its lowest bit from the
    item's length on.
    """
    capacities = tuple(sorted(capacities))
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    opened: list[int] = []
    used: list[int] = []
    rooms = 0
    left = int(lengths.sum())
    for i, size in enumerate(lengths.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            # Tokens still to come may fill the bin, so its cost is shared by what it can receive.
            at = len(opened)
            room = min(
                capacities[bisect_left(capacities, size):], key=lambda c: (sequence_cost(c) / min(c, left), c)
            )
            opened.append(room)
            used.append(0)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
        left -= size
        room -= size
        if room:
            by_room.setdefault(room, []).append(at)
            rooms |= 1 << room
    final = np.array([capacities[bisect_left(capacities, u)] for u in used], np.int64)
    return bins, offsets, final


def pack_documents(docs: DataFrame, length: str = "n_tokens", key: str = "doc_id",
                   capacities: tuple[int, ...] = CAPACITIES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place every document into sequences; returns one row per placed piece.

    Columns: ``key``, ``piece`` (0, 1, ... in a document), ``piece_start`` and
    ``piece_length`` in tokens, ``sequence`` (string id), ``capacity``,
    ``offset`` of the piece in its sequence. A document longer than the largest
    capacity is cut into full-length pieces and a rest, so no token is lost.
    A null length counts as 0; a document without tokens gets one empty piece,
    with a null sequence. Repeated rows are placed one by one.

    Pieces are dealt evenly to groups of about ``group_rows``, which are packed
    independently: each group wastes at most a few sequences, and repeated rows
    or keys cannot fill one group. Only keys and lengths are shuffled.
    """
    largest = max(capacities)
    size = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    sized = docs.select(F.col(key).alias("_key"), size.alias("_size"))
    groups = max(1, -(-sized.count() // group_rows))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_size") - 1, F.lit(0)), F.lit(largest).cast("long"))
    pieces = sized.select("_key", F.posexplode(starts).alias("piece", "piece_start"), "_size").select(
        "_key", "piece", "piece_start", F.least(F.col("_size") - F.col("piece_start"), F.lit(largest)).alias("piece_length")
    )

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [part for part in parts if len(part)]
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        rows = rows.sort_values(["piece_length", "_key", "piece"], ascending=[False, True, True], kind="stable")
        group = TaskContext.get().partitionId()
        full = int((rows["piece_length"] > 0).sum())  # empty pieces come last
        bins, offsets, final = pack_lengths(rows["piece_length"].to_numpy(np.int64)[:full], capacities)
        empty = [None] * (len(rows) - full)
        rows["sequence"] = [f"{group}-{b}" for b in bins.tolist()] + empty
        rows["capacity"] = pd.array(final[bins].tolist() + empty, "Int64")
        rows["offset"] = np.concatenate([offsets, np.zeros(len(empty), np.int64)])
        yield rows

    kind = dict(sized.dtypes)["_key"]
    return (
        pieces.repartition(groups)
        .mapInPandas(pack, f"_key {kind}, piece int, piece_start long, piece_length long, sequence string, capacity long, offset long")
        .withColumnRenamed("_key", key)
    )
