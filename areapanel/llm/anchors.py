"""Cutting sequences into runs of windows that share an anchor, by rolling hashes.

Each window of ``length`` units has one anchor: the run of ``gram`` units with
the lowest hash in it. Equal windows have their anchor at the same place,
whatever stands around them, and neighbouring windows mostly share one. So a
text can be compared with others piece by piece instead of window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xBF58476D1CE4E5B9)
PLACE_BITS = 21
STEP = 1 << 20  # windows handled at once
WORDS_AT_ONCE = 1 << 17


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """Hash of any stretch of ``units``, from one pass over them."""

    def __init__(self, units: np.ndarray) -> None:
        size = max(len(units) + 1, 2 * STEP)
        self.back = _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum((units + np.uint64(1)) * _powers(BASE, size)[: len(units)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[stop] - self.sums[start]) * self.back[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIXER
        return mixed ^ (mixed >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the byte at which each starts; the last entry is the end."""
    texts = texts.cast(pa.large_string())
    _, cuts, data = texts.buffers()
    cuts = np.frombuffer(cuts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[cuts[0]:cuts[-1]], cuts - cuts[0]


def word_units(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of UTF-8 bytes; ASCII white space and the ``cuts`` between texts separate words."""
    inside = (text != 32) & ((text < 9) | (text > 13))
    follows = np.append(False, inside[:-1])  # the byte before belongs to the same word
    follows[cuts[cuts < len(text)]] = False
    starts = np.flatnonzero(inside & ~follows)
    stops = np.flatnonzero(inside & ~np.append(follows[1:] & inside[1:], False)) + 1
    found = []
    for at in range(0, len(starts), WORDS_AT_ONCE):
        a, b = starts[at:at + WORDS_AT_ONCE], stops[at:at + WORDS_AT_ONCE]
        found.append(Hasher(text[a[0]:b[-1]].astype(np.uint64))(a - a[0], b - a[0]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), starts


def pieces(units: np.ndarray, ends: np.ndarray, length: int, gram: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows with a common anchor, for sequences that lie one after another in ``units`` and stop at ``ends``.

    Per run: ``row`` it lies in, ``first`` and ``last`` window start in
    ``units``, ``place`` of the anchor, the hash of the ``anchor`` and of the
    whole stretch that the windows cover (``content``).
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    choice = length - gram + 1
    for begin in range(0, len(units) - length + 1, STEP):
        part = units[begin:begin + STEP + length - 1]
        hashed = Hasher(part)
        least = hashed(slice(0, len(part) - gram + 1), slice(gram, len(part) + 1))
        # The place in the low bits makes the last of equal hashes win.
        least = (least & ~low) | (low - np.arange(len(least), dtype=np.uint64))
        width = 1
        while 2 * width <= choice:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < choice:
            least = np.minimum(least[: len(least) - choice + width], least[choice - width:])
        rows = ends[(ends > begin) & (ends < begin + len(least))] - begin
        first = np.unique(np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, rows]))
        row = np.searchsorted(ends, first + begin, "right")
        last = np.minimum(np.append(first[1:], len(least)) - 1, ends[row] - begin - length)
        kept = last >= first
        row, first, last = row[kept], first[kept], last[kept]
        place = (low - (least[first] & low)).astype(np.int64)
        yield {
            "row": row, "first": first + begin, "last": last + begin, "place": place + begin,
            "anchor": hashed(place, place + gram), "content": hashed(first, last + length),
        }
