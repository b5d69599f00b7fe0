"""Removal of repeated passages and strings against direct comparison of every window."""

import re

import pytest

from areapanel.llm import parsing
from areapanel.llm.parsing import drop_repeated_strings
from areapanel.llm.paths import drop_repeated_passages

LOWEST = -(1 << 63)


def remaining(rows, units, length, within):
    """Units before, units removed, stretches removed, and what is left, for each row."""
    cut = [(LOWEST if k is None else k, units(t or "")) for k, t in rows]
    lowest: dict = {}
    for key, found in cut:
        for p in range(len(found) - length + 1):
            window = tuple(found[p:p + length])
            lowest[window] = min(lowest.get(window, key), key)
    results = []
    for key, found in cut:
        gone, first = [False] * len(found), {}
        for p in range(len(found) - length + 1):
            window = tuple(found[p:p + length])
            if lowest[window] < key or (within and first.setdefault(window, p) < p):
                gone[p:p + length] = [True] * length
        stretches = len(re.findall("1+", "".join("01"[g] for g in gone)))
        results.append((len(found), sum(gone), stretches, [u for u, g in zip(found, gone) if not g]))
    return results


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.mark.parametrize("window, anchor", [(50, 20), (8, 3), (5, 5)])
def test_passages_match_brute_force(odd_docs, odd_rows, window, anchor):
    found = drop_repeated_passages(odd_docs, window=window, anchor=anchor).collect()
    got = [(r.doc_id, r.text, r["size"], sum(s.length for s in r.removed), len(r.removed), r.kept) for r in found]
    want = [(k, t, n, gone, runs, " ".join(left)) for (k, t), (n, gone, runs, left) in zip(odd_rows, remaining(odd_rows, words, window, False))]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("window, trigger, sorted_rows", [(100, 30, None), (40, 8, None), (40, 8, 3)])
def test_strings_match_brute_force(odd_docs, odd_rows, window, trigger, sorted_rows, monkeypatch):
    if sorted_rows:
        monkeypatch.setattr(parsing, "SORTED_ROWS", sorted_rows)  # larger groups must not meet in one task
    found = drop_repeated_strings(odd_docs, window=window, trigger=trigger).collect()
    got = [(r.doc_id, r.text, r["size"], sum(s.length for s in r.removed), len(r.removed), bytes(r.kept)) for r in found]
    want = [(k, t, n, gone, runs, bytes(left)) for (k, t), (n, gone, runs, left) in zip(odd_rows, remaining(odd_rows, str.encode, window, True))]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("drop", [drop_repeated_passages, drop_repeated_strings])
def test_empty_table_and_other_columns(no_docs, odd_docs, drop):
    assert drop(no_docs).collect() == []
    assert drop(odd_docs).columns == ["doc_id", "text", "lang", "score", "fingerprint", "kept", "size", "removed"]


def test_very_long_text(spark):
    """A text longer than the units handled at once, repeated once after another text."""
    long = " ".join(str(i * 7919 % 1_000_003) for i in range(200_000))
    docs = spark.createDataFrame([(1, long), (2, f"{long[:5000]} new {long[5000:]}")], "doc_id long, text string")
    for drop in (drop_repeated_passages, drop_repeated_strings):
        left = {r.doc_id: r for r in drop(docs).select("doc_id", "kept", "size", "removed").collect()}
        assert left[1].removed == [] and len(left[2].removed) in (1, 2)
        assert len(left[2].kept) < 20
