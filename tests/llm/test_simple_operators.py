"""Packing, language identification, sharding, fingerprints and quality rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from areapanel.llm import language, packing, quality, sharding, sketch


def test_packing_places_every_token_once(spark):
    rnd = random.Random(4)
    lengths = [rnd.choice((0, 1, 7, 60, 300, 511, 512, 513, 5000)) for _ in range(800)] + [None, 123_456, -3]
    docs = spark.createDataFrame(list(enumerate(lengths)) + [(0, lengths[0])] * 2, "doc_id long, n_tokens int")
    placed = packing.pack_documents(docs, group_rows=200).collect()
    total: Counter = Counter()
    bins = defaultdict(list)
    for r in placed:
        total[r.doc_id] += r.piece_length
        if r.piece_length:
            bins[r.sequence, r.capacity].append((r.offset, r.piece_length))
        else:
            assert r.sequence is None and r.capacity is None
    assert total == {i: max(0, n or 0) * (3 if i == 0 else 1) for i, n in enumerate(lengths)}
    for (_, capacity), pieces in bins.items():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert capacity == min(c for c in packing.CAPACITIES if c >= end)
    filled, room = sum(total.values()), sum(capacity for _, capacity in bins)
    assert filled > 0.93 * room
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_language_accuracy_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train(docs.where("not held_out"))
    found = language.identify(docs.where("held_out").withColumn("score", F.lit("old")), model).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_language_of_odd_texts(odd_docs, no_docs):
    found = language.identify(odd_docs, language.train(odd_docs)).collect()
    for r in found:
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not lettered) and 0 <= r.score <= 1
    unknown = language.identify(odd_docs, language.train(no_docs)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}


def jump(key, buckets):
    """The published algorithm for one key."""
    bucket, ahead = -1, 0
    while ahead < buckets:
        bucket = ahead
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        ahead = int((bucket + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return bucket


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 3000).astype(np.uint64)
    before, after = sharding.jump_buckets(keys, 24), sharding.jump_buckets(keys, 25)
    assert before.tolist() == [jump(int(k), 24) for k in keys]
    assert set(after[before != after]) == {24} and 60 < (before != after).sum() < 180


def test_slots_have_no_gaps(odd_docs, no_docs):
    rows = odd_docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), 5))
    slots = defaultdict(list)
    for r in sharding.number_slots(rows, "shard", ["doc_id"], group_rows=7).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sum(map(len, slots.values())) == rows.count()
    assert sharding.number_slots(no_docs.withColumn("shard", F.lit(0)), "shard", ["doc_id"]).collect() == []


def test_fingerprints_of_edits(spark, no_docs):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices("abcdefghij", k=rnd.choice((0, 1, 3, 50, 400)))) for _ in range(60)] + [None, "é" * 9, "x"]
    texts[11] = texts[10]
    docs = spark.createDataFrame([(i * 3, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, body string").repartition(4)
    found = sorted(sketch.fingerprint_edits(docs).collect(), key=lambda r: r.doc_id)
    body = [t or "" for t in texts]
    for i, r in enumerate(found):
        after, moved = body[(i + 1) % len(body)], len(body[i]) // 4
        edited = body[i][: len(body[i]) - moved] + after[:moved]
        assert r.n_chars == len(body[i]) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert found[10].fingerprint == found[11].fingerprint and found[10].near_next == 1
    assert sketch.fingerprint_edits(no_docs).collect() == []


def test_sketch_estimates_containment(spark):
    found = [f"w{i}" for i in range(8000)]
    texts = {"whole": found, "part": found[2000:4000], "half": found[7000:] + [f"n{i}" for i in range(1000)]}
    rows = spark.createDataFrame([tuple(" ".join(t) for t in texts.values())], list(texts))
    sketches = rows.select(*(sketch.sketch(F.col(c)).alias(c) for c in texts))
    part, half = sketches.select(sketch.containment(F.col("whole"), F.col("part")), sketch.containment(F.col("whole"), F.col("half"))).first()
    assert part == 1 and abs(half - 0.5) < 0.1


def test_quality_measures(odd_docs, no_docs):
    for r in quality.judge(odd_docs).collect():
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(found, found[1:], found[2:]))
        again = {i + k for i in range(len(found) - 2) for k in range(3) if windows[tuple(found[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars) == (len(found), sum(map(len, found)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(again)
        assert r.base_failed == (len(found) < 50 or 100 * len(again) > 50 * len(found))
        assert not (r.kept and r.base_failed)
    assert quality.judge(no_docs).collect() == []


def test_votes_find_the_bad_texts_without_labels():
    rnd = random.Random(7)
    patterns: Counter = Counter()
    truth = defaultdict(list)
    for _ in range(20_000):
        good = rnd.random() < 0.8
        votes = tuple(0 if rnd.random() < 0.3 else (1 if good == (rnd.random() < right) else -1) for right in (0.95, 0.9, 0.8, 0.6))
        patterns[votes] += 1
        truth[votes].append(good)
    model = quality.estimate(patterns)
    judged = [(quality.good_probability(v, model) >= 0.5) == good for v, all_good in truth.items() for good in all_good]
    assert abs(model.share - 0.8) < 0.05 and sum(judged) / len(judged) > 0.93


def test_sketch_of_joined_texts_is_the_union(spark):
    texts = [" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 5), ("b", 6), ("c", 9), ("d", 40))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(sketch.sketch(F.col("text")).alias("s")).collect()
    joined = spark.createDataFrame([(" ".join(texts),)], "text string").select(sketch.sketch(F.col("text")).alias("s")).first().s
    assert {h for r in rows for h in r.s} <= set(joined)


def test_likeness_of_short_edited_texts(spark):
    """Texts of 20 to 49 words keep about two thirds of their shingles when a quarter is replaced."""
    texts = [" ".join(f"w{i}x{j}" for j in range(20 + i % 30)) for i in range(200)]
    found = [r.near_edited for r in sketch.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()]
    assert 0.5 < sum(found) / len(found) < 0.8 and sum(n == 0 for n in found) <= 2


@pytest.mark.parametrize("rule", ["unclean_share", "symbols_per_word", "word_length_off"])
def test_no_rule_decides_alone(spark, data_root, monkeypatch, rule):
    monkeypatch.delitem(quality.RULES, rule)
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge(docs.select("doc_id", "text")).where("not base_failed").join(labels, "doc_id")
    right = [r.kept == (r.quality == 1) for r in judged.select("kept", "quality").collect()]
    assert sum(right) >= 0.97 * len(right) > 50
