import random
import re
from collections import Counter, defaultdict

from areapanel.llm import divergence
from areapanel.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SCHEMA = "text string, lang string, source string, value string, rank string"


def brute_force(rows, min_documents, top_terms):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        found = [t.translate(LOWER) for t in TERM.findall(text)]
        groups.add((lang, source))
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    result = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = shares(counts[lang, source])
        everywhere = shares(sum((counts[g] for g in groups if g[0] == lang), Counter()))
        pairs = []
        for other in {s for g, s in groups if g == lang} - {source}:
            theirs = shares(counts[lang, other])
            pairs.append((-sum(abs(own[t] - theirs[t]) for t in kept), other))
        terms = [(everywhere[t] - own[t], t) for t in kept if counts[lang, source][t] and own[t] > everywhere[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
            result += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def compare(spark, rows, min_documents=3, top_terms=4):
    docs = spark.createDataFrame([(*r, "old", "old") for r in rows], SCHEMA).repartition(4)
    found = [tuple(r) for r in source_divergence(docs, min_documents, top_terms).collect()]
    assert sorted(found) == brute_force(rows, min_documents, top_terms)
    return found


def test_matches_brute_force(spark, odd_rows):
    rnd = random.Random(3)
    rows = [(t, rnd.choice(("en", "en", "fr", None, "")), rnd.choice(("a", "b", "c", "é", None))) for _, t in odd_rows]
    rows += [("Éa ÉA x\x00y_z` {Dog} DOG", "en", "a")] * 5 + [(None, "xx", "alone"), ("few words", "yy", "a"), ("", "yy", "b")]
    assert compare(spark, rows)


def test_runs_and_batches_of_any_size(spark, odd_rows, monkeypatch):
    rows = [(t, "en", f"s{i % 4}") for i, (_, t) in enumerate(odd_rows)]
    batches = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA).na.fill("").select("text", "lang", "source").toArrow().to_batches(7)
    whole = list(divergence._runs(batches))
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 10)
    parts = list(divergence._runs(batches))
    assert len(parts) > len(whole) == 4  # one run per source and block

    def merged(runs, size):
        table = divergence.pa.Table.from_batches(runs).sort_by([(k, "ascending") for k in divergence.KEYS])
        return [row for out in divergence._merged(3)(table.to_batches(size)) for row in out.to_pylist()]

    assert merged(parts, 3) == merged(whole, 1000) != []


def test_no_documents(spark):
    assert compare(spark, []) == []
