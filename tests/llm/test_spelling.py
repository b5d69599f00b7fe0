import random
import re
from collections import Counter

import pytest

from areapanel.llm.spelling import letter_runs, near_words, spelling_forms


def one_edit(word, alphabet):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}


def brute_force(occurrences, min_length, min_count, ratio):
    counts = {w: n for w, n in Counter(filter(None, occurrences)).items() if len(w) >= min_length and n >= min_count}
    alphabet = set("".join(counts))
    near = {w: sorted((one_edit(w, alphabet) & counts.keys()) - {w}, key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= ratio * counts[w] else None for w, o in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w], 0)) for w, n in counts.items())


@pytest.mark.parametrize("min_length, min_count, ratio", [(1, 1, 2), (3, 2, 3), (6, 2, 5)])
def test_forms_match_brute_force(spark, min_length, min_count, ratio):
    rnd = random.Random(min_length)
    words = ["".join(rnd.choices("abé", k=rnd.randint(1, 8))) for _ in range(250)] + ["a" * 400, "a" * 399, "a" * 398 + "b"]
    occurrences = [w for w in words for _ in range(rnd.choice((1, 2, 9, 50)))] + [None, "", None]
    rows = spark.createDataFrame([(w, "old") for w in occurrences], "word string, root string").repartition(4)
    found = spelling_forms(rows, "word", min_length, min_count, ratio).collect()
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found)
    assert got == brute_force(occurrences, min_length, min_count, ratio)


def test_no_words(spark):
    nothing = spark.createDataFrame([], "word string")
    assert near_words(nothing).count() == spelling_forms(nothing).count() == 0


def test_letter_runs(odd_docs, odd_rows, spark):
    texts = [t for _, t in odd_rows] + ["ÉCOLE D'Été, ß×ÿ Ωmega", "\U0001F600Ab"]
    more = spark.createDataFrame([(t,) for t in texts], "text string")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    want = [w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(r.word for r in letter_runs(more).collect()) == sorted(want)
