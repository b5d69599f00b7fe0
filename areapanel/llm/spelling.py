"""Spelling variants: groups of words that are one edit apart, found by walking a trie.

The trie holds every word twice, from its start and from its end, so one of the
two walks meets the edit only after half of the word. Up to there a word has a
single path, which keeps the frontier small. The frontier is a table of states
(word, position, node, edits). Each round joins it with the table of edges that
leave its nodes and so moves every state one edge down. Edges carry all letters up to the next
node where words part, so there are as many rounds as there are such nodes on
one path, however long the words are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm.batches import stored

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REST = 1 << 30  # a length beyond the end of any word


def letter_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per run of Latin letters in ``text``, as ``word``, beside the columns ``keep``.

    Only A to Z are lower-cased. Null and empty texts give no row.
    """
    run = F.col("_run")
    # Lower-casing all letters is the quick way, and the same for words in ASCII.
    lowered = F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(F.translate(run, CAPITALS, SMALL))
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), 0)
    return docs.select(*keep, F.explode(runs).alias("_run")).select(*keep, lowered.alias("word"))


def count_words(occurrences: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Distinct words of a table of occurrences as ``word`` and ``n``, without short and rare ones."""
    long = occurrences.where(F.length(word) >= min_length)
    return long.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _from(text: Column, position: Column) -> Column:
    """What follows the first ``position`` letters."""
    return F.substring(text, position + 1, F.lit(REST))


def _edges(states: DataFrame) -> DataFrame:
    """Edges below the nodes of the frontier: their letters, the node they lead to, and whether a word ends there.

    All words below an edge share what its first and last word in order share.
    """
    first, last = F.col("first"), F.col("last")
    shared = F.regexp_extract(F.concat(first, F.lit("\n"), last), r"^([^\n]*)[^\n]*+\n\1", 1)
    return (
        states.where(~F.col("edited") & (F.length("key") > F.col("position")))
        .groupBy("node", F.substring("key", F.col("position") + 1, F.lit(1)).alias("letter"))
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .select(
            F.col("node").alias("above"), "letter", shared.alias("below"), _from(shared, F.length("node")).alias("label"),
            (shared == first).alias("complete"), (first == last).alias("single"),
        )
    )


def _step(states: DataFrame, half: Column) -> DataFrame:
    """The frontier one edge further down: along equal letters, or past one edit at the node where words part."""
    edges, position, label = _edges(states), F.col("position"), F.col("label")
    rest, after, tail = _from(F.col("key"), position), _from(F.col("key"), position + 1), _from(label, F.lit(1))
    letter, size = F.substring("key", position + 1, F.lit(1)), F.length("label")

    onward = states.join(edges, (F.col("node") == F.col("above")) & (letter == F.col("letter")))
    # A word that is alone below its edge has no more neighbours to meet there.
    onward = onward.where(F.startswith(rest, label) & (F.col("edited") | ~F.col("single")))
    onward = onward.select("key", (position + size).alias("position"), F.col("below").alias("node"), "edited", F.col("complete").alias("word_ends"))

    parting = states.where(~F.col("edited") & (position >= half)).join(
        edges, (F.col("node") == F.col("above")) & (letter != F.col("letter"))
    )
    replaced = F.when((rest != "") & F.startswith(after, tail), position + size)
    inserted = F.when(F.startswith(rest, tail), position + size - 1)
    deleted = F.when((rest != "") & F.startswith(after, label), position + size + 1)
    edited = parting.select("key", F.explode(F.array_compact(F.array(replaced, inserted, deleted))).alias("position"),
                            F.col("below").alias("node"), F.lit(True).alias("edited"), F.col("complete").alias("word_ends"))
    # An edited state at the end of its word has either found a word or failed.
    return onward.union(edited).where(~F.col("edited") | (position < F.length("key")) | F.col("word_ends"))


def near_words(words: DataFrame, min_length: int = 1) -> DataFrame:
    """All pairs of ``words`` that differ by exactly one inserted, deleted or replaced letter, in both orders.

    ``words`` has distinct, non-empty values in ``word``, none shorter than
    ``min_length``: the walk starts that much further down. Returns ``word`` and ``near``.
    """
    start = 1 + min_length // 2
    half = F.lit(1) + F.floor((F.length("key") - 1) / 2)
    keys = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("key"))
    states = stored(keys.select(
        "key", F.lit(start).alias("position"), F.substring("key", 1, start).alias("node"),
        F.lit(False).alias("edited"), F.lit(False).alias("word_ends"),
    ), "frontier")
    rounds = []
    while not states.isEmpty():
        rounds.append(states)
        states = stored(_step(states, half), "frontier")
    # A word that goes on for one letter after another word has ended is next to it, too.
    left = F.length("key") - F.col("position")
    ended = F.col("word_ends") & (left == F.when(F.col("edited"), 0).otherwise(1))
    spelled = lambda c: F.when(F.startswith(c, F.lit(">")), _from(F.col(c), F.lit(1))).otherwise(F.reverse(_from(F.col(c), F.lit(1))))
    found = [s.where(ended).select(spelled("key").alias("word"), spelled("node").alias("near")) for s in rounds]
    nothing = words.select(F.col("word"), F.col("word").alias("near")).limit(0)
    return reduce(DataFrame.union, found, nothing).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Last word of the chain from each word to its form, that one's form and so on; each round doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reached = stored(moved, "roots")


def spelling_forms(occurrences: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Assign rare spellings to the frequent word that is one edit away.

    ``occurrences`` has a row per occurrence of a word; null and empty words are
    left out, other columns ignored. Returns a row per distinct word that is
    long and frequent enough: ``word``; ``form``, its most frequent near word if that
    has at least ``ratio`` times as many occurrences, else null, ties going to the first in
    code-point order; ``root``, where the chain of forms ends; ``n``, ``n_near``
    and ``form_n``, the numbers of its occurrences, of its near words and of its form's occurrences.
    """
    if ratio < 2 or min_length < 1:
        raise ValueError("a form must be more frequent, and words must have letters")
    words = stored(count_words(occurrences, word, min_length, min_count), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words, min_length).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(best, "word", "left")
    form_n = -F.col("best.less")
    common = form_n >= ratio * F.col("n")
    forms = stored(found.select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, form_n).alias("form_n"),
    ), "forms")
    roots = _roots(forms.where(F.col("form").isNotNull()))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
