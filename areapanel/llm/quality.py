"""Quality filtering by weak supervision.

Simple rules look at a text and vote for good, vote for bad, or abstain. No
rule decides alone: expectation-maximisation over all documents estimates how
often each rule gives each vote on good and on bad texts, and a document is
kept if its probability of being good, given all its votes, is high enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.llm.batches import stored
from areapanel.llm.words import let, span, words

SYMBOLS = "[#*$%&|<>]"
UNCLEAN_WORD = r"[^\p{L}\s.,;:'’-]\S*"  # from the first character that ordinary prose rarely has
POSITION_BITS = 28
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GOOD_PROBABILITY = 0.5
ROUNDS = 100
#: Assumed before any document is seen: the share of good texts, and how often a rule that votes is right.
PRIOR_GOOD, PRIOR_RIGHT, PRIOR_WEIGHT = 0.8, 0.9, 20.0

#: Per rule: up to which value it votes good (None: never, as most texts pass without being good) and beyond which bad.
RULES = {
    "unclean_share": (0.1, 0.3),
    "symbols_per_word": (0.02, 0.1),
    "repeated_share": (None, 0.3),
    "duplicate_line_share": (None, 0.3),
    "capitals_share": (None, 0.3),
    "shouts_per_word": (None, 0.1),
    "word_length_off": (1.5, 2.0),
}


def window_order(found: Column) -> Column:
    """One long per 3-word window of the array ``found``: the high bits of its hash, then its position; sorted."""

    def packed(w: Column) -> Column:
        high = lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(F.lit(-1 << POSITION_BITS))
        return F.transform(span(F.size(w) - 2), lambda i: high(i).bitwiseOR(i.cast("long")))

    return F.sort_array(let(found, packed))


def repeated_words(found: Column, order: Column) -> Column:
    """Words of the array ``found`` that lie in a 3-word window occurring at least twice, the first occurrence included.

    Equal windows are neighbours in ``order`` (see :func:`window_order`). Those
    that only share the high bits of their hash are told apart by the whole hash.
    """
    high = lambda x: F.shiftright(x, POSITION_BITS)
    position = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")

    def neighbours(s: Column) -> Column:
        equal = lambda x, k: (high(F.get(s, k - 1)) == high(x)) | (high(F.get(s, k + 1)) == high(x))
        return F.transform(F.filter(s, lambda x, k: F.coalesce(equal(x, k), F.lit(False))), position)

    def twice(s: Column) -> Column:
        equal = lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(s, lambda x, k: F.coalesce(equal(x, k), F.lit(False))), lambda x: x["i"]))

    whole = lambda w, i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i"))
    exact = let(found, lambda w: F.sort_array(F.transform(let(order, neighbours), lambda i: whole(w, i))))
    count = lambda total, i: F.struct((total["n"] + F.least(F.lit(3), i - total["last"])).alias("n"), i.alias("last"))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(let(exact, twice), start, count, lambda total: total["n"])


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules and the base limits need: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines``, ``n_capitals``, ``n_unclean`` and ``n_shouts`` (long).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    matches = lambda pattern: F.regexp_count(body, F.lit(pattern)).cast("long")
    lines = lambda found: F.struct(F.size(found).alias("n"), (F.size(found) - F.size(F.array_distinct(found))).alias("again"))
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("_order", window_order(F.col("_words")))
        .withColumn("_lines", let(F.filter(F.split(body, "\n"), lambda line: line.rlike(r"\S")), lines))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda total, w: total + F.length(w)),
            "n_symbols": matches(SYMBOLS),
            "n_dup_lines": F.col("_lines.again").cast("long"),
            "n_repeat_words": repeated_words(F.col("_words"), F.col("_order")).cast("long"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_capitals": matches("[A-Z]"),
            "n_unclean": matches(UNCLEAN_WORD),
            "n_shouts": matches("[!?]"),
        })
        .drop("_words", "_order", "_lines")
    )


def votes() -> dict[str, Column]:
    """Each rule's vote on a measured row: 1 good, -1 bad, 0 abstains."""
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    value = {
        "unclean_share": per_word("n_unclean"),
        "symbols_per_word": per_word("n_symbols"),
        "repeated_share": per_word("n_repeat_words"),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "capitals_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "shouts_per_word": per_word("n_shouts"),
        "word_length_off": F.abs(per_word("word_chars") - 6),
    }
    return {
        rule: F.when(value[rule] > bad, -1).when(F.lit(good is not None) & (value[rule] <= (good or 0)), 1).otherwise(0)
        for rule, (good, bad) in RULES.items()
    }


@dataclass(frozen=True)
class VoteModel:
    """``good`` and ``bad`` hold, per rule, the probability of each vote on such texts; ``share`` that of good texts."""

    share: float
    good: tuple[dict[int, float], ...]
    bad: tuple[dict[int, float], ...]

    def log_odds(self, rule: int, vote: int) -> float:
        return log(self.good[rule][vote] / self.bad[rule][vote])


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = ROUNDS) -> VoteModel:
    """Fit the vote probabilities to how often each combination of votes occurs, without any labels.

    Starts from rules that are mostly right; the same belief, worth a few
    documents, keeps a rule that never votes from taking on extreme values.
    """
    n_rules = len(next(iter(patterns), ()))
    prior = ({1: PRIOR_RIGHT, 0: 0.5, -1: 1 - PRIOR_RIGHT}, {1: 1 - PRIOR_RIGHT, 0: 0.5, -1: PRIOR_RIGHT})
    prior = tuple({v: p / 1.5 for v, p in side.items()} for side in prior)
    model = VoteModel(PRIOR_GOOD, (prior[0],) * n_rules, (prior[1],) * n_rules)
    for _ in range(rounds):
        weights = {p: (n, n * good_probability(p, model)) for p, n in patterns.items()}
        total, good = (sum(w[k] for w in weights.values()) for k in (0, 1))
        sides = []
        for side, mass in ((0, good), (1, total - good)):
            rules = []
            for r in range(n_rules):
                seen = {v: PRIOR_WEIGHT * p for v, p in prior[side].items()}
                for p, (n, n_good) in weights.items():
                    seen[p[r]] += n - n_good if side else n_good
                rules.append({v: s / (mass + PRIOR_WEIGHT) for v, s in seen.items()})
            sides.append(tuple(rules))
        share = (good + PRIOR_WEIGHT * PRIOR_GOOD) / (total + PRIOR_WEIGHT)
        model = VoteModel(share, *sides)
    return model


def good_probability(pattern: tuple[int, ...], model: VoteModel) -> float:
    """Posterior probability that a text with these votes is good."""
    good, bad = model.share, 1 - model.share
    for r, vote in enumerate(pattern):
        good, bad = good * model.good[r][vote], bad * model.bad[r][vote]
    return good / (good + bad)


def judge(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the measures, ``base_failed``, ``good_probability`` and ``kept`` to ``docs``.

    ``keep`` lists the columns of ``docs`` to return beside them (default: all).

    Texts with too few words or mostly repeated words fail the base limits and
    are never kept; a null text has no words. Columns of the added names are
    replaced. The measured rows are stored once in the shared checkpoint
    folder; the driver only sees the number of texts per combination of votes,
    at most 3 to the number of rules.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = measured(docs, text).withColumn("base_failed", base).withColumn("_votes", F.array(*votes().values()))
    if keep is not None:
        rows = rows.select(*keep, *(c for c in rows.columns if c not in docs.columns))
    rows = stored(rows, "quality")
    counts = rows.groupBy("_votes").agg(F.count("*").alias("n")).collect()
    model = estimate({tuple(r["_votes"]): r["n"] for r in counts})
    odds = reduce(
        lambda total, r: total + F.element_at(F.lit([model.log_odds(r, v) for v in (-1, 0, 1)]), F.col("_votes")[r] + 2),
        range(len(model.good)), F.lit(log(model.share / (1 - model.share))),
    )
    return (
        rows.withColumn("good_probability", 1 / (1 + F.exp(-odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= GOOD_PROBABILITY))
        .drop("_votes")
    )
