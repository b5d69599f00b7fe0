"""Language identification with a multinomial naive Bayes model over hashed character n-grams.

Texts are lower-cased, everything but letters counts as a space, and each
n-gram is hashed into one of a fixed number of buckets. The model is a matrix
of log probabilities, languages by buckets, small enough to be broadcast.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.llm.batches import sliced

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 5_000
UNKNOWN = "und"
SPACE = np.uint32(32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[l, b]`` is the log probability of bucket b in ``languages[l]``; ``priors`` are log shares."""

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def hashed_grams(texts: list[str], buckets: int = BUCKETS) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the n-gram starting at each character, per order, the texts' first positions, and which have letters.

    Two spaces lead each text, so no n-gram joins two texts. N-grams of spaces alone fall in bucket 0.
    """
    lowered = [f"  {t.lower()}" for t in texts]
    starts = np.cumsum([0] + [len(t) for t in lowered])
    codes = np.frombuffer(("".join(lowered) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    letter = _letters()[codes]
    codes[~letter] = SPACE
    codes -= SPACE
    grams, rolled = [], np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        shifted = codes[order - 1:]
        rolled = rolled[: len(shifted)] * np.uint32(0x01000193) + shifted
        if order in ORDERS:
            mixed = rolled * np.uint32(0x9E3779B1)
            hashed = (mixed >> np.uint32(32 - buckets.bit_length() + 1)).astype(np.int32)
            grams.append(np.where(rolled == 0, 0, hashed)[: starts[-1]])
    return grams, starts[:-1], np.maximum.reduceat(letter[: starts[-1]], starts[:-1])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          sample_per_language: int = SAMPLE_PER_LANGUAGE, buckets: int = BUCKETS) -> LanguageModel:
    """Fit the model on rows with a text and a language.

    About ``sample_per_language`` rows of each language are used, chosen by a
    hash of ``key``; rarer languages are used whole. Counts are summed by Spark,
    and the driver gets one row per language and bucket. Without labelled rows
    the model knows no language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")
    )
    rows = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(rows))
    if not languages:
        return LanguageModel((), np.zeros((0, buckets), np.float32), np.zeros(0))
    steps = 1 << 20
    shares = F.create_map(*(F.lit(x) for l in languages for x in (l, min(steps, -(-sample_per_language * steps // rows[l])))))
    sample = labelled.where(F.pmod(F.xxhash64("key"), F.lit(steps)) < shares[F.col("lang")])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), buckets), np.int64)
        for part in sliced(batches, "text"):
            names = np.array(part.column("lang").to_pylist())
            texts = part.column("text").to_pylist()
            for l in np.unique(names).tolist():
                for gram in hashed_grams([t for t, n in zip(texts, names) if n == l], buckets)[0]:
                    totals[languages.index(l)] += np.bincount(gram, minlength=buckets)
        at, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(totals[at, bucket])],
            ["language", "bucket", "n"],
        )

    counted = sample.select("text", "lang").mapInArrow(count, "language int, bucket int, n long")
    summed = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros((len(languages), buckets))
    totals[summed["language"], summed["bucket"]] = summed["n"]
    totals[:, 0] = 0  # n-grams of spaces say nothing
    weights = np.log((totals + 0.5) / (totals.sum(axis=1, keepdims=True) + 0.5 * buckets))
    weights[:, 0] = 0
    share = np.array([rows[l] for l in languages], float)
    return LanguageModel(languages, weights.astype(np.float32), np.log(share / share.sum()))


def classify(texts: list[str], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most probable language of each text and its posterior probability; ``und`` and 0 without a letter."""
    if not texts or not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    grams, starts, lettered = hashed_grams(texts, model.weights.shape[1])
    scores = np.tile(model.priors, (len(texts), 1))
    for l, weights in enumerate(model.weights):
        scores[:, l] += sum(np.add.reduceat(weights[gram], starts, dtype=np.float64) for gram in grams)
    best = scores.argmax(axis=1)
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[b] if known else UNKNOWN for b, known in zip(best.tolist(), lettered.tolist())]
    return names, np.where(lettered, posterior, 0.0)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` (string) and ``score`` (double) to ``docs``, reading only the text.

    ``keep`` lists the columns to return beside them (default: all); columns of
    these two names are replaced. A text that is null or has no letter gets
    ``und`` and 0, as does every text if the model knows no language.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    source = docs.select(*kept, F.col(text).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*source.select(*kept).schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_text"):
            names, scores = classify([t or "" for t in part.column("_text").to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return source.mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """Whether a row is set aside for measuring accuracy: one in five, by the CRC-32 of its key."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0
