"""Cleans a table of documents and packs what is left into training sequences.

Each stage gets the documents that the one before kept, as a DataFrame read
from Parquet, and returns the next table. All but the last keep the columns of
``documents`` with their values, also columns that are named like a measure of a stage.
Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.llm import bpe, language, packing, paths, quality, simhash
from areapanel.llm.batches import stored


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and all others in ``_others``, out of the way of what operators add."""
    return docs.select(*columns, F.struct(*(c for c in docs.columns if c not in columns)).alias("_others"))


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    others = rows.schema["_others"].dataType.names
    return rows.select(*(F.col("_others")[c].alias(c) if c in others else c for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told: those without any letter, null and empty texts included."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_apart(docs, "text"), model)
    return _together(found.where(F.col("lang_pred") != language.UNKNOWN), docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the base limits or are probably bad by the weighed votes."""
    return _together(quality.judge(_apart(docs, "text")).where("kept"), docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages that an earlier document has; other documents keep their text as it is."""
    rest = paths.drop_repeated_passages(_apart(docs, "doc_id", "text"))
    changed, size = F.size("removed") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)
    return _together(rest.withColumns({
        "text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
        "_others": F.col("_others").withField("n_chars", F.when(changed, size).otherwise(F.col("_others.n_chars"))),
    }), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document into training sequences; its length is its number of tokens."""
    return packing.pack_documents(bpe.token_counts(docs, bpe.read_vocabulary()))


STAGES = [
    ("known_languages", known_languages),
    ("good_quality", good_quality),
    ("no_near_duplicates", no_near_duplicates),
    ("no_repeated_passages", no_repeated_passages),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` of a data folder to packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
