"""The corpus operators applied to the ``documents`` and ``pages`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.llm import bpe, divergence, language, packing, pages, parsing, paths, quality, sharding, simhash, sketch
from areapanel.llm.batches import stored

SHARDS = 24


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents packed into training sequences by their number of tokens.

    ``vocabulary`` is the path of a tokenizer file, by default that of ``bpe.read_vocabulary``.
    """
    return packing.pack_documents(bpe.token_counts(_documents(spark, data_dir), bpe.read_vocabulary(vocabulary)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out fifth."""
    docs = _documents(spark, data_dir).withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs, model, keep=["doc_id", "held_out"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every document, and its shard once one more shard is added."""
    rows = _documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.xxhash64("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.xxhash64("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    numbered = sharding.number_slots(rows, "shard", ["doc_id"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document, whether it fails the base limits, and whether the weighed votes keep it."""
    judged = quality.judge(_documents(spark, data_dir).select("doc_id", "text"), keep=["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, with their likeness."""
    return sketch.fingerprint_edits(_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    grouped = simhash.group_near_duplicates(_documents(spark, data_dir))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``vocabulary`` is the path of a tokenizer file, by default that of ``bpe.read_vocabulary``.
    """
    definition = bpe.read_vocabulary(vocabulary)
    # Storing the ids keeps the two steps in separate stages, so a task never holds two vocabularies.
    encoded = stored(bpe.encode(_documents(spark, data_dir), definition, keep=["doc_id"]), "tokens")
    decoded = bpe.decode(encoded, definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of every document after passages that an earlier document has are removed."""
    rest = paths.drop_repeated_passages(_documents(spark, data_dir), keep=["doc_id"])
    return rest.select(
        "doc_id", F.col("size").alias("n_words"), _total_length("removed").alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and digest of every document after strings that occur earlier in the corpus are removed."""
    rest = parsing.drop_repeated_strings(_documents(spark, data_dir), keep=["doc_id"])
    return rest.select(
        "doc_id", F.col("size").alias("n_bytes"), _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def _total_length(stretches: str) -> Column:
    return F.aggregate(stretches, F.lit(0).cast("long"), lambda total, s: total + s["length"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = pages.extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long")).select("page_id", "url", "text", "n_chars")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in word use between the sources of each language."""
    return divergence.source_divergence(_documents(spark, data_dir))
