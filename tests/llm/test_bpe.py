import os
import random

import pytest

import corpus_pipeline
from areapanel.llm import bpe, jobs

tokenizers = pytest.importorskip("tokenizers")
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")


def test_same_ids_and_text_as_the_tokenizers_library(spark, odd_docs, no_docs):
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    rnd = random.Random(3)
    # Deliberately mixed-up characters: controls, marks, cased letters without a pair, special tokens.
    pool = [*map(chr, range(0x250)), *map(chr, range(0x300, 0x3D0)), " ", "ẞ", "ﬁ", "\U0001f600", "가", "ᄀ", "ᅡ",
            "<|endoftext|>", "<|startoftext|>", "</w>", "'s", "'RE", " ", "  "]
    texts = ["".join(rnd.choices(pool, k=rnd.randint(0, 60))) for _ in range(3000)] + ["long word " * 20_000, "y" * 5000, "One, TWO. three., 4, .", "ÉTÉ, x.y é."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    library = tokenizers.Tokenizer.from_file(PATH)
    for row in bpe.decode(bpe.encode(docs, definition), definition).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    counted = bpe.token_counts(docs.where("doc_id is not null").dropDuplicates(), definition)
    want = {(r.doc_id, len(library.encode(r.text or "", add_special_tokens=False))) for r in docs.where("doc_id is not null").collect()}
    assert {tuple(r) for r in counted.collect()} == want
    assert bpe.decode(bpe.encode(no_docs, definition), definition).collect() == []


def test_packed_lengths_are_token_counts(spark, tmp_dir):
    texts = ["Two words", "unbelievably" * 500, "Überraschung! 12345 " * 900, "", None]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    library = tokenizers.Tokenizer.from_file(PATH)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for packed in (jobs.packed_documents(spark, tmp_dir), corpus_pipeline.packed(spark, docs, tmp_dir)):
        assert {r[0]: r[1] for r in packed.groupBy("doc_id").sum("piece_length").collect()} == want
