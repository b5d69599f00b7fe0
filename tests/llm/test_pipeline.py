import corpus_pipeline


def test_stages_keep_their_promises(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {r[0] for r in packed.select("doc_id").collect()} <= {r[0] for r in docs.select("doc_id").collect()}
    assert packed.where("piece_length > 0 and sequence is null").count() == 0


def test_null_columns_and_empty_tables(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(None, None, None, None, None), (1, long, None, None, None), (1, long, None, None, None), (2, "", "en", None, 0), (None, long, "en", "a", 5)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, "")
            assert found.columns == schema.names
            found.collect()
        corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()


def test_documents_without_any_language_label_stay(spark):
    texts = ["Some words", "слова", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [0, 1]


def test_other_columns_keep_their_values(spark):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} and" for i in range(120)) + "."
    copied = " ".join(f"passage{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(70))
    texts = [clean, f"{copied} first", f"second {copied}", None]
    names = ["score", "n_words", "size", "kept", "removed", "lang_pred", "_row", "text_crc32"]
    rows = [(i, t, "en", "src", len(t or ""), *(f"{c}{i}" for c in names)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in names)
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = {r.doc_id: r for r in stage(spark, docs, "").collect()}
        assert found and all(r[5:] == rows[i][5:] for i, r in found.items())
        if name == "no_repeated_passages":
            assert [found[i].text for i in range(4)] == [clean, texts[1], "second", None]
            assert [found[i].n_chars for i in range(4)] == [len(clean), len(texts[1]), 6, 0]
        if name == "known_languages":
            assert sorted(found) == [0, 1, 2]
