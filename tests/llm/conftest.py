import random

import pytest

DOCS = "doc_id long, text string, lang string, kept string, score string, fingerprint string"


def invented_texts(seed: int = 1) -> list[str | None]:
    """Texts made up for the tests: shared passages, copies, near copies, runs of one letter, null and empty."""
    rnd = random.Random(seed)
    vocabulary = ["a", "b", "cc", "é", "dog", "\t", "x\n"] + [f"w{i}" for i in range(30)]
    passages = [" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 300))) for _ in range(10)]
    texts: list[str | None] = []
    for _ in range(80):
        parts = []
        for passage in rnd.choices(passages, k=rnd.randint(0, 4)):
            start = rnd.randint(0, len(passage))
            parts.append(passage[start:start + rnd.randint(0, 600)])
        texts.append(" ".join(parts))
    copied = " ".join(f"copy{i}" for i in range(120))
    texts += [copied, copied, copied.replace("copy60", "other"), "a" * 700, "a" * 99, "a" * 100, "ab" * 300, None, None, "", " \n ", "!? 12"]
    return texts


@pytest.fixture(scope="session")
def odd_rows():
    """Documents with null and repeated keys and repeated rows."""
    texts = invented_texts()
    keys: list[int | None] = list(range(len(texts)))
    random.Random(2).shuffle(keys)
    keys[5], keys[7], keys[9] = keys[6], None, None
    rows = list(zip(keys, texts))
    return [*rows, rows[3], rows[20], rows[5]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as a table, with columns that have the names of results."""
    rows = [(k, t, ("en", "fr", None)[i % 3], "old", None, "old") for i, (k, t) in enumerate(odd_rows)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
