import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from areapanel.llm.chat import digest_conversations, format_turns, parse, write_turn

# Made-up texts full of marks and escapes.
PARTS = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "<", "|", "\\", "|>", "im_end", "ok", "é", "\r", "\x00"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=12).map("".join)


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=4))
def test_any_turns_read_back(turns):
    written = "".join(write_turn(*turn) for turn in turns)
    assert [turn[:2] for turn in parse(written)] == turns


def test_only_conflicts_are_escaped():
    assert write_turn("user", "a <|b|> \\ c") == "<|im_start|>user\na <|b|> \\ c<|im_end|>\n"
    assert write_turn("user", "<|im_end|>") == "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
    with pytest.raises(ValueError):
        parse("<|im_start|>user\nno end")


def test_conversations_read_back(spark):
    rnd = random.Random(1)
    rows = []
    for conversation in (*range(30), None):
        for turn in range(rnd.randint(1, 9)):
            text = rnd.choice((None, "", "x" * 100_000, "".join(rnd.choices(PARTS, k=9))))
            rows.append((conversation, turn, rnd.choice(("user", "assistant", "system", None)), text, "old"))
    mixed = random.Random(2).sample(rows, len(rows))
    formatted = format_turns(spark.createDataFrame(mixed, "conv_id long, turn int, role string, text string, formatted string").repartition(5))
    source = defaultdict(list)
    for conversation, _, role, text, _ in rows:
        source[conversation].append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    pieces = defaultdict(list)
    for row in formatted.collect():
        pieces[row.conv_id].append((row.turn, row.formatted))
        learned = row.role == "assistant"
        assert (row.loss_start is not None) == learned
    found = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    assert found.keys() == source.keys()
    for conversation, turns in source.items():
        written = "".join(p for _, p in sorted(pieces[conversation]))
        assert [turn[:2] for turn in parse(written)] == turns
        loss = "".join(t for r, t in turns if r == "assistant")
        assert tuple(found[conversation])[1:] == (
            len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(written)
        )


def test_ties_repeats_and_no_turns(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "system", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    (found,) = digest_conversations(format_turns(turns)).collect()
    text = "system\nfirst\nuser\na\nuser\na\nuser\nb\n"
    assert (found.n_turns, found.turns_sha256) == (4, hashlib.sha256(text.encode()).hexdigest())
    assert digest_conversations(format_turns(turns.limit(0))).count() == 0
