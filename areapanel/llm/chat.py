r"""Chat conversations as training text, written so that a parser can always read them back.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. A text may itself hold such marks. So every written
turn is parsed again and compared with its source; if they differ, the text is
escaped: a backslash goes into each ``<|``, as in ``<\|im_end|>``, and one more where
some are there already. Texts that read back as they are stay as they are.

A turn is written without looking at its neighbours. A conversation's text is
its turns' written forms in order, and no task needs a whole conversation in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.llm.batches import sliced

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
HEAD = re.compile(re.escape(START) + r"([^\n]*)\n")


class Turn(NamedTuple):
    """A parsed turn, and where its text lies in the written form."""

    role: str
    text: str
    start: int
    stop: int


def escape(text: str) -> str:
    """Take the meaning from all marks in a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends with its line, so its line breaks are written as letters."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(written: str) -> list[Turn]:
    """Read turns that follow one another; fails on anything between them and on marks in the wrong place."""
    turns, at = [], 0
    while at < len(written):
        head = HEAD.match(written, at)
        stop = written.find(END, head.end()) if head else -1
        if stop < 0 or not written.startswith("\n", stop + len(END)):
            raise ValueError(f"no turn at character {at}")
        role, text = head[1], written[head.end():stop]
        if START in role or END in role or START in text:
            raise ValueError(f"a mark within the turn at character {at}")
        turns.append(Turn(unescape_role(role), unescape(text), head.end(), stop))
        at = stop + len(END) + 1
    return turns


def _reads_back(written: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(written)] == [(role, text)]
    except ValueError:
        return False


def write_turn(role: str, text: str) -> str:
    """Written form of a turn, escaped only if it would not read back."""
    for head, body in ((role, text), (role, escape(text)), (escape_role(role), text), (escape_role(role), escape(text))):
        written = f"{START}{head}\n{body}{END}\n"
        if _reads_back(written, role, text):
            return written
    raise ValueError(f"cannot write a turn of {role!r}")


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Add the written form of every turn as ``formatted``, and what to learn from it as ``loss_start`` and ``loss_length``.

    These two count characters of ``formatted`` and cover exactly the texts of the
    assistant; they are null for other roles. Null roles and texts count as empty.
    Columns of these names are replaced, all other columns and rows stay.
    """
    new = [T.StructField("formatted", T.StringType()), T.StructField("loss_start", T.LongType()), T.StructField("loss_length", T.LongType())]
    kept = [c for c in turns.columns if c not in {f.name for f in new}]
    filled = [F.coalesce(F.col(c), F.lit("")).alias(f"_{i}") for i, c in enumerate((role, text))]
    source = turns.select(*kept, *filled)
    schema = T.StructType([*source.select(*kept).schema, *new])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "_1"):
            written = [write_turn(r, t) for r, t in zip(part.column("_0").to_pylist(), part.column("_1").to_pylist())]
            learned = [next((t for t in parse(w) if t.role == LEARNED_ROLE), None) for w in written]
            columns = [written, [t and t.start for t in learned], [t and t.stop - t.start for t in learned]]
            types = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], *map(pa.array, columns, types)], schema.names)

    return source.mapInArrow(run, schema)


class _Digest:
    """Running totals of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss_chars, self.chars = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, written: str, start: int | None, length: int | None) -> None:
        for turn in parse(written):
            self.turns += 1
            self.all.update(f"{turn.role}\n{turn.text}\n".encode())
        if start is not None:
            learned = unescape(written[start:start + length])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())
        self.chars += len(written)

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digest_conversations(formatted: DataFrame, key: str = "conv_id", order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """Read written turns back and sum them up per conversation, to compare with the source.

    Turns go in the order of the columns ``order``, nulls first; ties go by the written
    form. Returns ``key``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break
    per turn), ``loss_chars`` and ``loss_sha256`` (of the texts to learn), ``formatted_chars``.
    Rows without a key form one conversation. Spark sorts the turns, and a task
    holds one batch of them at a time.
    """
    source = formatted.select(F.col(key).alias("_key"), *order, "formatted", "loss_start", "loss_length")
    schema = T.StructType([T.StructField(key, source.schema["_key"].dataType)] + [
        T.StructField(n, t()) for n, t in (("n_turns", T.LongType), ("turns_sha256", T.StringType), ("loss_chars", T.LongType),
                                           ("loss_sha256", T.StringType), ("formatted_chars", T.LongType))
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for part in sliced(batches, "formatted"):
            done = []
            for conversation, *turn in zip(*(part.column(c).to_pylist() for c in ("_key", "formatted", "loss_start", "loss_length"))):
                if digest is None or conversation != current:
                    done += [(current, *digest.row())] if digest else []
                    current, digest = conversation, _Digest()
                digest.add(*turn)
            yield _rows(done)
        if digest:
            yield _rows([(current, *digest.row())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * 6, types)], schema.names)

    types = [f.type for f in source.select(F.col("_key").alias(key)).limit(0).toArrow().schema]
    types += [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return source.repartition("_key").sortWithinPartitions("_key", *order, "formatted").mapInArrow(run, schema)
