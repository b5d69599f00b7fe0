"""Byte-pair encoding with a published vocabulary, by matching and backtracking.

An encoding is right exactly if every two neighbouring tokens would also be the
encoding of their joined text. So a word needs no merge loop: an Aho-Corasick
automaton finds all tokens that occur in it, the longest one that is compatible
with its predecessor is taken, and the search steps back from dead ends, at
most once per position. Decoding cuts token strings out of one long string by a
table of offsets.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from areapanel.llm.batches import sliced, stored

WORD_END = "\n"  # stands for the vocabulary's end-of-word suffix; no byte is written as this character
CACHED_WORDS = 400_000
COUNTED_RUNS = 1_500_000  # whose number of tokens a task keeps
ENCODED_RUNS = 10_000  # at once
DECODED_ROWS = 512
SENTENCE_MARK = re.compile(rb"(?<=[A-Za-z])[.,](?!\S)")
#: Special tokens, and accents that join small letters only.
CASED = re.compile(rb"<\||\xcc")
#: Unicode white space, which differs from Python's ``\s`` in the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in own else next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary whose words end in a suffix.

    ``definition`` is the JSON text of a tokenizer file with a lower-casing
    normaliser, a word pattern and a BPE model with an end-of-word suffix.
    Special tokens written out in a text get their own ids.
    """

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        model, suffix = data["model"], data["model"]["end_of_word_suffix"]
        own = lambda token: token[: -len(suffix)] + WORD_END if token.endswith(suffix) else token
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids = {own(t): i for t, i in model["vocab"].items() if t not in self.special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(own(a), own(b)): rank for rank, (a, b) in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in reversed(self.ranks)}  # of tokens that arise in several ways, the first
        self.written = dict(enumerate(byte_characters()))
        pattern = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", SPACE))
        self.compatible: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        strings = [f"{tokens.get(i, '')} ".encode() for i in range(max(tokens) + 1)]
        self.offsets = np.cumsum([0, *map(len, strings)])
        self.joined = np.frombuffer(b"".join(strings), np.uint8)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for token in self.ids:
            found.add_word(token, token)
        found.make_automaton()
        return found

    @cached_property
    def shorter(self) -> dict[str, str | None]:
        """For each token the longest other token that it starts with."""
        return {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t in self.ids}

    def fits(self, left: str, right: str) -> bool:
        """Whether the two tokens may stand side by side; worked out once per pair.

        They may not if a part at the end of one and a part at the start of the other would
        have merged before these parts grew. The merges that made the tokens are undone
        from the last to the first, and each pair of parts is compared with the merge undone.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, until, ranks = left, right, len(self.ranks), self.ranks
        while True:
            if ranks.get((a, b), len(ranks)) < until:
                found = False
                break
            grown_a, grown_b = (ranks[self.halves[t]] if t in self.halves else -1 for t in (a, b))
            if grown_a == grown_b == -1:
                found = True
                break
            if grown_a > grown_b:
                until, a = grown_a, self.halves[a][1]
            else:
                until, b = grown_b + 1, self.halves[b][0]  # of equal pairs the left one merges first
        self.compatible[left, right] = found
        return found

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one word, given in byte characters and closed by ``WORD_END``."""
        longest: dict[int, str | None] = {}
        for last, token in self.automaton.iter(word):
            longest[last + 1 - len(token)] = token  # longer tokens come last
        tokens: list[str] = []
        failed = set()  # a text has one encoding, so a position that led nowhere need not be reached again
        at, token = 0, longest.get(0)
        while at < len(word):
            while token and (at + len(token) in failed or tokens and not self.fits(tokens[-1], token)):
                token = self.shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                token = longest.get(at)
            elif tokens:
                failed.add(at)
                at -= len(tokens[-1])
                token = self.shorter[tokens.pop()]
            else:
                raise ValueError(f"the vocabulary cannot write {word!r}")
        return tokens

    def _word(self, word: str) -> bytes:
        """Ids of one word, as packed 32-bit integers."""
        spelled = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.written) + WORD_END
        return array("i", map(self.ids.__getitem__, self.encode_word(spelled))).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as packed 32-bit integers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.compatible.clear()
        out = []
        for part in self._parts(text):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # lower-cased alike at the end of words
            for word in self.pattern.findall(part.lower()):
                ids = self.words.get(word)
                if ids is None:
                    ids = self.words[word] = self._word(word)
                out.append(ids)
        return b"".join(out)

    def _parts(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return [text]
        return regex.split("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")", text)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Texts of several id sequences that lie one after another in ``ids`` and stop at ``ends``.

        Tokens are joined by spaces, special tokens included: the vocabulary
        names no other way to join them.
        """
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        stops = np.r_[0, ends]
        sizes[ends[ends > stops[:-1]] - 1] -= 1  # no space after the last token
        until = np.cumsum(sizes)
        source = np.arange(until[-1] if len(until) else 0) + np.repeat(self.offsets[ids] - (until - sizes), sizes)
        cuts = np.r_[0, until][stops].astype(np.int32)
        return pa.StringArray.from_buffers(len(ends), pa.py_buffer(cuts), pa.py_buffer(self.joined[source]))


def read_vocabulary(path: str | None = None) -> str:
    """JSON text of a tokenizer file, by default the word-level one in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def encode(docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (array of int) to ``docs``: the encoding of the whole text, without added special tokens.

    ``keep`` lists the columns to return beside it (default: all); one of that
    name is replaced. A null text counts as empty and has no ids.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "ids"]
    source = docs.select(*kept, F.col(text).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([*source.select(*kept).schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for part in sliced(batches, "_text"):
            packed = [codec.encode(t or "") for t in part.column("_text").to_pylist()]
            cuts = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], schema.names)

    return source.mapInArrow(run, schema)


class TokenCounter:
    """Counts tokens with the tokenizers library.

    No token spans white space, so texts are cut there and each different run is
    encoded once. Case makes no difference in texts without ``CASED``. A full stop or comma
    after a word is a token of its own. Words of plain letters are encoded all at once.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True  # last tokens of words

    def count(self, texts: Iterable[bytes]) -> list[int]:
        """Number of tokens of each text, given in UTF-8."""
        runs = [SENTENCE_MARK.sub(b" .", text if CASED.search(text) else text.lower()).split() for text in texts]
        if len(self.known) > COUNTED_RUNS:
            self.known.clear()
        new = set(itertools.chain.from_iterable(runs)).difference(self.known)
        words = list(filter(bytes.isalpha, new))
        self._learn_words(words)
        self._learn(list(new.difference(words)))
        return [sum(map(self.known.__getitem__, text)) for text in runs]

    def _learn_words(self, words: list[bytes]) -> None:
        (encoded,) = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        last = np.flatnonzero(self.closes[np.array(encoded.ids, int)])
        self.known.update(zip(words, np.diff(last, prepend=-1).tolist()))

    def _learn(self, runs: list[bytes]) -> None:
        for start in range(0, len(runs), ENCODED_RUNS):
            part = runs[start:start + ENCODED_RUNS]
            encoded = self.tokenizer.encode_batch_fast([r.decode() for r in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, encoded)))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens``, the number of tokens of the whole text (null: 0), stored so that every text is counted once."""
    source = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([source.schema[key], T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for part in sliced(batches, "_text"):
            counts = counter.count(part.column("_text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], schema.names)

    return stored(source.mapInArrow(run, schema), "token-counts")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded`` (string) to rows with ``ids``; null ids decode to an empty text."""
    others = [c for c in encoded.columns if c != "decoded"]
    source = encoded.select(*others, F.coalesce("ids", F.array().cast("array<int>")).alias("_ids"))
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([*source.select(*others).schema, T.StructField("decoded", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                ids = part.column("_ids")
                ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))
                decoded = codec.decode(ids.flatten().to_numpy(zero_copy_only=False), ends)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decoded], schema.names)

    return source.mapInArrow(run, schema)
