"""Byte-pair encoding by backtracking, and decoding by an offset table.

A split of a word into tokens is what the merges would give exactly when every two
neighbours are compatible: encoded together, they stay apart.  So the encoder takes
the longest token that starts at each place (all found in one pass of an Aho-Corasick
automaton), checks it against the token before, tries shorter ones where they clash, and
steps back where none fits.  A place that led nowhere is never tried again, which
keeps the time linear in the word's length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwatch.llm.workers import Remembered, prepare

# The vocabulary's splitting rule for texts of ASCII and Latin letters; the tokenizer's own splitter takes all others.
_LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[0-9]+| ?[^\s{_LATIN}0-9]+|\s+(?!\S)|\s+")
_OTHER = re.compile(rf"[^\t-\r -~{_LATIN}]")

# Texts handed back at once.
ROWS = 200


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text.

    Tokens are numbered here in the order in which merges make them, bytes first.
    """

    def __init__(self, model: str) -> None:
        spec = json.loads(model)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        as_byte = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        text_of = lambda token: b"".join(as_byte[c] for c in token).decode("latin-1")
        self.tokens = [chr(b) for b in range(256)] + [text_of(a + b) for a, b in merges]
        number = {t: i for i, t in enumerate(self.tokens)}
        self.parts = [(i, i) for i in range(256)] + [(number[text_of(a)], number[text_of(b)]) for a, b in merges]
        self.made = {pair: i for i, pair in enumerate(self.parts) if i >= 256}
        self.shorter = [next((number[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in number), -1) for t in self.tokens]
        self.ids = np.array([vocab[c] for c in byte_characters()] + [vocab[a + b] for a, b in merges], dtype="<u4")
        self.special = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.automaton = ahocorasick.Automaton()
        for i, t in enumerate(self.tokens):
            self.automaton.add_word(t, (len(t) - 1, i))
        self.automaton.make_automaton()
        self.own_splitter = Tokenizer.from_str(model).pre_tokenizer
        self.compatible = Remembered(self._compatible)
        self.words = Remembered(self._word)

    def _compatible(self, pair: int) -> bool:
        """True when no merge joins the two tokens: their merges are undone, the latest first."""
        left, right = divmod(pair, 1 << 20)
        until = len(self.tokens)
        while True:
            if self.made.get((left, right), until) < until:
                return False
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self.parts[left][1]
            else:  # of equal merges the left one comes first, and one across the gap would precede this
                until, right = right + 1, self.parts[right][0]

    def _numbers(self, word: str) -> list[int]:
        longest = [0] * len(word)
        for end, (before, token) in self.automaton.iter(word):
            longest[end - before] = token
        chosen: list[int] = []
        closed = set()
        at, token = 0, longest[0]
        while True:
            end = at + len(self.tokens[token])
            if end not in closed and (not chosen or self.compatible[chosen[-1] << 20 | token]):
                chosen.append(token)
                if end == len(word):
                    return chosen
                at, token = end, longest[end]
                continue
            token = self.shorter[token]
            while token < 0:
                closed.add(at)
                token = chosen.pop()
                at -= len(self.tokens[token])
                token = self.shorter[token]

    def _word(self, piece: str) -> bytes:
        return self.ids[self._numbers(piece.encode().decode("latin-1"))].tobytes()

    def _plain(self, text: str) -> bytes:
        if _OTHER.search(text):
            pieces = [text[a:b] for _, (a, b) in self.own_splitter.pre_tokenize_str(text)]
        else:
            pieces = PIECES.findall(text)
        return b"".join(map(self.words.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.split_special is None or not self.split_special.search(text):
            return self._plain(text)
        return b"".join(self.special.get(part) or self._plain(part) for part in self.split_special.split(text) if part)


class TokenSpelling:
    """The bytes of every token in one array, and where each token's begin."""

    def __init__(self, model: str) -> None:
        spec = json.loads(model)
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        by_id = {i: bytes(as_byte[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        by_id |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        spelled = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.offsets = np.cumsum([0, *map(len, spelled)])
        self.spelling = np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, dtype="<u4")
        starts, lengths = self.offsets[numbers], self.offsets[numbers + 1] - self.offsets[numbers]
        shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        return self.spelling[shift + np.arange(len(shift))].tobytes().decode("utf-8", errors="replace")


_loaded: dict[tuple[type, str], BytePairs | TokenSpelling] = {}


def _model(kind: type, text: str) -> BytePairs | TokenSpelling:
    """One table for all tasks of a worker."""
    if (kind, text) not in _loaded:
        _loaded.clear()
        _loaded[kind, text] = kind(text)
    return _loaded[kind, text]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(spark: SparkSession, documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids`` for each row of ``documents`` (``doc_id, text``).

    ``token_ids`` is binary: little-endian unsigned 32-bit integers.  A null text is encoded as an
    empty one and has no tokens.  Other columns are ignored; repeated rows are encoded each.
    """
    prepare(spark)
    model = spark.sparkContext.broadcast(_read(tokenizer_path))  # a vocabulary file of a few MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _model(BytePairs, model.value)
        for batch in batches:
            for row in range(0, len(batch), ROWS):
                part = batch.slice(row, ROWS)
                ids = [pairs.encode(text.as_py() or "") for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])

    source = documents.select("doc_id", "text")
    return source.mapInArrow(encode, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id, token_ids``) with the decoded ``text``; null ids give an empty text."""
    prepare(spark)
    model = spark.sparkContext.broadcast(_read(tokenizer_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = _model(TokenSpelling, model.value)
        for batch in batches:
            for row in range(0, len(batch), ROWS):
                part = batch.slice(row, ROWS)
                texts = [spelling.decode(ids.as_py() or b"") for ids in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "text"])

    source = encoded.select("doc_id", "token_ids")
    return source.mapInArrow(decode, source.withColumn("text", F.lit("")).schema)
