"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with counts of what followed them.  A
byte that a context has not seen costs an escape to the next shorter context, in which what the longer one
knows is excluded.  A text belongs to the language that needs the fewest bits for it.  Counts are
frozen after training, so the cost of every byte after every context is computed once, and
scoring is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shingles import SLICE_BYTES, text_slices
from tickwatch.llm.workers import prepare

ORDER = 3

# Training texts per language (about).  They are counted whole, whatever their length.
SAMPLE_TEXTS = 500

# A context seen less often is not kept, and its next shorter one is used.
LEAST_SEEN = 8

UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the three before it in its text and itself, as one number; a text begins after line feeds."""
    data = _LOWER[data].astype(np.uint32)
    code = data.copy()
    starts, ends = offsets[:-1], offsets[1:]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 10, dtype=np.uint32)
        before[back:] = data[:-back]
        for at in range(back):
            first = starts + at
            before[first[first < ends]] = 10
        code |= before << np.uint32(8 * back)
    return code


def _context_slices(data: np.ndarray, offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[np.ndarray]:
    """The contexts of a run of texts; those of a single long text come in slices."""
    if len(offsets) > 2 or len(data) <= most:
        yield _contexts(data, offsets)
        return
    for start in range(0, len(data), most):
        before = min(start, ORDER)
        part = data[start - before : start + most]
        yield _contexts(part, np.array([0, len(part)]))[before:]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for name in sorted(set(names)):
            texts = batch.column("text").filter(pa.array([n == name for n in names]))
            for _, data, offsets in text_slices(texts):
                for contexts in _context_slices(data, offsets):
                    codes, times = np.unique(contexts, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(times)], names=["lang", "code", "times"])


@dataclass
class LanguageModel:
    """Bits that each byte costs after each context, in each language."""

    languages: list[str]
    byte_class: np.ndarray  # bytes never seen in training share class 0
    node: np.ndarray  # of the classes of three bytes: their longest context that is kept
    bits: np.ndarray  # node, class, language

    def cost(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per text and language."""
        code, n = _contexts(data, offsets), self.bits.shape[1]
        own = self.byte_class[code & 255]
        context = self.byte_class[code >> 24 & 255] * n
        context = (context + self.byte_class[code >> 16 & 255]) * n + self.byte_class[code >> 8 & 255]
        costs = self.bits.reshape(-1, len(self.languages))[self.node[context] * n + own]
        out, full = np.zeros((len(offsets) - 1, len(self.languages))), np.flatnonzero(np.diff(offsets))
        if len(full):
            out[full] = np.add.reduceat(costs, offsets[full], axis=0, dtype=np.float64)
        return out


def _tree_costs(counts: dict[int, np.ndarray], n: int, nodes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bits of each class after each context of ``nodes`` in one language.

    ``counts`` has by context length a table of context and class.  Escape probabilities are those of method C: as
    often as a context has seen new symbols.
    """
    out = np.zeros((len(nodes), n), dtype=np.float32)
    for start in range(0, len(nodes), 4096):
        part, length = nodes[start : start + 4096], lengths[start : start + 4096]
        chance = np.zeros((len(part), n))
        left, excluded = np.ones(len(part)), np.zeros((len(part), n), dtype=bool)
        for size in range(ORDER, -1, -1):
            seen = np.where((length >= size)[:, None] & ~excluded, counts[size][part % n**size], 0)
            total, distinct = seen.sum(axis=1), (seen > 0).sum(axis=1)
            known = total > 0
            share = np.divide(left, total + distinct, out=np.zeros(len(part)), where=known)
            chance += seen * share[:, None]
            left = np.where(known, share * distinct, left)
            excluded |= seen > 0
        rest = ~excluded
        rest[:, 0] = True  # bytes that training never saw
        chance += np.where(rest, (left / (rest.sum(axis=1) + 128))[:, None], 0)
        out[start : start + 4096] = -np.log2(np.maximum(chance, 1e-12))
    return out


def _build(counts: pa.Table) -> LanguageModel:
    languages, lang = np.unique(counts.column("lang").to_numpy(), return_inverse=True)
    languages = [str(name) for name in languages]
    code, times = counts.column("code").to_numpy().astype(np.uint32), counts.column("times").to_numpy()
    known = np.unique(np.concatenate([code >> np.uint32(8 * k) & np.uint32(255) for k in range(ORDER + 1)] + [[10]]))
    byte_class = np.zeros(256, dtype=np.int64)
    byte_class[known.astype(int)] = np.arange(1, len(known) + 1)
    n = len(known) + 1
    own = byte_class[code & 255]
    context = (byte_class[code >> 24 & 255] * n + byte_class[code >> 16 & 255]) * n + byte_class[code >> 8 & 255]
    # The kept contexts of all languages together; the empty one comes first.
    nodes, lengths, node = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)], np.zeros(n**ORDER, dtype=np.int32)
    for size in range(1, ORDER + 1):
        seen = np.bincount(context % n**size, weights=times, minlength=n**size)
        kept = np.flatnonzero(seen >= LEAST_SEEN)
        number = np.zeros(n**size, dtype=np.int32)
        number[kept] = sum(map(len, nodes)) + np.arange(len(kept))
        found = np.tile(number, n ** (ORDER - size))
        node = np.where(found > 0, found, node)
        nodes.append(kept)
        lengths.append(np.full(len(kept), size))
    nodes, lengths = np.concatenate(nodes), np.concatenate(lengths)
    bits = np.zeros((len(nodes), n, len(languages)), dtype=np.float32)
    for which in range(len(languages)):
        mine, tables = lang == which, {}
        for size in range(ORDER + 1):
            # Only contexts that are kept are looked up, so the table has a row for each of them.
            flat = context[mine] % n**size * n + own[mine]
            tables[size] = _Sparse(flat, times[mine], n)
        bits[:, :, which] = _tree_costs(tables, n, nodes, lengths)
    return LanguageModel(languages, byte_class, node, bits)


class _Sparse:
    """Counts by context and class, of which whole rows are read."""

    def __init__(self, flat: np.ndarray, times: np.ndarray, n: int) -> None:
        self.flat, which = np.unique(flat, return_inverse=True)
        self.times, self.n = np.bincount(which, weights=times), n

    def __getitem__(self, contexts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(contexts), self.n))
        a, b = np.searchsorted(self.flat, contexts * self.n), np.searchsorted(self.flat, (contexts + 1) * self.n)
        row = np.repeat(np.arange(len(contexts)), b - a)
        at = np.arange(len(row)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[row]
        out[row, self.flat[at] % self.n] = self.times[at]
        return out


def train_languages(spark: SparkSession, labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``labelled`` (``doc_id, text, lang``); None if it has no text with a language.

    About ``SAMPLE_TEXTS`` texts per language are used, chosen by a hash of their rows among texts of every length.
    """
    prepare(spark)
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    # One row per language goes to every task, so that only chosen texts leave theirs.
    sample = usable.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < SAMPLE_TEXTS).select("text", "lang")
    counted = sample.mapInArrow(_counts, "lang string, code long, times long").groupBy("lang", "code").agg(F.sum("times").alias("times"))
    counts = counted.toArrow()  # one row per context, of which long texts repeat most
    return _build(counts) if len(counts) else None


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    ``score`` is the share of the best language when languages are weighed by the bits per byte that they save.  A text that
    is null or has no letter is ``und`` with score 0, as is every text if there is no model.  Ties go to the language first in order.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                part, n = batch.slice(row, len(offsets) - 1), len(offsets) - 1
                lettered = part.column("lettered").to_numpy(zero_copy_only=False)
                names, scores = np.full(n, UNKNOWN, dtype=object), np.zeros(n)
                if model is not None:
                    bits = model.cost(data, offsets)
                    best = bits.argmin(axis=1)
                    # Texts of any length are compared by their bits in 50 bytes.
                    more = (bits - bits.min(axis=1, keepdims=True)) * 50 / np.maximum(np.diff(offsets), 50)[:, None]
                    names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
                    scores = np.where(lettered, 1 / np.exp2(-more).sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")
