"""Toxic passages and documents, by a linear-chain conditional random field over words.

Documents are labelled as a whole, so words are labelled first: in a toxic document, those whose features turn up in toxic
surroundings far more often than in clean ones.  The field learns to tag such words from their features and their neighbours' tags.
Forward-backward marginals then give each word's chance to be toxic.  Their sum, held against the text's length, gives the document's score,
and the words above one half give the offending passages.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shingles import mixed
from tickwatch.llm.workers import prepare

# Labelled documents learned from, of each kind, about; of a longer text, so many characters from a random place.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 3000, 20_000

# Words known by whole and by their first bytes; features share this many weights.
PREFIXES = (3, 4, 5, 6, 7)
WEIGHTS = 1 << 18

# Weights that stand for every word, and for a feature that a word lacks.
EVERY, NONE = 0, 1

# A word is labelled toxic if one of its features has so many toxic surroundings, and is so many times commoner there.
LEAST_CONTEXTS, LEAST_LIFT = 8, 8.0

PASSES, RATE, CHUNK_WORDS = 4, 0.5, 50_000

# Text handled at once; a longer document is cut between words.
PART_BYTES = 1 << 20

SPANS = "array<struct<start: bigint, stop: bigint, score: double>>"

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]


def text_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of text as ``rows, UTF-8 bytes, offsets``; a long text is cut between words into several."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    rows, parts, size = [], [], 0
    for row, value in enumerate(texts):
        text, start = value.as_buffer(), 0
        data = np.frombuffer(text, dtype=np.uint8) if text.size else np.zeros(0, dtype=np.uint8)
        while True:
            stop = len(data)
            if stop - start > PART_BYTES:
                gaps = np.flatnonzero(~_LETTER[data[start + PART_BYTES // 2 : start + PART_BYTES]])
                stop = start + PART_BYTES // 2 + int(gaps[-1]) if len(gaps) else start + PART_BYTES
            if size + stop - start > PART_BYTES and parts:
                yield np.array(rows), np.concatenate(parts), np.cumsum([0, *map(len, parts)])
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(data[start:stop])
            size, start = size + stop - start, stop
            if start == len(data):
                break
    if parts:
        yield np.array(rows), np.concatenate(parts), np.cumsum([0, *map(len, parts)])


@dataclass
class Words:
    """Runs of letters: where they start and stop, the text they belong to, and their features."""

    starts: np.ndarray
    stops: np.ndarray
    text: np.ndarray
    features: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """True for the first word of each text."""
        return np.concatenate([[True], self.text[1:] != self.text[:-1]])[: len(self.text)]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts; A-Z count as a-z, and other bytes than letters part words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    # A code of a word's first bytes, byte by byte; words shorter than a prefix have one feature less.
    codes, length = np.zeros(len(starts), dtype=np.uint64), stops - starts
    features = np.full((len(starts), len(PREFIXES) + 1), NONE)
    padded = np.concatenate([_VALUE[data], np.zeros(1, dtype=np.uint64)])
    for place in range(int(length.max(initial=0))):
        left = np.flatnonzero(length > place) if place > 7 else slice(None)
        step = np.where(length[left] > place, padded[np.minimum(starts[left] + place, len(data))], 0)
        codes[left] = np.where(length[left] > place, mixed(codes[left] + step), codes[left])
        if place + 1 in PREFIXES:
            own = mixed(codes + np.uint64(place + 1)) % np.uint64(WEIGHTS - 2)
            features[:, PREFIXES.index(place + 1)] = np.where(length > place, own.astype(np.int64) + 2, NONE)
    features[:, -1] = (mixed(codes) % np.uint64(WEIGHTS - 2)).astype(np.int64) + 2
    return Words(starts, stops, np.searchsorted(offsets, starts, side="right") - 1, features)


def running_products(steps: np.ndarray) -> np.ndarray:
    """A row of two halves times the first 1, 2, ... of 2x2 matrices, each scaled to sum 1; ``steps`` and the result are indexed by place last.

    The matrices lie in about as many columns as rows: all columns advance together, then are joined.
    """
    n = steps.shape[2]
    rows = int(np.sqrt(n)) + 1
    columns = -(-n // rows)
    grid = np.empty((2, 2, columns * rows))
    grid[:, :, :n], grid[:, :, n:] = steps, np.eye(2)[:, :, None]
    grid = np.ascontiguousarray(grid.reshape(2, 2, columns, rows).transpose(3, 0, 1, 2))
    for row in range(1, rows):
        last = grid[row - 1]
        grid[row] = last[:, 0, None] * grid[row, 0] + last[:, 1, None] * grid[row, 1]
        if row % 8 == 0:  # before numbers grow too large or small
            grid[row] /= grid[row].sum(axis=(0, 1))
    before, now = np.empty((2, columns)), np.array([0.5, 0.5])
    for column in range(columns):
        before[:, column] = now
        now = now @ grid[-1, :, :, column]
        now = now / now.sum()
    out = before[0] * grid[:, 0] + before[1] * grid[:, 1]
    out /= out.sum(axis=1, keepdims=True)
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


@dataclass
class ToxicityModel:
    """Weights of the features, of the steps between tags, and of the sums that give a document's score."""

    weights: np.ndarray
    steps: np.ndarray
    document: np.ndarray

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance to be toxic, and the expected steps between the tags of neighbours, from clean and toxic to both."""
        odds = np.exp(np.clip(self.weights[EVERY] + self.weights[words.features].sum(axis=1), -30, 30))
        first, moves = words.first, np.empty((2, 2, len(odds)))
        moves[:] = np.exp(self.steps)[:, :, None]
        moves[:, :, first] = 1  # nothing carries over from the text before
        moves[:, 1] *= odds
        forward = running_products(moves)
        backward = np.full((2, len(odds)), 0.5)
        backward[:, :-1] = running_products(moves[:, :, :0:-1].transpose(1, 0, 2))[:, ::-1]
        toxic = forward * backward
        inner = np.flatnonzero(~first)
        pairs = forward[:, None, inner - 1] * moves[:, :, inner] * backward[None, :, inner]
        return toxic[1] / toxic.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)

    def score(self, toxic: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Chance of a document to be toxic, from the sum of its words' chances and their number."""
        return 1 / (1 + np.exp(-np.clip(_sums(toxic, n_words) @ self.document, -30, 30)))


def _sums(toxic: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(toxic)), np.log(toxic + 0.05), np.log(n_words + 10.0)], axis=1)


def toxic_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Label words: True in toxic texts, where one of the word's features is much commoner than in clean ones.

    A feature is counted once with each word that it follows, so that copies of a text count no more than one.
    """
    before = np.where(words.first, 0, np.concatenate([[0], words.features[:-1, -1]])[: len(words.text)])
    toxic = is_toxic[words.text]
    count = np.zeros((2, WEIGHTS))
    for kind in (0, 1):
        for features in words.features[toxic == kind].T:
            pairs = np.unique(features * WEIGHTS + before[toxic == kind])
            count[kind] += np.bincount(pairs // WEIGHTS, minlength=WEIGHTS)
    count[:, NONE] = 0
    share = (count + 0.5) / (count.sum(axis=1, keepdims=True) + 1)
    telling = (count[1] >= LEAST_CONTEXTS) & (share[1] >= LEAST_LIFT * share[0])
    return toxic & telling[words.features].any(axis=1)


def fit(texts: pa.Array, is_toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Learn from whole texts with labels; ``weight`` tells how many documents each stands for."""
    parts = [(rows, find_words(data, offsets)) for rows, data, offsets in text_parts(texts)]
    words = Words(*(np.concatenate([getattr(w, name) for _, w in parts]) for name in ("starts", "stops")), np.concatenate([rows[w.text] for rows, w in parts]), np.concatenate([w.features for _, w in parts]))
    tags = toxic_words(words, is_toxic)
    model = ToxicityModel(np.zeros(WEIGHTS), np.zeros((2, 2)), np.zeros(3))
    squares, step_squares = np.full(WEIGHTS, 1e-2), np.full((2, 2), 1e-2)
    # Whole texts in random order, in chunks of about equal size; steps shrink as a weight has moved.
    bounds = np.flatnonzero(np.concatenate([words.first, [True]]))
    random = np.random.default_rng(5)
    for _ in range(PASSES):
        order = random.permutation(len(bounds) - 1)
        chunks = np.cumsum(np.diff(bounds)[order]) // CHUNK_WORDS
        for chunk in np.unique(chunks):
            mine = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in order[chunks == chunk]])
            part, tag = Words(words.starts[mine], words.stops[mine], words.text[mine], words.features[mine]), tags[mine]
            chance, pairs = model.marginals(part)
            error = (tag - chance) / len(mine) * 1000
            slope = np.bincount(part.features.ravel(), weights=np.repeat(error, part.features.shape[1]), minlength=WEIGHTS)
            slope[EVERY], slope[NONE] = error.sum(), 0
            inner = ~part.first
            seen = np.zeros((2, 2))
            np.add.at(seen, (tag[:-1].astype(int)[inner[1:]], tag[1:].astype(int)[inner[1:]]), 1)
            step_slope = (seen - pairs) / len(mine) * 1000
            squares += slope**2
            step_squares += step_slope**2
            model.weights += RATE * slope / np.sqrt(squares)
            model.steps += RATE * step_slope / np.sqrt(step_squares)
    chance, _ = model.marginals(words)
    toxic, n_words = (np.bincount(words.text, weights=w, minlength=len(texts)) for w in (chance, np.ones(len(chance))))
    x, y = _sums(toxic, n_words), is_toxic.astype(float)
    for _ in range(30):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
        model.document += np.linalg.solve(curve, x.T @ (weight * (y - p)) - 1e-2 * model.document)
    return model


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches)
        model = fit(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy() == 1, rows.column("weight").to_numpy())
        out = io.BytesIO()
        np.savez_compressed(out, weights=model.weights, steps=model.steps, document=model.document)
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], names=["model"])


def train_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents`` (``doc_id, text``) that have ``labels`` (``doc_id, toxic``), in one task.

    About ``SAMPLE_DOCUMENTS`` of each kind are used, chosen by a hash of their id among documents of every length.  Labels other
    than 0 or 1 are left out; a document labelled both ways is toxic.  With labels of one kind, or none, every document gets the same score.
    """
    prepare(spark)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        odds = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
        return ToxicityModel(np.zeros(WEIGHTS), np.zeros((2, 2)), np.array([odds, 0.0, 0.0]))
    stands_for = {kind: max(1.0, count / SAMPLE_DOCUMENTS) for kind, count in counts.items()}
    random = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = known.withColumn("weight", F.when(F.col("toxic") == 1, stands_for[1]).otherwise(stands_for[0])).where(random(1) * F.col("weight") < 1)
    place = (random(2) * F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))).cast("int") + 1
    # The chosen ids are few however many labels there are, so only chosen texts move.
    sample = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = sample.select("toxic", "weight", F.substr("text", place, F.lit(SAMPLE_CHARACTERS)).alias("text"))
    stored = sample.repartition(1).sortWithinPartitions("text", "toxic").mapInArrow(_fit_rows, "model binary").first()
    if stored is None:
        return ToxicityModel(np.zeros(WEIGHTS), np.zeros((2, 2)), np.zeros(3))
    with np.load(io.BytesIO(stored.model)) as saved:
        return ToxicityModel(**{name: saved[name] for name in ("weights", "steps", "document")})


def _passages(words: Words, chance: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """First and last word of each passage of toxic words, and their mean chance."""
    bad = np.flatnonzero(chance > 0.5)
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(bad) > 1) | words.first[bad[1:]]])[: len(bad)])
    for i, j in zip(begins, np.append(begins[1:], len(bad))[: len(begins)], strict=True):
        yield int(bad[i]), int(bad[j - 1]), float(chance[bad[i:j]].mean())


def score_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, spans`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    ``score`` is the chance of the document to be toxic.  ``spans`` lists its toxic passages as ``start, stop, score``, counted in characters
    from 0, ``stop`` exclusive.  A text that is null or has no letters has no spans, and the score of a text without toxic words.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            n = len(batch)
            toxic, n_words, spans, passed = np.zeros(n), np.zeros(n), [[] for _ in range(n)], [0] * n
            for rows, data, offsets in text_parts(batch.column("text")):
                # Characters before each byte; bytes that continue a character do not count.
                characters, ahead = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)]), []
                for row, size in zip(rows, np.diff(characters[offsets]), strict=True):
                    ahead.append(passed[row])
                    passed[row] += int(size)
                words = find_words(data, offsets)
                if len(words.text):
                    chance, _ = model.marginals(words)
                    np.add.at(toxic, rows[words.text], chance)
                    np.add.at(n_words, rows[words.text], 1)
                    for first, last, mean in _passages(words, chance):
                        text = words.text[first]
                        start, stop = (int(characters[at] - characters[offsets[text]]) + ahead[text] for at in (words.starts[first], words.stops[last]))
                        spans[rows[text]].append({"start": start, "stop": stop, "score": mean})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(toxic, n_words)), pa.array(spans, kind)], names=["doc_id", "score", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, spans {SPANS}")
