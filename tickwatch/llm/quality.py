"""Document quality by a sparse ensemble of rules.

Trees are grown on statistics of labelled texts.  Every path from a root is a rule: a few
conditions that hold together.  A logistic regression with an L1 penalty weighs the rules and leaves most of them out, and
what remains is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shingles import text_slices, word_hashes
from tickwatch.llm.workers import prepare

# Labelled documents used for training, about.
SAMPLE_ROWS = 10_000

TREES, DEPTH, BINS = 20, 3, 32
PENALTY, STEPS = 0.002, 400

STATISTICS = ("n_words", "word_length", "upper", "digits", "marks", "symbols", "repeated", "distinct", "line_words")

_KINDS = {
    "upper": np.arange(65, 91),
    "digits": np.arange(48, 58),
    "marks": np.frombuffer(b".,;:!?'\"()-", dtype=np.uint8),
    "symbols": np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", dtype=np.uint8),
    "lines": np.array([10]),
}


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            size = np.diff(offsets)
            words, before = word_hashes(data, offsets)
            n_words = np.diff(before)
            share = lambda x, of: np.divide(x, of, out=np.zeros(len(size)), where=of > 0)
            sums = lambda flags, bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
            count = {k: sums(np.isin(np.arange(256), v)[data], offsets) for k, v in _KINDS.items()}
            again = np.zeros(len(words), dtype=bool)
            again[1:] = words[1:] == words[:-1]
            first = before[:-1][n_words > 0]
            again[first] = False
            distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(before[:-1], before[1:], strict=True)])
            values = {
                "n_words": n_words.astype(float), "word_length": share(size, n_words), **{k: share(count[k], size) for k in ("upper", "digits", "marks", "symbols")},
                # Long texts repeat more words, so what is expected grows with the root of the length.
                "repeated": share(sums(again, before), n_words), "distinct": share(distinct, np.sqrt(n_words)), "line_words": share(n_words, count["lines"] + 1),
            }
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(size)), *(pa.array(values[s]) for s in STATISTICS)], names=["doc_id", *STATISTICS])


def text_statistics(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` of each text of ``documents``; a null text counts as empty and has zeros."""
    prepare(spark)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_statistics, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


Condition = tuple[str, str, float]  # a statistic, "<=" or ">", and a threshold


@dataclass
class RuleEnsemble:
    """Weighted rules, and the log-odds of a document that none of them fits."""

    base: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """Probability of good quality as an expression over the statistics."""
        odds = F.lit(self.base)
        for conditions, weight in self.rules:
            odds = odds + F.when(holds(conditions), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def holds(conditions: tuple[Condition, ...]) -> Column:
    """True where all conditions of a rule do."""
    out = F.lit(True)
    for name, sign, threshold in conditions:
        out = out & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return out


def _fits(values: np.ndarray, path: tuple[Condition, ...]) -> np.ndarray:
    """``holds`` for rows of statistics."""
    out = np.ones(len(values), dtype=bool)
    for name, sign, threshold in path:
        column = values[:, STATISTICS.index(name)]
        out &= column <= threshold if sign == "<=" else column > threshold
    return out


def grow_paths(values: np.ndarray, good: np.ndarray, random: np.random.Generator) -> set[tuple[Condition, ...]]:
    """The paths from the root to every inner node and leaf of one tree, grown on half of the rows."""
    half = random.random(len(good)) < 0.5
    values, good = values[half], good[half]
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in values.T] if len(values) else []
    level, paths = [(np.arange(len(good)), ())], set()
    for _ in range(DEPTH if cuts else 0):
        split = []
        for rows, path in level:
            best = (1e-9, None)
            n, n_good = len(rows), good[rows].sum()
            for feature, cut in enumerate(cuts):
                # Rows at or below each cut, and the good ones among them.
                place = np.searchsorted(cut, values[rows, feature])
                below = np.cumsum(np.bincount(place, minlength=len(cut) + 1))[:-1]
                below_good = np.cumsum(np.bincount(place, weights=good[rows], minlength=len(cut) + 1))[:-1]
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = below_good**2 / below + (n_good - below_good) ** 2 / (n - below) - n_good**2 / n
                gain = np.where((below > 0) & (below < n), gain, 0)
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (feature, float(cut[gain.argmax()])))
            if best[1]:
                feature, threshold = best[1]
                low = values[rows, feature] <= threshold
                for side, sign in ((rows[low], "<="), (rows[~low], ">")):
                    split.append((side, (*path, (STATISTICS[feature], sign, threshold))))
        paths |= {tuple(sorted(path)) for _, path in split}
        level = split
    return paths


def weigh_rules(fits: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with an L1 penalty, the intercept first, by accelerated proximal steps."""
    x = np.concatenate([np.ones((len(good), 1)), fits], axis=1)
    step = 4 * len(good) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    weights[0] = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    pace = 1.0
    for _ in range(STEPS):
        moved = ahead - step * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - good)) / len(good)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * PENALTY, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, weights, pace = moved + (pace - 1) / next_pace * (moved - weights), moved, next_pace
    return weights


def fit_rules(values: np.ndarray, good: np.ndarray) -> RuleEnsemble:
    """Learn from rows of ``STATISTICS`` and whether each is good."""
    random = np.random.default_rng(3)
    paths = sorted(set().union(*(grow_paths(values, good, random) for _ in range(TREES))))
    weights = weigh_rules(np.stack([_fits(values, path) for path in paths], axis=1).astype(float) if paths else np.zeros((len(good), 0)), good)
    return RuleEnsemble(float(weights[0]), [(path, float(weight)) for path, weight in zip(paths, weights[1:], strict=True) if weight])


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches)
        rules = fit_rules(np.stack([rows.column(name).to_numpy() for name in STATISTICS], axis=1), rows.column("quality").to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array([json.dumps([rules.base, rules.rules])])], names=["rules"])


def train_quality(spark: SparkSession, labelled: DataFrame) -> RuleEnsemble:
    """Learn from ``labelled`` (``doc_id, quality`` and ``STATISTICS``), of which about ``SAMPLE_ROWS`` rows are used, in one task.

    With labels of one kind, or none, every document gets the same score.
    """
    usable = labelled.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"), *STATISTICS)
    good, n = usable.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count("*")).first()
    base = float(np.log((good + 1) / (n - good + 1)))
    if good in (0, n):
        return RuleEnsemble(base, [])
    chance = F.pmod(F.xxhash64("doc_id", *STATISTICS), F.lit(1_000_003)) / 1_000_003
    sample = usable.where(chance * n < SAMPLE_ROWS).select("quality", *STATISTICS)
    fitted = sample.repartition(1).sortWithinPartitions("quality", *STATISTICS).mapInArrow(_fit_rows, "rules string").first()
    if fitted is None:
        return RuleEnsemble(base, [])
    base, rules = json.loads(fitted.rules)
    return RuleEnsemble(base, [(tuple(tuple(condition) for condition in path), weight) for path, weight in rules])
