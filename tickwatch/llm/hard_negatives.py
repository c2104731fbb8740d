"""Hard negatives for contrastive training, by the threshold algorithm on integer vectors.

Every block of vectors is kept as one list per dimension, sorted by that component.  An anchor reads all lists at once from the end that
its component's sign favours, and scores each vector when it first turns up.  The last components read bound the score of all
vectors not met yet, so reading stops once that bound falls strictly below what is still wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.blocks import block_bounds, dealt, whole_blocks
from tickwatch.llm.workers import prepare

POSITIVES, NEGATIVES = 5, 5

# Components are counted in steps of 1/256.
STEPS = 256

# A negative's score lies between this share of the positive's, in percent, and all of it.
LEAST_PERCENT = 80

# Vectors and anchors compared in one task.
VECTORS, ANCHORS = 8192, 2048

# Entries that are read of each list at first; then twice as many every time.
FIRST_ENTRIES = 16


def integer_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = column.combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(len(column), len(values) // max(1, len(column)))


class SortedLists:
    """Vectors with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Sums of products are exact in double precision below 2**53, and much faster.
        largest = float(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(np.float64) if largest**2 * vectors.shape[1] < 2**53 else vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.take_along_axis(vectors, self.order.T, axis=0).T

    def search(self, anchor: np.ndarray, wants_below: Callable[[np.ndarray, np.ndarray], int | None]) -> None:
        """Hand vectors and their scores to ``wants_below``, until no vector left can matter.

        It takes places and scores, and returns the score that a vector must reach to matter still; None while any may.
        """
        used = np.flatnonzero(anchor)
        n, sign = len(self.vectors), anchor[used] > 0
        seen, read, step = np.zeros(n, dtype=bool), 0, FIRST_ENTRIES
        if not len(used):
            wants_below(np.arange(n), np.zeros(n, dtype=np.int64))
            return
        while read < n:
            upto = min(n, read + step)
            depth = np.arange(read, upto)
            entries = self.order[used[:, None], np.where(sign[:, None], n - 1 - depth, depth)]
            fresh = np.zeros(n, dtype=bool)
            fresh[entries.ravel()] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            needed = wants_below(fresh, (self.vectors[fresh] @ anchor.astype(self.vectors.dtype)).astype(np.int64))
            last = self.values[used, np.where(sign, n - upto, upto - 1)]
            if seen.all() or (needed is not None and int(last @ anchor[used]) < needed):
                return
            read, step = upto, step * 2


class Best:
    """The ``k`` vectors of largest score, and among equals of smallest id, with scores from ``low`` to ``high``."""

    def __init__(self, k: int, low: int | None = None, high: int | None = None) -> None:
        self.k, self.low, self.high = k, low, high
        self.ids = self.scores = np.zeros(0, dtype=np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.high is not None:
            inside = (scores >= self.low) & (scores <= self.high)
            ids, scores = ids[inside], scores[inside]
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            first = np.lexsort([ids, -scores])[: self.k]
            self.ids, self.scores = ids[first], scores[first]

    def needed(self) -> int | None:
        """What a vector must score to change this; equal scores may, by a smaller id."""
        if len(self.ids) == self.k:
            return int(self.scores[-1])
        return self.low


def _unlike(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block, one row for each id."""
    ids, labels, vectors = table.column("vec_id").to_numpy(), table.column("label").to_numpy(), integer_vectors(table.column("embedding"))
    order = np.argsort(ids, kind="stable")
    if (ids[order[1:]] == ids[order[:-1]]).any():
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], vectors[i].tolist())))
    order = order[np.concatenate([[True], ids[order[1:]] != ids[order[:-1]]])]
    return ids[order], labels[order], vectors[order]


def _positives(block: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
    ids, labels, vectors = _unlike(block)
    asked = integer_vectors(anchors.column("embedding"))
    own, anchor_ids = anchors.column("label").to_numpy(), anchors.column("vec_id").to_numpy()
    for label in np.intersect1d(own, labels):
        alike = np.flatnonzero(labels == label)
        lists = SortedLists(vectors[alike])
        for i in np.flatnonzero(own == label):
            best = Best(POSITIVES)

            def wants_below(places: np.ndarray, scores: np.ndarray) -> int | None:
                found = ids[alike[places]]
                other = found != anchor_ids[i]
                best.add(found[other], scores[other])
                return best.needed()

            lists.search(asked[i], wants_below)
            yield from ((int(anchor_ids[i]), None, None, int(v), int(s)) for v, s in zip(best.ids, best.scores, strict=True))


def _negatives(block: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
    ids, labels, vectors = _unlike(block)
    lists, asked = SortedLists(vectors), integer_vectors(anchors.column("embedding"))
    own, anchor_ids, positives = anchors.column("label").to_numpy(), anchors.column("vec_id").to_numpy(), anchors.column("positives").to_pylist()
    for i, mine in enumerate(positives):
        # Positives of equal score have the same negatives.
        windows = {p["score"]: Best(NEGATIVES, -(-LEAST_PERCENT * p["score"] // 100), p["score"]) for p in mine if p["score"] >= 0}
        if not windows:
            continue

        def wants_below(places: np.ndarray, scores: np.ndarray) -> int:
            unlike = labels[places] != own[i]
            for best in windows.values():
                best.add(ids[places[unlike]], scores[unlike])
            return min(best.needed() for best in windows.values())

        lists.search(asked[i], wants_below)
        for p in mine:
            if p["score"] in windows:
                best = windows[p["score"]]
                yield from ((int(anchor_ids[i]), p["id"], p["score"], int(v), int(s)) for v, s in zip(best.ids, best.scores, strict=True))


FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def _in_blocks(find: Callable[[pa.Table, pa.Table], Iterator[tuple]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            bounds = block_bounds(table)
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                block = table.slice(start, stop - start)
                asks = block.column("asks").to_numpy()
                if asks.any() and not asks.all():
                    rows = list(find(block.take(np.flatnonzero(~asks)), block.take(np.flatnonzero(asks))))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=FOUND)

    return run


def _search(vectors: DataFrame, anchors: DataFrame, blocks: tuple[int, int], find: Callable) -> DataFrame:
    """What ``find`` finds when each block of anchors meets each block of vectors."""
    of_vectors, of_anchors = blocks
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    positives = anchors.schema["positives"].dataType
    dealt_vectors = vectors.select("vec_id", "label", "embedding", F.lit(None).cast(positives).alias("positives"), F.lit(False).alias("asks"), one(of_vectors).alias("v"), every(of_anchors).alias("a"))
    dealt_anchors = anchors.select("vec_id", "label", "embedding", "positives", F.lit(True).alias("asks"), one(of_anchors).alias("a"), every(of_vectors).alias("v"))
    # Only vectors of one length meet.
    place = (F.size("embedding") * of_vectors + F.col("v")) * of_anchors + F.col("a")
    met = dealt_vectors.unionByName(dealt_anchors).withColumn("place", place).drop("v", "a")
    return dealt(met).mapInArrow(_in_blocks(find), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of what all blocks found, with their ``rank``."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k)


def hard_negatives(spark: SparkSession, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each row that ``is_anchor`` marks.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Components are rounded down to whole steps,
    and a score is the inner product of two vectors in steps.  An anchor's positives are the five other vectors of its label that score
    highest; a positive's negatives are the five highest of other labels that score 80 to 100 percent of it.  Ties go
    to the smaller id.  A negative score has no such range, so such a positive has no negatives.

    Rows with a null id or label, or with a vector that is null or has a null or non-finite component, take no part.  Of rows with the same id one counts.
    Only vectors of an anchor's length are compared with it, and scores must fit in 64 bits.
    """
    prepare(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor"))
    n, asked = usable.agg(F.count("*"), F.count(F.when(F.col("is_anchor"), 1))).first()
    blocks = max(1, -(-n // VECTORS)), max(1, -(-asked // ANCHORS))
    anchors = usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    unasked = anchors.withColumn("positives", F.lit(None).cast("array<struct<id: bigint, score: bigint>>"))
    alike = _first(_search(usable, unasked, blocks, _positives), ["anchor_id"], POSITIVES)
    alike = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    unlike = _first(_search(usable, anchors.join(alike, "vec_id"), blocks, _negatives), ["anchor_id", "positive_id"], NEGATIVES)
    return unlike.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
