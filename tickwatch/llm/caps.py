"""Near-duplicate vectors found by spherical-cap filters.

A filter is a direction, and keeps the vectors that lie within a cap around it.  The
directions form a product code: one of ``k`` codewords for each half of the rotated
space, ``k * k`` in all, so the filters that a vector passes are listed from two short
lists of scores, without trying every direction.  Vectors that are nearly parallel pass
a common filter almost surely, others rarely do.  Vectors are joined on their filters, and
every pair that meets is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.blocks import block_bounds, dealt, whole_blocks
from tickwatch.llm.components import connected_components
from tickwatch.llm.vectors import directions, is_usable, matrix
from tickwatch.llm.workers import prepare
from tickwatch.session import fresh_dir

COSINE = 0.98

# Filters that a vector passes on average, and at least.
FILTERS, LEAST_FILTERS = 24, 12

# Vectors of one bucket compared in one task.
BLOCK = 1024


class CapFilters:
    """``k * k`` filter directions for vectors of ``dim`` components."""

    def __init__(self, dim: int, k: int) -> None:
        random = np.random.default_rng(dim)
        self.rotation = np.linalg.qr(random.standard_normal((dim, dim)))[0]
        self.half, self.k = (dim + 1) // 2, k
        self.codes = [directions(random.standard_normal((k, n))) if n else np.zeros((k, 0)) for n in (self.half, dim - self.half)]
        self.least = NormalDist().inv_cdf(1 - min(0.5, FILTERS / k**2)) / np.sqrt(self.half)

    def listed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The filters that each unit vector passes, in ascending order.

        A vector that few filters keep takes wider caps.
        """
        turned = vectors @ self.rotation
        first, second = turned[:, : self.half] @ self.codes[0].T, turned[:, self.half :] @ self.codes[1].T
        order = np.argsort(-second, axis=1)
        second = np.take_along_axis(second, order, axis=1)
        least, todo = np.full(len(vectors), self.least), np.arange(len(vectors))
        out: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(vectors)
        while len(todo):
            row, code = np.nonzero(first[todo] + second[todo, :1] >= least[todo, None])
            row, found = todo[row], []
            for rank in range(self.k):
                passed = first[row, code] + second[row, rank] >= least[row]
                row, code = row[passed], code[passed]
                if not len(row):
                    break
                found.append(np.stack([row, code * self.k + order[row, rank]]))
            row, filters = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
            by_row = np.lexsort([filters, row])
            ends = np.searchsorted(row[by_row], np.stack([todo, todo + 1]))
            enough = np.diff(ends, axis=0)[0] >= min(LEAST_FILTERS, self.k**2)
            for i, a, b in zip(todo[enough], *ends[:, enough], strict=True):
                out[i] = filters[by_row[a:b]]
            todo = todo[~enough]
            least[todo] -= 0.1 / np.sqrt(self.half)
        return out


def _first_meeting(linked: np.ndarray, filters: list[np.ndarray], current: int) -> np.ndarray:
    """Leave only the links whose two vectors have no common filter before ``current``."""
    earlier = [f[f < current] for f in filters]
    names, which = np.unique(np.concatenate(earlier), return_inverse=True)
    passes = np.zeros((len(filters), len(names)), dtype=np.float32)
    passes[np.repeat(np.arange(len(filters)), [len(f) for f in earlier]), which] = 1
    return linked & (passes @ passes.T == 0)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector with links in a block: how many vectors they add, and the smallest id of its component there."""
    for table in whole_blocks(batches):
        ids, copies, part, met, current = (table.column(c).to_numpy() for c in ("vec_id", "copies", "part", "met", "filter"))
        vectors, filters = table.column("embedding").combine_chunks(), table.column("filters").combine_chunks()
        ends, listed = filters.offsets.to_numpy(), filters.values.to_numpy()
        found = []
        bounds = block_bounds(table)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            unit = directions(matrix(vectors[a:b]))
            linked = unit @ unit.T >= COSINE
            np.fill_diagonal(linked, False)
            if part[a] != met[a]:  # two parts of a bucket meet here, each meets itself elsewhere
                linked &= part[a:b, None] != part[None, a:b]
            rows = np.flatnonzero(linked.any(axis=1))
            if not len(rows):
                continue
            linked, own = linked[np.ix_(rows, rows)], a + rows
            least = ids[own]
            while True:
                lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
                if (lower == least).all():
                    break
                least = lower
            counted = _first_meeting(linked, [listed[ends[i] : ends[i + 1]] for i in own], current[a])
            found.append(np.stack([ids[own], counted @ copies[own], least]))
        if found:
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["vec_id", "n_links", "linked_to"])


def near_vectors(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings``.

    ``embeddings`` has unique ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Vectors are
    linked when their labels and lengths are equal and their cosine is 0.98 or more.  A row with a null id or label, or whose vector
    has no direction, is linked with nothing.  Equal vectors are compared once and counted each.
    """
    prepare(spark)
    out = fresh_dir(spark, "caps")
    usable = embeddings.where(is_usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    n = same.count()
    k = max(8, int(np.sqrt(n)))  # so that unlike vectors seldom meet, however many there are

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, CapFilters] = {}
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = np.diff(vectors.offsets.to_numpy())
            for dim in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == dim)))
                caps = known.setdefault(int(dim), CapFilters(int(dim), k))
                for row in range(0, len(part), 1000):
                    rows = part.slice(row, 1000)
                    lists = caps.listed(directions(matrix(rows.column("embedding"))))
                    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists)))], names=[*rows.schema.names, "filters"])

    kinds = f"vec_id long, label {same.schema['label'].dataType.simpleString()}, embedding array<double>, copies long, filters array<long>"
    same.withColumnRenamed("first_id", "vec_id").select("vec_id", "label", "embedding", "copies").mapInArrow(list_filters, kinds).write.parquet(f"{out}/filters")
    listed = spark.read.parquet(f"{out}/filters")
    keys = ["label", "length", "filter"]
    rows = listed.select("vec_id", "label", F.size("embedding").alias("length"), F.explode("filters").alias("filter"))
    shared = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / BLOCK))
    # A bucket of many blocks is compared block by block, each with each.
    own = F.pmod(F.xxhash64("vec_id"), "parts")
    met = rows.join(shared, keys).withColumn("part", own).withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = F.xxhash64(*keys, F.least("part", "met"), F.greatest("part", "met"))
    met = met.select("vec_id", "filter", "part", "met", place.alias("place")).join(listed.select("vec_id", "embedding", "copies", "filters"), "vec_id")
    dealt(met).mapInArrow(_verified, "vec_id long, n_links long, linked_to long").write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")

    members = usable.join(same, ["label", "embedding"]).select("vec_id", "first_id", "copies")
    members.write.parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    edges = links.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")).unionByName(members.select(F.col("vec_id").alias("a"), F.col("first_id").alias("b")))
    components = connected_components(spark, edges, f"{out}/components").withColumnRenamed("id", "vec_id")
    sums = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("near"))
    counts = members.join(sums, "first_id", "left").select("vec_id", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (
        embeddings.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
