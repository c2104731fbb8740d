"""Nearest vectors by randomly rotated one-bit codes.

Every vector is padded, rotated at random and kept as the signs of its components, with one number that corrects
for what the signs lose.  A query's components are kept in four bits, so inner products are
estimated by counting common bits.  The error of an estimate has a known bound: only vectors
that may be among the nearest within it are ranked again by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.vectors import directions, is_usable
from tickwatch.llm.workers import prepare

NEAREST = 5
BITS = 256  # at least; a longer vector gets as many bits as components
QUERY_BITS = 4

# Half-width of an estimate's bound, in standard deviations of its error.
WIDTH = 3.0

# Vectors and queries compared in one task.
VECTORS, QUERIES = 8192, 2048


class RotatedCodes:
    """One-bit codes of unit vectors of ``dim`` components."""

    def __init__(self, dim: int) -> None:
        self.bits = -(-max(dim, BITS) // 64) * 64
        random = np.random.default_rng(dim)
        self.rotation = np.linalg.qr(random.standard_normal((self.bits, dim)))[0].T

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed signs, and each vector's inner product with the unit vector its signs stand for."""
        turned = unit @ self.rotation
        return np.packbits(turned > 0, axis=1).view(np.uint64), np.abs(turned).sum(axis=1) / np.sqrt(self.bits)

    def estimate(self, codes: np.ndarray, kept: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each query with each coded vector, and the bound of their errors."""
        turned = unit @ self.rotation
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-12)
        levels = np.rint((turned - low) / step).astype(np.uint8)
        common = np.zeros((len(unit), len(codes)), dtype=np.float32)
        for plane in range(QUERY_BITS):
            packed = np.packbits(levels >> plane & 1, axis=1).view(np.uint64)
            for word in range(codes.shape[1]):
                common += np.bitwise_count(packed[:, word, None] & codes[None, :, word]) * np.float32(2**plane)
        ones = np.bitwise_count(codes).sum(axis=1)
        # Signs are -1 and 1: twice the sum over set bits, less the sum over all.
        total = levels.sum(axis=1, keepdims=True) * step + low * self.bits
        product = (2 * (common * step + low * ones) - total) / np.sqrt(self.bits)
        error = np.sqrt((1 - kept**2).clip(0) / (self.bits - 1))[None, :] + step / np.sqrt(12)
        return product / kept, WIDTH * error / kept


def _nearest_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The nearest of a block's vectors for each of its queries."""
    asked, ids = rows["asks"].to_numpy(), rows["vec_id"].to_numpy()
    empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
    if asked.all() or not asked.any():
        return empty
    unit = directions(np.stack(rows["embedding"].to_numpy()).astype(np.float64))
    codes = RotatedCodes(unit.shape[1])
    vectors, vector_ids = unit[~asked], ids[~asked]
    code, kept = codes.encode(vectors)
    found = []
    for start in range(0, int(asked.sum()), 64):
        queries, query_ids = unit[asked][start : start + 64], ids[asked][start : start + 64]
        near, error = codes.estimate(code, kept, queries)
        itself = query_ids[:, None] == vector_ids[None, :]
        near[itself] = -np.inf
        k = min(NEAREST, len(vectors))
        sure = np.partition(near - error, len(vectors) - k, axis=1)[:, len(vectors) - k]
        query, vector = np.nonzero((near + error >= sure[:, None]) & ~itself)
        score = np.einsum("ij,ij->i", queries[query], vectors[vector])
        order = np.lexsort([vector_ids[vector], -score, query])
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < NEAREST
        found.append(pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": vector_ids[vector[best]], "score": score[best]}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(spark: SparkSession, embeddings: DataFrame, is_query: Column) -> DataFrame:
    """``query_id, rank, vec_id, score``: the five vectors of largest cosine for each row that ``is_query`` marks.

    ``embeddings`` has unique ``vec_id`` and ``embedding``; other columns are ignored.  Ties go to the smaller id.  Only vectors of a query's
    length are compared with it.  Rows with a null id, or whose vector has no direction, take no part.

    Queries and vectors meet block by block: each block of vectors is sent to each block of queries.
    """
    prepare(spark)
    usable = embeddings.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("length"), is_query.alias("is_query"))
    n, asked = usable.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    vector_blocks, query_blocks = max(1, -(-n // VECTORS)), max(1, -(-asked // QUERIES))
    one = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    vectors = usable.select("vec_id", "embedding", "length", F.lit(False).alias("asks"), one(vector_blocks).alias("vectors")).withColumn("queries", every(query_blocks))
    queries = usable.where("is_query").select("vec_id", "embedding", "length", F.lit(True).alias("asks"), one(query_blocks).alias("queries")).withColumn("vectors", every(vector_blocks))
    met = vectors.unionByName(queries.select(vectors.columns)).groupBy("length", "vectors", "queries")
    found = met.applyInPandas(_nearest_in_block, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")
