"""Hard negatives against brute force over all pairs.  The vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwatch.llm import hard_negatives


def expected(ids, labels, vectors, is_anchor):
    out = set()
    for i in np.flatnonzero(is_anchor):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort([ids, -score]) if ids[j] != ids[i]]
        for positive in [j for j in order if labels[j] == labels[i]][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 80 * score[positive] <= 100 * score[j] <= 100 * score[positive]]
            out |= {(ids[i], ids[positive], rank, ids[j], score[positive], score[j]) for rank, j in enumerate(fit[:5], 1)}
    return {tuple(map(int, row)) for row in out}


@pytest.mark.parametrize(("vectors_in_block", "anchors_in_block"), [(8192, 2048), (70, 9)])
def test_negatives_match_brute_force(spark, monkeypatch, vectors_in_block, anchors_in_block):
    monkeypatch.setattr(hard_negatives, "VECTORS", vectors_in_block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_in_block)
    monkeypatch.setattr(hard_negatives, "FIRST_ENTRIES", 2)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((12, 16)) * 0.3
    vectors = (base[rng.integers(0, 12, 500)] + rng.standard_normal((500, 16)) * 0.1).astype(np.float32)
    vectors[300:360], vectors[400], vectors[:3] = vectors[300], 0, -vectors[3]  # copies, a zero vector, opposite ones
    labels = rng.integers(0, 4, 500)
    rows = [(i, v.tolist(), int(label), "clash") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(500, None, 1, ""), (510, [1.0, None] * 8, 1, ""), (520, [float("nan")] * 16, 1, ""), (530, [float("inf")] * 16, 2, ""), (540, [9.0] * 16, None, ""), (None, [9.0] * 16, 1, ""), (550, [], 1, "")]
    table = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, embedding array<float>, label int, score string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(spark, table, F.col("vec_id") % 10 == 0).collect()]
    right = expected(np.arange(500), labels, np.floor(256 * vectors.astype(float)).astype(np.int64), np.arange(500) % 10 == 0)
    assert len(found) == len(set(found)) and set(found) == right
    assert hard_negatives.hard_negatives(spark, table.limit(0), F.lit(True)).count() == 0


def test_reading_stops_early():
    vectors = np.random.default_rng(1).integers(-9, 9, (5000, 3))
    vectors[:40] *= 50
    lists, scored = hard_negatives.SortedLists(vectors), []
    best = hard_negatives.Best(5)

    def wants_below(places, scores):
        scored.extend(places)
        best.add(places, scores)
        return best.needed()

    anchor = np.array([3, -2, 1])
    lists.search(anchor, wants_below)
    order = np.lexsort([np.arange(5000), -(vectors @ anchor)])[:5]
    assert list(best.ids) == list(order) and len(scored) == len(set(scored)) < 500
