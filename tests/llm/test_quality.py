"""Statistics and rules of document quality, worked out again in plain Python.  The texts are made up for the test."""

import re

import numpy as np
import pytest

from tickwatch.llm import quality

TEXTS = ["The cat sat on the mat.\nIt sat.", "BUY NOW!!! $$$ 100% free", "a a a b", "", None, "é ß 日本\n\n12,5", "word " * 50]


def plain_statistics(text):
    data, words = (text or "").encode(), re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    share = lambda x, of: x / of if of else 0
    count = lambda characters: sum(byte in characters.encode() for byte in data)
    return [
        len(words), share(len(data), len(words)), share(sum(65 <= byte <= 90 for byte in data), len(data)), share(count("0123456789"), len(data)),
        share(count(".,;:!?'\"()-"), len(data)), share(count("#$%&*+/<=>@[\\]^_`{|}~"), len(data)),
        share(sum(a == b for a, b in zip(words, words[1:])), len(words)), share(len(set(words)), len(words) ** 0.5), len(words) / (data.count(b"\n") + 1),
    ]


def test_statistics_match_plain_counts(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: [r[name] for name in quality.STATISTICS] for r in quality.text_statistics(spark, table).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i] == pytest.approx(plain_statistics(text)), text


def test_rules_score_alike_in_spark_and_numpy(spark):
    rng = np.random.default_rng(1)
    values = rng.random((800, len(quality.STATISTICS)))
    good = (values[:, 0] > 0.3) & ((values[:, 3] < 0.6) | (values[:, 5] > 0.5))
    rules = quality.fit_rules(values, good.astype(float))
    odds = rules.base + sum(weight * quality._fits(values, path) for path, weight in rules.rules)
    table = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(values)], "doc_id long, " + ", ".join(f"{s} double" for s in quality.STATISTICS))
    found = np.array([r[0] for r in table.orderBy("doc_id").select(rules.score()).collect()])
    assert np.allclose(found, 1 / (1 + np.exp(-odds)))
    assert ((found > 0.5) == good).mean() > 0.95
    # The penalty leaves most rules out, and the slope of those that stay is held by it.
    paths = [path for path, _ in rules.rules]
    slopes = [abs(((found - good) * quality._fits(values, path)).mean()) for path in paths]
    assert len(paths) < 100 and np.allclose(slopes, quality.PENALTY, atol=3e-4)
