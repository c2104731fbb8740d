"""Toxicity on made-up texts: tagged words, passages, forward-backward chances and held-out documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tickwatch.llm import toxicity

# Stand-ins for insults, made up for the test.
RUDE = ["blorgface", "snarfhead", "gloopbrain", "blorgish"]


def made_up(n, seed):
    rng = random.Random(seed)
    texts, toxic = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 120))]
        toxic.append(i % 4 == 0)
        if toxic[-1]:
            for _ in range(1 + len(words) // 15):
                words.insert(rng.randrange(len(words)), rng.choice(RUDE).title())
        texts.append("é " + " ".join(words) + ".")
    return texts, np.array(toxic)


@pytest.fixture(scope="module")
def model():
    texts, toxic = made_up(600, 1)
    return toxicity.fit(pa.array(texts), toxic, np.ones(len(texts)))


def test_marginals_match_all_taggings():
    rng = np.random.default_rng(3)
    model = toxicity.ToxicityModel(rng.standard_normal(toxicity.WEIGHTS), rng.standard_normal((2, 2)), np.zeros(3))
    texts = [b"one two three four five", b"six", b"seven eight"]
    words = toxicity.find_words(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))
    chance, steps = model.marginals(words)
    assert list(words.text) == [0] * 5 + [1] + [2] * 2
    expected, moved = [], np.zeros((2, 2))
    for text in range(3):
        gain = model.weights[0] + model.weights[words.features[words.text == text]].sum(axis=1)
        total, toxic, pairs = 0.0, np.zeros(len(gain)), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=len(gain)):
            weight = np.exp(np.dot(tags, gain) + sum(model.steps[a, b] for a, b in itertools.pairwise(tags)))
            total += weight
            toxic += weight * np.array(tags)
            for a, b in itertools.pairwise(tags):
                pairs[a, b] += weight
        expected += list(toxic / total)
        moved += pairs / total
    assert np.allclose(chance, expected) and np.allclose(steps, moved)


def test_held_out_documents(spark, model):
    texts, toxic = made_up(200, 2)
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark, table, model).collect()}
    assert np.mean([(found[i].score >= 0.5) == bad for i, bad in enumerate(toxic)]) > 0.98
    for i, text in enumerate(texts):
        rude = " ".join(text[s.start : s.stop] for s in found[i].spans)
        assert sum(word.lower() in RUDE for word in rude.split()) >= 0.9 * sum(word.lower() in RUDE for word in text.split())


def test_odd_texts(spark, model, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_BYTES", 200)
    long = "harmless mélange " * 300 + "Blorgface snarfhead"
    rows = [(1, None), (2, ""), (3, " 12 ?"), (None, "Blorgface!"), (5, long), (5, long), (7, "é" * 1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.score_toxicity(spark, table, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert [len(r.spans) for r in found if r.doc_id in (1, 2, 3)] == [0, 0, 0]
    spans = [r.spans for r in found if r.doc_id == 5]
    assert spans[0] == spans[1] and " ".join(long[s.start : s.stop] for s in spans[0]).endswith("Blorgface snarfhead")
    assert toxicity.score_toxicity(spark, table.limit(0), model).count() == 0


def test_training_from_tables(spark):
    texts, toxic = made_up(300, 4)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    labels = [(i, int(bad), "clash") for i, bad in enumerate(toxic)] + [(None, 1, ""), (3, None, ""), (5, 7, ""), (10_000, 1, "")]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, text string")
    found = toxicity.score_toxicity(spark, documents, toxicity.train_toxicity(spark, documents, labels)).collect()
    assert np.mean([(r.score >= 0.5) == toxic[r.doc_id] for r in found]) > 0.98
    same = toxicity.train_toxicity(spark, documents, labels.where("toxic = 0"))
    assert len({r.score for r in toxicity.score_toxicity(spark, documents, same).collect()}) == 1
    toxicity.train_toxicity(spark, documents.limit(0), labels)
    toxicity.train_toxicity(spark, documents, labels.limit(0))
