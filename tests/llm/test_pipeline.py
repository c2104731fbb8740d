"""The stages of the corpus pipeline, also on documents without an id or with one that others have.

All texts here are made up for the tests.
"""

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string"


def sentence(seed, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqr") + rng.choice("stuvwxyz") for _ in range(n))


def test_documents_without_an_id_are_judged_one_by_one(spark):
    rows = [(1, sentence(1), "xa", "s"), (None, sentence(2), "xa", "s"), (None, "123 456", None, "s"), (2, sentence(3), "xa", "s"), (2, "...", None, "s")]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted([(1, rows[0][1]), (0, rows[1][1]), (2, rows[3][1])])


def test_one_row_stays_of_repeated_documents(spark):
    texts = [sentence(i) for i in range(5)]
    rows = [(1, texts[1]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (None, texts[1])]
    docs = spark.createDataFrame([(*r, "xa", "s") for r in rows], DOCUMENT)
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == sorted([(1, texts[1]), (2, texts[2]), (0, texts[3]), (0, texts[4])])


def test_documents_without_an_id_are_taken_at_most_twice(spark):
    docs = spark.createDataFrame([(None, sentence(i, 5 + i % 30), "xa", "ab"[i % 4 == 0]) for i in range(200)], DOCUMENT)
    taken = corpus_pipeline.weighted_sources(spark, docs, "").groupBy("doc_id", "text").count().collect()
    assert taken and all(r.doc_id is None and r["count"] <= 2 for r in taken)


def test_the_mixture_comes_with_its_token_ids(spark, vocabularies):
    library = Tokenizer.from_file(os.path.join(vocabularies, "byte_bpe_50k.json"))
    texts = {1: sentence(1), 2: "é 日本 😀\n", 3: None}
    docs = spark.createDataFrame([(i, t, "xa", "s") for i, t in [*texts.items(), (1, texts[1])]], DOCUMENT)
    found = corpus_pipeline.tokens(spark, docs, "").collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3] and all(r.same_text for r in found)
    for row in found:
        assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids


def test_tokens_are_encoded_and_decoded_by_one_worker_at_a_time(spark, vocabularies):
    docs = spark.createDataFrame([(1, sentence(1), "xa", "s")], DOCUMENT)
    plan = corpus_pipeline.tokens(spark, docs, "")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("MapInArrow") == 1
