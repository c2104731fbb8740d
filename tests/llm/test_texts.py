"""Operators on documents, against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwatch.llm import bpe, languages, minhash, mixing, quality, token_files

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size int, component_id string"
ODD_TEXTS = [None, "", " \n\t", "one", "one two three", "ONE two three", "a b c d e", "é ß 日本 😀", "x " * 20_000, "<|endoftext|> it's <|ENDOFTEXT|>"]


def documents(spark, texts):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", 0, 7, "clash") for i, t in enumerate(texts)], DOCUMENT)


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqr") + str(rng.randint(0, 20)) for _ in range(n)]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD_TEXTS) + ["one", "One  two\nthree"]
    for size in (6, 40, 200):
        for _ in range(6):
            base = words(rng, size)
            texts.append(" ".join(base))
            for changes in (0, 1, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = "changed"
                texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    found = minhash.near_duplicates(spark, documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}


def test_a_bucket_of_many_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rng = random.Random(5)
    base = words(rng, 120)
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(5, 105)]
    found = minhash.near_duplicates(spark, documents(spark, texts)).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("operator", ["near", "mixed", "languages", "statistics", "encoded"])
def test_empty_tables_give_empty_results(spark, vocabularies, operator):
    empty = documents(spark, []).limit(0)
    run = {
        "near": lambda: minhash.near_duplicates(spark, empty),
        "mixed": lambda: mixing.mix_documents(spark, empty),
        "languages": lambda: languages.identify_languages(spark, empty, languages.train_languages(spark, empty)),
        "statistics": lambda: quality.text_statistics(spark, empty),
        "encoded": lambda: bpe.encode_texts(spark, empty, os.path.join(vocabularies, "byte_bpe_50k.json")),
    }
    assert run[operator]().count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "c", None]), rng.randint(0, 60)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "key long, source string, size long")
    found = mixing.mix_sources(spark, sizes).collect()
    assert sorted(r.key for r in found) == list(range(3000))
    assert found == mixing.mix_sources(spark, sizes).collect() or sorted(found) == sorted(mixing.mix_sources(spark, sizes).collect())
    total, targets = sum(r[2] for r in rows), {r.source: r.target for r in found}
    own = {s: sum(r[2] for r in rows if r[1] == s) for s in targets}
    # Shares of 5, 2, 1 and 5 for a, b, c and null, with what a full source cannot give dealt again.
    expected, weights, full = {}, {"a": 5, "b": 2, "c": 1, None: 5}, set()
    while True:
        left = 1.5 * total - sum(2 * own[s] for s in full)
        open_ = [s for s in weights if s not in full]
        expected = {s: 2 * own[s] if s in full else left * weights[s] / sum(weights[x] for x in open_) for s in weights}
        if not (over := {s for s in open_ if expected[s] > 2 * own[s]}):
            break
        full |= over
    assert targets == pytest.approx(expected)
    for source, target in targets.items():
        assert abs(sum(r.copies * r.size for r in found if r.source == source) - target) <= 60
    assert {r.copies for r in found} <= {0, 1, 2}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(7)
    parts = {"xa": ["the", "ing", "er", "on"], "xb": ["eau", "que", "le", "ion"], "xc": ["sch", "ung", "ei", "der"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 40)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(rng.choices(list(parts), k=600))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_languages(spark, table.where("doc_id < 300"))
    found = {r.doc_id: r for r in languages.identify_languages(spark, table.where("doc_id >= 300"), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[300:]]) > 0.97
    odd = {r.doc_id: r for r in languages.identify_languages(spark, documents(spark, ODD_TEXTS), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[3].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_languages_are_learned_from_long_texts(spark):
    rng = random.Random(11)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=2)) for _ in range(n))
    parts = {"xa": ["the", "ing", "er", "on"], "xb": ["eau", "que", "le", "ion"]}
    rows = [(i, make(parts[lang], 12_000), lang) for i, lang in enumerate(["xa", "xb"] * 3)]
    assert min(len(text) for _, text, _ in rows) > 50_000
    model = languages.train_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    short = [make(parts[lang], 20) for lang in parts]
    assert [r.lang_pred for r in languages.identify_languages(spark, documents(spark, short), model).orderBy("doc_id").collect()] == list(parts)


def test_a_long_text_has_the_same_contexts_in_slices():
    data = np.frombuffer(random.Random(12).randbytes(1000), dtype=np.uint8)
    offsets = np.array([0, len(data)])
    for most in (1, 2, 7, 999, 1000):
        slices = list(languages._context_slices(data, offsets, most))
        assert len(slices) == -(-1000 // most) and np.concatenate(slices).tolist() == languages._contexts(data, offsets).tolist()


def test_quality_rules_separate_held_out_texts(spark):
    rng = random.Random(8)
    good = lambda: " ".join(words(rng, 60)) + "."
    bad = lambda: " ".join(w + "###" for w in words(rng, 60))
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    statistics = quality.text_statistics(spark, table).join(table.select("doc_id", "quality"), "doc_id")
    rules = quality.train_quality(spark, statistics.where("doc_id < 300"))
    found = statistics.where("doc_id >= 300").select("quality", rules.score().alias("score")).collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in found)
    scores = quality.text_statistics(spark, documents(spark, ODD_TEXTS)).select(rules.score().alias("score")).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)
    assert quality.train_quality(spark, statistics.limit(0)).rules == []


def test_encoding_and_decoding_match_the_library(spark, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(9)
    pieces = ["a", "e", "th", "  ", " ", "\n", "\t", "'s", "'", "ing", "é", "日本", "😀", "<|endoftext|>", "1", "²", "aaaaaa", "\x1c", "\x85", "́", "--", "\x00"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(2000)]
    found = bpe.decode_ids(spark, bpe.encode_texts(spark, documents(spark, texts), path), path).collect()
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert {r.doc_id: np.frombuffer(r.token_ids, dtype="<u4").tolist() for r in found} == dict(enumerate(expected))
    assert {r.doc_id: r.text for r in found} == {i: library.decode(e, skip_special_tokens=False) for i, e in enumerate(expected)}


def test_token_files_hold_the_library_ids_in_order(spark, vocabularies, tmp_path):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(10)
    pieces = ["A", "e", "th", "  ", " ", "\n", "'S", "ing", "É", "ß", "日本", "<|endoftext|>", "<|ENDOFTEXT|>", "1", "²", "\x1c", "́", "Σ", "İ", "--"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(2000)]
    token_files.write_token_files(spark, documents(spark, texts).orderBy(F.rand(1)), path, str(tmp_path / "ids"))
    stored = token_files.map_documents(spark, str(tmp_path / "ids"), "sum", "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    found = sorted(token_files.document_starts(stored).collect(), key=lambda r: r.doc_id)
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    starts = np.cumsum([0, *map(len, expected)])
    assert [(r.start, r.n_tokens, r["sum"]) for r in found] == [(starts[i], len(e), zlib.crc32(np.array(e, dtype="<u4").tobytes())) for i, e in enumerate(expected)]
    one = spark.read.orc(str(tmp_path / "ids")).where("doc_id = 4")
    assert "EqualTo(doc_id,4)" in one._jdf.queryExecution().toString() and one.first().ids == expected[4]
