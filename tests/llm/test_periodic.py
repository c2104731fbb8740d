"""Runs of repeating words, against a search over all periods.  The texts are made up for the test."""

import hashlib
import random

from pyspark.sql import functions as F

from tickwatch.llm import periodic, queries


def all_runs(words):
    """Every run by trying each period on its own."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if length >= max(6, 4 * period) and not any(words[start : stop + period - p] == words[start + p : stop + period] for p in range(1, period)):
                found.append((start, length, period))
            start = max(stop, start + 1)
    return sorted(found)


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up(seed):
    rng, words = random.Random(seed), []
    while len(words) < rng.choice([3, 30, 150, 400]):
        part = [rng.choice("aAbcdefghij"[: rng.choice([1, 2, 3, 11])]) for _ in range(rng.choice([1, 2, 3, 6, 7, 17, 30]))]
        words += part * rng.choice([1, 1, 3, 4, 5, 9]) + part[: rng.randrange(len(part) + 1)]
    return words


def test_runs_match_a_search_over_all_periods(monkeypatch):
    for seed in range(400):
        monkeypatch.setattr(periodic, "PART_BYTES", [1 << 20, 7][seed % 2])
        words = made_up(seed)
        text = "  \n".join(words).encode()
        codes = periodic.word_codes(text)
        runs = periodic.find_runs(codes)
        assert [tuple(run) for run in runs.tolist()] == all_runs(words)
        assert periodic.without_repeats(text, runs, len(codes)) == collapsed(words, all_runs(words))


def test_documents(spark):
    texts = [None, "", " \n", "one", "a b " * 5000, "é  é é é é é é é é", *[" ".join(made_up(seed)) for seed in range(40)]]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(None, "x " * 6, "clash")] * 2, "doc_id long, text string, runs string")
    found = queries.repeated_passages(spark, table).collect()
    assert len(found) == len(texts) + 2
    by_id = {r.doc_id: r for r in found}
    assert (by_id[None].n_runs, by_id[None].exponent_milli) == (1, 6000)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs, row = (all_runs(words) if i != 4 else [(0, 10_000, 2)]), by_id[i]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == digest("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        assert row.collapsed_sha256 == digest(collapsed(words, runs))
    assert periodic.periodic_runs(spark, table.where(F.lit(False))).count() == 0
