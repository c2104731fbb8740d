"""Operators on vectors, web pages and messages, against brute force and round trips.

All rows here are made up for the tests.
"""

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tickwatch.llm import caps, nearest, quotes, warc

ODD_VECTORS = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 0.0, 0.0]]


def embeddings(spark, dim=24):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, dim))
    near = np.repeat(base[:20], 8, axis=0) + rng.standard_normal((160, dim)) * 0.05
    vectors = np.concatenate([base, near, base[:5], base[:5] * 2]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3) if i % 11 else None, "clash") for i, v in enumerate(vectors)]
    rows += [(len(rows) + i, v, 1, "clash") for i, v in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, place string"), vectors


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK", 4)
    table, vectors = embeddings(spark)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.array([i % 3 if i % 11 else -1 - i for i in range(len(unit))])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    least = np.arange(len(unit))
    for _ in unit:
        least = np.minimum(least, np.where(linked, least, 10**9).min(axis=1))
    expected = {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(axis=1), least, strict=True))}
    expected |= {len(unit) + i: (0, len(unit) + i) for i in range(len(ODD_VECTORS))}
    found = caps.near_vectors(spark, table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS", 100)
    table, vectors = embeddings(spark)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found = nearest.nearest_vectors(spark, table, F.col("vec_id") % 10 == 0).collect()
    right = 0
    for query in range(0, len(unit), 10):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        right += len({r.vec_id for r in own} & set(np.lexsort([np.arange(len(unit)), -score])[:5].tolist()))
    assert right >= 0.98 * len(found)
    assert nearest.nearest_vectors(spark, table.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long, other = "<p>é\r\n\r\nWARC/1.0</p>" * 100, "y" * 999
    html = [long, None, "", other, other, long, "\r\n", long + "x"]
    pages = spark.createDataFrame([(i, f"http://a.example/ {i}", h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, path string")
    warc.write_archives(pages, str(tmp_path / "streams"))
    index = warc.normalise_archives(spark, str(tmp_path / "streams"), str(tmp_path / "seekable"))
    records = {warc_id: r for r in warc.read_archives(spark, index).collect() if (warc_id := int(r.record_id[10:-1])) is not None}
    assert sorted(records) == list(range(len(html)))
    for i, text in enumerate(html):
        payload = (text or "").encode()
        assert records[i].payload_digest == hashlib.sha1(payload).hexdigest() and records[i].payload_length == len(payload)
        assert records[i].record_type == ("revisit" if i == 0 else "response")
        assert records[i].payload == (None if i == 0 else payload)
    assert records[0].refers_to == "<urn:page:5>"
    # Each indexed stretch is a gzip member of its own.
    for row in index.collect():
        with open(row.path, "rb") as file:
            file.seek(row.offset)
            assert gzip.decompress(file.read(row.length)).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_quotations_are_linked_and_removed(spark):
    rows = [
        (1, 0, "user", "Where is the report?\nI need it."),
        (1, 1, "assistant", "> Where is  the REPORT?\nOn the shelf."),
        (1, 2, "user", "Another question."),
        (1, 3, "user", "> > Where is the report?\n> On the shelf.\nWhich shelf?"),
        (1, 4, "assistant", "> Another question.\n> never said\nAnswer."),
        (2, 0, "user", "> On the shelf.\nQuotes a stranger."),
        (2, 1, None, None),
        (None, 3, "user", "> x\nAlone."),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, level string")
    found = {(r.conv_id, r.turn): r for r in quotes.rebuild_conversations(spark, table).collect()}
    assert len(found) == len(rows)
    summary = {k: (r.text, r.reply_to, r.thread, r.position) for k, r in found.items()}
    assert summary == {
        (1, 0): ("Where is the report?\nI need it.", None, 0, 1), (1, 1): ("On the shelf.", 0, 0, 2), (1, 3): ("Which shelf?", 1, 0, 3),
        (1, 2): ("Another question.", None, 2, 1), (1, 4): ("Answer.", 2, 2, 2), (2, 0): ("Quotes a stranger.", None, 0, 1),
        (2, 1): (None, None, 1, 1), (None, 3): ("Alone.", None, None, 1),
    }
    links = {(r.turn, r.level, r.of_turn) for r in quotes.quotation_links(table).where("conv_id = 1").collect()}
    assert links == {(1, 1, 0), (3, 1, 1), (3, 2, 0), (4, 1, 2)}


def test_recurring_lines_are_linked_to_the_message_quoted(spark, monkeypatch):
    mail = lambda *lines: "\n".join(["Hi,", *lines, "Thanks,", "Bob"])
    quote = lambda text, answer: "\n".join(["> " + line for line in text.split("\n")] + [answer])
    # Made-up turns: greetings, sign-offs and whole messages come back.
    said = [
        mail("The first."), mail("The second."), mail("The third."), quote(mail("The second."), "Seen."), "ok", "No.", "ok", quote("ok", "Good."),
        "Yes.\nNow.", "Yes.\nLater.", "Not now.\nNow.", quote("Yes.\nNow.", "Fine."),
    ]
    table = spark.createDataFrame([(1, i, "user", text) for i, text in enumerate(said)], "conv_id long, turn long, role string, text string")
    for turns in (1000, 2):
        monkeypatch.setattr(quotes, "TURNS", turns)
        found = {r.turn: (r.reply_to, r.thread, r.position) for r in quotes.rebuild_conversations(spark, table).collect()}
        assert {t: f for t, f in found.items() if f[0] is not None} == {3: (1, 1, 2), 7: (6, 6, 2), 11: (8, 8, 2)}
