"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period, at least four periods long, that no neighbouring word extends.
Runs are found by seeds: runs of words that occur again a short way on.  Each band of periods has seeds of its own length, the
shortest overlap that a run of the band is sure to have with itself moved by one period.  A seed is followed along
its lag as long as words agree, and no lag is followed twice over the same words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwatch.llm.shingles import mixed
from tickwatch.llm.workers import prepare

# A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

# Text split into words at once.
PART_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, part by part."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PART_BYTES)
        stop = space.start() if space else len(text)
        yield text[start:stop].split()
        start = stop


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit code of each word, by which equal words are known."""
    codes = [np.fromiter(map(hash, words), np.int64, len(words)) for words in _parts(text)]
    return np.concatenate(codes).view(np.uint64) if codes else np.zeros(0, np.uint64)


def _agree_until(codes: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on where the word differs from the one ``lag`` words later, or has none."""
    step = 64
    while at < len(codes) - lag:
        stop = min(at + step, len(codes) - lag)
        differs = codes[at:stop] != codes[at + lag : stop + lag]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, step * 4
    return at


def find_runs(codes: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run, by start and period.

    A seed is at least as long as the periods of its band, so within a run the next place where it occurs is one period on:
    it is enough to look at neighbouring occurrences, and the lag found is the smallest period.
    """
    # A run of period 1 overlaps itself in five words, longer periods in three periods or more.
    size, shortest, grams, runs = LEAST_WORDS - 1, 1, codes, []
    if len(codes) >= LEAST_WORDS:
        grams = mixed(sum(codes[i : len(codes) - size + 1 + i] * _ODD[i % 3] ** np.uint64(i // 3 + 1) for i in range(size)))
    while len(grams) > 1 and len(codes) >= LEAST_WORDS:
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(again):
            break  # longer seeds do not occur again either
        seeds, lags = order[again], order[again + 1] - order[again]
        in_band = (lags >= shortest) & (lags <= size)
        seeds, lags = seeds[in_band], lags[in_band]
        order = np.lexsort([seeds, lags])
        seeds, lags = seeds[order], lags[order]
        at = 0
        while at < len(seeds):
            # A lag's first seed that is not covered yet begins a stretch: else the seed one word earlier would be there.
            lag, start = int(lags[at]), int(seeds[at])
            covered = _agree_until(codes, start + size, lag)
            if covered + lag - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.append((start, covered + lag - start, lag))
            end = int(np.searchsorted(lags, lag, side="right"))
            at += int(np.searchsorted(seeds[at:end], covered))
        # The next band: periods up to three times as long.
        grams = mixed(grams[: -2 * size] * _ODD[0] + grams[size:-size] * _ODD[1] + grams[2 * size :] * _ODD[2])
        size, shortest = 3 * size, size + 1
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def without_repeats(text: bytes, runs: np.ndarray, n_words: int) -> str:
    """The words of a text joined by single spaces, each run cut down to its first period."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept, start, out = np.cumsum(change) == 0, 0, []
    for words in _parts(text):
        out += [b" ".join(np.array(words, dtype=object)[kept[start : start + len(words)]])] if len(runs) else [b" ".join(words)]
        start += len(words)
    return b" ".join(part for part in out if part).decode()


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, collapsed = [], []
        for value in batch.column("text").cast(pa.large_binary()):
            text = value.as_py() or b""
            codes = word_codes(text)
            found.append(find_runs(codes))
            collapsed.append(without_repeats(text, found[-1], len(codes)))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        runs = np.concatenate([*found, np.zeros((0, 3), dtype=np.int64)])
        fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        columns = [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), fields), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def periodic_runs(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    ``runs`` has ``start, length, period`` of every run, counted in words from 0, by start and period.  ``collapsed`` is the text
    without the words that lie in a run after its first period, joined by single spaces.  A null or
    empty text has no runs and collapses to an empty one; repeated rows are handled one by one.
    """
    prepare(spark)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_runs_of, f"doc_id {kind}, runs array<{RUN}>, collapsed string")
