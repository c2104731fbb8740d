"""Sets of word shingles, hashed over whole Arrow batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5

# Text handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_odd = lambda n: _random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE = _odd(256)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = int(_odd(1)[0])
_STEP_BACK = pow(_STEP, -1, 2**64)
_PLACE = _odd(WORDS)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as ``first row, UTF-8 bytes, offsets``; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        yield start, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z lower-cased, and the number of words before each text and in all."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # words end where a text does
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_STEP, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_STEP_BACK, len(data) + 1)[starts]
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the number of them before each text and in all.

    A text of fewer words is one run; a text without words has none.
    """
    words, before = word_hashes(data, offsets)
    n_words = np.diff(before)
    counts = np.where(n_words >= WORDS, n_words - WORDS + 1, (n_words > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    first = before[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
    length = np.minimum(n_words, WORDS)[text]
    padded = np.concatenate([words, np.zeros(WORDS, dtype=np.uint64)])
    out = length.astype(np.uint64)
    for place in range(WORDS):
        out = out + np.where(place < length, padded[first + place] * _PLACE[place], np.uint64(0))
    return mixed(out), bounds


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, as ``first row, sets`` for each run of texts."""
    for row, data, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(data, offsets)
        yield row, [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
