"""Vectorised words and word n-grams of Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13. Each word
gets a 64-bit hash; n-gram hashes combine word hashes. All functions work on whole Arrow
slices, so the cost per word is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_REMEMBERED = 1 << 21
SMALL_SLICE = 1 << 18  # bytes of text; its working arrays are small enough to go back to the system when freed
_cache: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word
    rows: np.ndarray    # row of the slice that holds the word
    first: np.ndarray   # index of each row's first word; one more entry than rows


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; the longest run so far is kept, but for those
    that only a very long text needs."""
    known = _cache.get(base)
    if known is None or len(known) < n:
        run = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        run[0] = 1
        known = np.multiply.accumulate(run)
        if len(known) <= _REMEMBERED:
            _cache[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the offsets of the rows (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return (_LOWER[raw] if lower else raw), offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross rows nor hold bytes of ``space``."""
    solid = ~space[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(raw) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if len(raw) else solid
    return starts, np.flatnonzero(solid & (~after | edge[1:])) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running polynomial sum over all bytes."""
    total = np.concatenate((np.zeros(1, np.uint64),
                            np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(_BYTE_BASE, len(raw)),
                                      dtype=np.uint64)))
    inverse = powers(pow(_BYTE_BASE, -1, 1 << 64), len(raw) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def hashed_words(texts: pa.Array, lower: bool = False) -> Words:
    raw, offsets = text_bytes(texts, lower)
    starts, ends = word_bounds(raw, offsets)
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(span_hashes(raw, starts, ends), rows, first)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one row, and the index of their first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.concatenate((np.zeros(1, np.uint64),
                            np.cumsum(words.hashes * powers(_WORD_BASE, len(words.hashes)), dtype=np.uint64)))
    inverse = powers(pow(_WORD_BASE, -1, 1 << 64), count)
    at = np.flatnonzero(words.rows[:count] == words.rows[n - 1:])
    return mix((total[at + n] - total[at]) * inverse[at] + np.uint64(n)), at


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, so that working
    arrays stay small; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(low, high - low)
            low = high
    pa.default_memory_pool().release_unused()  # worker processes outlive their tasks
