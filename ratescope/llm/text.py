"""Whole Arrow text columns as NumPy arrays: bytes, word boundaries and word hashes.

Tasks receive documents as Arrow batches. The functions here work on the UTF-8
buffer of a batch at once, so no Python code runs per document or per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: True for bytes that belong to a word when words are separated by white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: True for bytes that belong to a word when words are letters, digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[0x41:0x5B] = _BYTES[0x61:0x7B]  # A-Z hash as a-z
_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers 0..n of the hash base and of its inverse, modulo 2^64; kept by each process for itself."""

    def __init__(self):
        self.both = np.zeros((2, 0), np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.both.shape[1] <= n:
            steps = np.ones((2, max(n, BLOCK_BYTES) + 1), np.uint64)
            steps[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
            self.both = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.both[0], self.both[1]


powers = _Powers()


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, and where each row begins in them (null is an empty text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        ends = buffers(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def words(column: pa.Array, of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column in order (A-Z as a-z), and where each row's words begin."""
    data, rows = buffers(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    inside = of_word[data]
    before = np.concatenate(([False], inside[:-1]))
    before[rows[:-1][rows[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[rows[1:][rows[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, rows)
