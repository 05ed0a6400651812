"""Words of Arrow text columns as NumPy arrays, for statistics and shingle sets over whole texts.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. All of these are single bytes in UTF-8, so the work is done on bytes.
Hashes have 64 bits; equal words, lines and shingles always have equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column (null: empty) into blocks of about a megabyte: first row, end row, bytes, row offsets.

    No text is split, so a block is as large as its longest text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each run; runs are in order, apart from each other and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    length = ends - starts
    power = np.cumprod(np.full(int(length.max()), ODD, np.uint64))
    first = np.cumsum(length) - length
    at = np.arange(int(length.sum())) - np.repeat(first, length)
    picked = data[at + np.repeat(starts, length)]
    value = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)[picked] * power[at]
    return mixed(np.add.reduceat(value, first) + length.astype(np.uint64))


class Words:
    """The words of a block: `start` and `end` bytes, `row` and, in row order, `hash`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.black = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate(([False], self.black[:-1])) if len(data) else self.black
        after = np.concatenate((self.black[1:], [False])) if len(data) else self.black
        self.start = np.flatnonzero(self.black & (~before | edge[:-1]))
        self.end = np.flatnonzero(self.black & (~after | edge[1:])) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.hash = hash_runs(data, self.start, self.end)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of every run of k words within one row, in order."""
        n = max(0, len(self.row) - k + 1)
        h = np.zeros(n, np.uint64)
        for i in range(k):
            h = (h + self.hash[i : i + n]) * ODD
        whole = self.row[:n] == self.row[k - 1 : k - 1 + n]
        return mixed(h)[whole], self.row[:n][whole]
