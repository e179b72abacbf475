"""Words of many texts at once, as numpy arrays over Arrow string columns.

A word is a run of bytes other than space and the control characters 9 to 13, with
A-Z in lower case. Words are compared by a 64-bit hash that is the same in every
process, so hashes from different tasks can be joined. Texts are taken a few at a time
(``SLICE`` bytes), which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base, and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE + 1)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _powers[:] = [
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
            for b in (BASE, inverse)
        ]
    return _powers[0][:n], _powers[1]


class Words(NamedTuple):
    """The words of a run of texts; text t has words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray  # bytes of all texts, A-Z in lower case if folded
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray  # running sums from which the hash of any run of bytes follows

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hash of every word, or of the given byte ranges."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        return mix((self.sums[end] - self.sums[start]) * powers(len(self.sums))[1][start])

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """For every word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = SLICE) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``limit`` bytes; a longer text is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """Split the texts that ``offsets`` mark in ``data`` into words."""
    offsets = offsets - offsets[0] if offsets[0] else offsets
    data = LOWER[data] if fold else data
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(solid))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(first)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUE[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return Words(data, start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets), sums)


def each_slice(
    column: pa.Array, fold: bool = True, limit: int = SLICE
) -> Iterator[tuple[int, int, Words]]:
    """(first text, last text + 1, their words) for runs of the column's texts."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets, limit):
        yield i, j, find_words(data[offsets[i]:offsets[j]], offsets[i:j + 1], fold)


def run_hashes(words: Words, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the hash of the n words from it on, and whether its text has so many."""
    total = np.zeros(len(h), np.uint64)
    padded = np.concatenate([h, np.zeros(n, np.uint64)])
    for k in range(n):
        total = (total ^ (total >> np.uint64(29))) * BASE + padded[k:k + len(h)]
    return mix(total), np.arange(n, len(h) + n) <= np.repeat(words.bounds[1:], words.counts())


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside a text, and the bounds of each text in them.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    h, counts = words.hashes(), words.counts()
    total, runs = run_hashes(words, h, n)
    kept = np.where(counts >= n, counts - n + 1, 0)
    for t in np.flatnonzero((counts > 0) & (counts < n)):
        at = words.bounds[t]
        runs[at] = True
        whole = np.array([counts[t]], np.uint64)
        for k in range(at, words.bounds[t + 1]):
            whole = mix(whole * BASE + h[k:k + 1])
        total[at] = whole[0]
        kept[t] = 1
    return total[runs], np.concatenate([[0], np.cumsum(kept)])


class Terms:
    """Finds the few known hashes among many."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(np.asarray(hashes, np.uint64))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``h`` known hashes stand, and their numbers."""
        at = np.flatnonzero(self.seen[h >> np.uint64(44)])
        if not len(at) or not len(self.hashes):
            return at[:0], at[:0]
        term = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        same = self.hashes[term] == h[at]
        return at[same], term[same]
