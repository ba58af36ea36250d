"""Words and shingles of whole Arrow text columns, computed with NumPy.

A column's UTF-8 bytes are read in place.  Rows are taken in slices of about
``SLICE_BYTES``, so the working memory does not depend on the batch size; a
longer row forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
# An odd multiplier has an inverse modulo 2**64, which lets one running product serve words at any place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive rows: byte ``starts`` and ``ends``, ``hashes``, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 row bounds in them; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), bounds


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [a, b) that hold about ``size`` bytes each and at least one row."""
    a, n = 0, len(bounds) - 1
    while a < n:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + size, "right")) - 1)
        yield a, b
        a = b


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """Finds words as runs of the bytes that ``word_bytes`` marks, with ``fold_case`` A-Z read as a-z."""

    def __init__(self, word_bytes: np.ndarray, fold_case: bool = True):
        values = np.arange(256, dtype=np.uint64)
        if fold_case:
            values[65:91] += np.uint64(32)
        self.values = np.where(word_bytes, values + np.uint64(1), np.uint64(0))
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        base, size = int(bounds[0]), int(bounds[-1] - bounds[0])
        rows = bounds - base
        if not size:
            none = np.zeros(0, np.int64)
            return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
        self._reach(size)
        values = self.values[data[base:base + size]]
        inside = values != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        first = rows[:-1][rows[:-1] < rows[1:]]
        opens[first] = inside[first]
        closes[first[1:] - 1] = inside[first[1:] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if not len(starts):
            return Words(starts, ends, starts.astype(np.uint64), np.zeros(len(bounds), np.int64))
        hashes = mix(np.add.reduceat(values * self.powers[:size], starts) * self.inverses[starts])
        return Words(starts + base, ends + base, hashes, np.searchsorted(starts, rows))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` consecutive words within a row, and the index of its first word."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(n - width + 1, bool)
    for back in range(1, width):
        cut = words.rows[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return window_hashes(words.hashes, width)[inside], np.flatnonzero(inside)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` neighbours; the order of the words counts."""
    total = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return mix(total)
