"""Words of many texts at once, as 64-bit hashes.

Works on the bytes of an Arrow column with numpy: a table gives every byte a
random value (capital A-Z share those of a-z, white space has none), a word
is the sum of its bytes' values weighted by place, and a final mix spreads
the sum. Two different words collide with a chance of about one in 2**55.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15
# Rows are handled in steps of about this many bytes, which keeps work in the CPU's caches.
STEP_BYTES = 1 << 19


class Words(NamedTuple):
    """Word hashes of a range of rows; row ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; different inputs keep different outputs."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U) * U(BASE)) | U(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, U)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_steps(offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``size`` bytes, never less than a whole row."""
    start, n = 0, len(offsets) - 1
    while start < n:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def words_of(column: pa.Array) -> Iterator[Words]:
    """Word hashes of a string column, step by step. Words are runs without
    space, tab, line feed, vertical tab, form feed or carriage return."""
    data, offsets = text_bytes(column)
    for a, b in row_steps(offsets):
        values = byte_values()[data[offsets[a]:offsets[b]]]
        edges = offsets[a:b + 1] - offsets[a]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][np.diff(edges) > 0]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        size = max(1 << 20, 1 << int(len(values)).bit_length())
        sums = (np.add.reduceat(values * powers(BASE, size)[:len(values)], starts) if len(starts) else
                np.zeros(0, U))
        hashes = mix(sums * powers(pow(BASE, -1, 1 << 64), size)[starts])
        yield Words(a, np.searchsorted(starts, edges), hashes)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole text where it has fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, U)
    for i in range(size):
        total = (total + words[i:i + n]) * U(0xD6E8FEB86659FD93)
        total ^= total >> U(32)
    return mix(total)
