"""Ascending integers in close to the least space that allows random access.

Each value is cut in two. The low bits stand side by side in a packed array;
the high parts are a bit vector holding one set bit per value, at the high
part plus the value's rank. Value ``i`` is found by selecting set bit ``i``:
the place of every 256th set bit is stored, so a lookup scans a few bytes.
A list of n values below u takes about n * (2 + log2(u / n)) bits.
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<QQBQQ")  # values, universe, low bits, bytes of low and of high parts
SAMPLE = 256


def encode(values: np.ndarray, universe: int) -> bytes:
    """Pack ascending values in ``[0, universe]``; repeats are allowed."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    width = max(0, (universe // n).bit_length() - 1) if n else 0
    low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(low_bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
    places = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    bits[places] = 1
    high = np.packbits(bits, bitorder="little").tobytes()
    return (HEAD.pack(n, universe, width, len(low), len(high)) + low + high
            + places[::SAMPLE].astype("<u8").tobytes())


class EliasFano:
    """Reads a packed list; ``size`` is the number of bytes it takes."""

    def __init__(self, data: bytes | memoryview):
        self.n, self.universe, self.width, low, high = HEAD.unpack_from(data)
        at = HEAD.size
        self.low = np.frombuffer(data, np.uint8, low, at)
        self.high = np.frombuffer(data, np.uint8, high, at + low)
        count = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u8", count, at + low + high)
        self.size = at + low + high + 8 * count

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, count: int) -> np.ndarray:
        start = first * self.width
        bits = np.unpackbits(self.low[start // 8:(start + count * self.width + 7) // 8], bitorder="little")
        bits = bits[start % 8:start % 8 + count * self.width].reshape(count, self.width)
        return bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the nearest stored place at or before it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        at, step = place // 8, 64
        skip = place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[at:at + step], bitorder="little")[skip:]) + skip
            if left < len(ones):
                place = at * 8 + int(ones[left])
                return (place - i << self.width) + int(self._low(i, 1)[0])
            left -= len(ones)
            at, skip = at + step, 0

    def values(self) -> np.ndarray:
        """The whole list."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((places - np.arange(self.n)) << self.width) + self._low(0, self.n)
