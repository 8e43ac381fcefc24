"""Elias-Fano encoding of non-decreasing numbers, with access to single entries.

n numbers up to u take about 2 + log2(u / n) bits each: the low bits are packed, and the high
bits are a bit vector in which entry i sets bit (high part + i). Finding entry i means finding
the i-th set bit; the number of set bits before every `BLOCK` bytes is kept to get there.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 64
_HEAD = struct.Struct("<qqB")
_ONES = np.array([bin(k).count("1") for k in range(256)], np.uint8)


class OffsetList:
    """Encoded offsets: `offsets[i]`, `len(offsets)`, `all()`; `to_bytes()` and `OffsetList(data)`."""

    def __init__(self, data: bytes):
        self.n, self.high_bytes, self.width = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        self.data, self.high, self.low = data, body[:self.high_bytes], body[self.high_bytes:]
        sums = np.add.reduceat(_ONES[self.high], np.arange(0, len(self.high), BLOCK), dtype=np.int64) if len(self.high) else []
        self.before = np.append(0, np.cumsum(sums)).astype(np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> OffsetList:
        """Encode non-decreasing, non-negative numbers."""
        values = np.asarray(values, np.int64)
        n = len(values)
        if n and (values[0] < 0 or (np.diff(values) < 0).any()):
            raise ValueError("offsets must be non-negative and must not decrease")
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = np.zeros(int(values[-1] >> width) + n if n else 0, np.uint8)
        bits[(values >> width) + np.arange(n)] = 1
        low = ((values[:, None] >> np.arange(width)) & 1).astype(np.uint8)
        high = np.packbits(bits, bitorder="little")
        return cls(_HEAD.pack(n, len(high), width) + high.tobytes() + np.packbits(low.ravel(), bitorder="little").tobytes())

    def to_bytes(self) -> bytes:
        return self.data

    def __len__(self) -> int:
        return self.n

    def _low(self, first: int, count: int) -> np.ndarray:
        start = first * self.width
        bits = np.unpackbits(self.low[start // 8:(start + count * self.width + 7) // 8], bitorder="little")
        bits = bits[start % 8:start % 8 + count * self.width].reshape(count, self.width)
        return bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        place = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - self.before[block]])
        return ((place - i) << self.width) | int(self._low(i, 1)[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((places - np.arange(self.n)) << self.width) | self._low(0, self.n)
