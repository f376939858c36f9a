"""Elias-Fano coding of non-decreasing integers: near-minimal space, any entry at once.

A value splits into low bits, stored as they are, and a high part, stored in
unary in one bit vector: entry ``i`` sets bit ``high + i``. ``n`` values up to
``u`` take about ``n * (2 + log2(u / n))`` bits. The positions of every 256th
set bit are kept beside the vector, so finding entry ``i`` looks at a few bytes
instead of the whole vector.
"""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE = 256
_HEAD = struct.Struct("<QBQQQ")


class EliasFano:
    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray,
                 samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code ``values``, which are not negative and never fall."""
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        if not n:
            empty = np.empty(0, dtype=np.uint8)
            return cls(0, 0, empty, empty, np.empty(0, dtype=np.uint64))
        low_bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel())
        ones = (values >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        bits = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits), ones[::_SAMPLE].copy())

    def select(self, i: int) -> int:
        """Entry ``i``, read from the bits around it."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // _SAMPLE])
        left = i % _SAMPLE
        byte, skip = divmod(at, 8)
        width = 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + width])[skip:])
            if len(ones) > left:
                position = at + int(ones[left])
                break
            width *= 2
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8])
        bits = bits[first % 8:first % 8 + self.low_bits]
        return ((position - i) << self.low_bits) + sum(int(b) << k for k, b in enumerate(bits))

    def values(self) -> np.ndarray:
        """All entries as 64-bit integers."""
        ones = np.flatnonzero(np.unpackbits(self.high))[:self.n]
        high = (ones - np.arange(self.n)) << self.low_bits
        bits = np.unpackbits(self.low)[:self.n * self.low_bits].reshape(self.n, self.low_bits)
        return high + bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return b"".join([_HEAD.pack(self.n, self.low_bits, len(self.low), len(self.high),
                                    len(self.samples)),
                         self.low.tobytes(), self.high.tobytes(),
                         self.samples.astype("<u8").tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """Read a coded sequence that starts at byte ``at``; also return where it ends."""
        n, low_bits, low, high, samples = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        parts = []
        for kind, count in ((np.uint8, low), (np.uint8, high), (np.dtype("<u8"), samples)):
            parts.append(np.frombuffer(data, dtype=kind, count=count, offset=at))
            at += parts[-1].nbytes
        return cls(n, low_bits, *parts), at
