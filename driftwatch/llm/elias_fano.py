"""Elias-Fano encoding: a sorted sequence in about ``2 + log2(range / length)`` bits an entry."""

from __future__ import annotations

import struct

import numpy as np

#: One position is kept for so many set bits, as the start of a search.
SAMPLE_EVERY = 256
_HEADER = struct.Struct("<QBQQ")


class EliasFano:
    """Non-decreasing unsigned integers with direct access to each of them.

    The upper part of every value is a run length in a bit vector, the lower ``low_bits``
    bits are stored as they are. ``select(i)`` starts at the sampled position before the
    i-th set bit and looks through the bits up to the next sample.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        low_bits = max(0, int(values[-1]) // count).bit_length() - 1 if count else 0
        low_bits = max(0, low_bits)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        places = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> places) & np.uint64(1)).astype(np.uint8)
        return cls(
            count,
            low_bits,
            np.packbits(low.ravel(), bitorder="little"),
            np.packbits(bits, bitorder="little"),
            ones[::SAMPLE_EVERY].astype(np.uint32),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.low), len(self.high))
        return header + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        return cls(count, low_bits, body[:low], body[low : low + high], np.frombuffer(body[low + high :].tobytes(), "<u4"))

    def _low(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.uint64)
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start]
        places = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(count, self.low_bits).astype(np.uint64) * places).sum(1, dtype=np.uint64)

    def select(self, i: int) -> int:
        """The i-th value, counted from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        sample = i // SAMPLE_EVERY
        start = int(self.samples[sample])
        end = int(self.samples[sample + 1]) if sample + 1 < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[start // 8 : end // 8 + 1], bitorder="little")[start % 8 :]
        one = start + int(np.flatnonzero(bits)[i % SAMPLE_EVERY])
        return ((one - i) << self.low_bits) | int(self._low(i, 1)[0])

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64)
        return ((ones - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.low_bits)) | self._low(0, self.count)
