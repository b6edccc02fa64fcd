"""Elias-Fano encoding of a non-decreasing integer sequence, with random access.

For ``n`` values spanning a range ``u``, the low ``log2(u / n)`` bits of each are bit-packed and the high bits are
unary-coded: the value at index ``i`` sets bit ``high + i``. This takes at most ``2 + ceil(log2(u / n))`` bits per
value. The position of every ``ONES_PER_SAMPLE``-th set bit is also stored, so locating any set bit needs only a short
scan (Vigna, 2013).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

ONES_PER_SAMPLE = 256

# Header fields: value count, first value, low bits per value, and number of 64-bit words in the unary part.
_HEADER = struct.Struct("<IqBI")
_ALL_BITS = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class EliasFano:
    count: int
    first: int
    low_bits: int
    lower: np.ndarray
    upper: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2**30 signed 64-bit integers."""
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values that never fall.")
        count = len(values)
        first = int(values[0]) if len(values) else 0
        offsets = (values - first).astype("<u8")
        low_bits = max(
            (int(offsets.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        low = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        set_bits = (offsets >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        unary = np.zeros(set_bits.max(initial=0) + 1, np.uint8)
        unary[set_bits] = 1
        return cls(
            count,
            first,
            low_bits,
            _words(low.ravel()),
            _words(unary),
            set_bits[::ONES_PER_SAMPLE].astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Read one encoded sequence, leaving the stream positioned just after it."""
        count, first, low_bits, n_upper = _HEADER.unpack(stream.read(_HEADER.size))
        lower = np.frombuffer(stream.read(8 * _word_count(count * low_bits)), "<u8")
        upper = np.frombuffer(stream.read(8 * n_upper), "<u8")
        samples = np.frombuffer(
            stream.read(4 * len(range(0, count, ONES_PER_SAMPLE))), "<u4"
        )
        return cls(count, first, low_bits, lower, upper, samples)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.first, self.low_bits, len(self.upper))
        return (
            header
            + self.lower.tobytes()
            + self.upper.tobytes()
            + self.samples.tobytes()
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the zero-based ``ranks`` without decoding the rest of the sequence."""
        ranks = np.asarray(ranks, np.int64)
        if np.any((ranks < 0) | (ranks >= self.count)):
            raise IndexError(f"The sequence has {self.count} values.")
        high = (self._place_of_one(ranks) - ranks).astype(np.uint64)
        return (high << np.uint64(self.low_bits) | self._low_part(ranks)).astype(
            np.int64
        ) + self.first

    def _place_of_one(self, ranks: np.ndarray) -> np.ndarray:
        """Locate each rank's set bit: start at the preceding sample, skip words by popcount, then scan one word."""
        word_idx, bit_idx = np.divmod(
            self.samples[ranks // ONES_PER_SAMPLE].astype(np.int64), 64
        )
        to_skip = ranks % ONES_PER_SAMPLE
        word = self.upper[word_idx] & (_ALL_BITS << bit_idx.astype(np.uint64))
        active = np.arange(len(ranks))
        while len(active := active[np.bitwise_count(word[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(word[active])
            word_idx[active] += 1
            word[active] = self.upper[word_idx[active]]
        bits = np.unpackbits(
            word.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)

    def _low_part(self, ranks: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(ranks * self.low_bits, 64)
        shift = bit_idx.astype(np.uint64)
        next_word_bits = (
            self.lower[word_idx + 1] << (np.uint64(63) - shift) << np.uint64(1)
        )
        return (self.lower[word_idx] >> shift | next_word_bits) & np.uint64(
            (1 << self.low_bits) - 1
        )


def _word_count(n_bits: int) -> int:
    """Return the number of 64-bit words for ``n_bits``, padded so that reading two adjacent words is always safe."""
    return n_bits // 64 + 2


def _words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little").tobytes()
    return np.frombuffer(packed.ljust(8 * _word_count(len(bits)), b"\0"), "<u8")
