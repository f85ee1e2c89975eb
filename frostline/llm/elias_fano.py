"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access.

The low bits of each value are packed contiguously. The high part of value i sets bit ``high + i`` of a bit vector,
so it is recovered by a *select* query for the i-th set bit. The position of every 256th set bit is sampled, and a
select scans forward from the preceding sample.
"""

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 256
_HEADER_FORMAT = "<IB"


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode an ascending array of fewer than 2^30 unsigned 64-bit values. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any() or len(values) >= 1 << 30:
            raise ValueError("values must ascend and be fewer than 2^30")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_bits = max(mean_gap.bit_length() - 1, 0)
        lows = np.empty((len(values), low_bits), np.uint8)
        for bit in range(low_bits):
            lows[:, bit] = values >> bit & 1
        bit_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        highs = np.zeros(bit_positions.max(initial=0) + 1, np.uint8)
        highs[bit_positions] = 1
        return cls(
            len(values),
            low_bits,
            bit_positions[::SAMPLE_INTERVAL].astype("<u4"),
            np.packbits(lows),
            np.packbits(highs),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_bits = struct.unpack_from(_HEADER_FORMAT, data)
        section_sizes = 4 * -(-count // SAMPLE_INTERVAL), -(-count * low_bits // 8)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        samples, lows, highs = np.split(body, np.cumsum(section_sizes))
        return cls(count, low_bits, samples.view("<u4"), lows, highs)

    def to_bytes(self) -> bytes:
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, self.count, self.low_bits),
                self.samples,
                self.lows,
                self.highs,
            ]
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the bits between the enclosing samples."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        if start == stop:
            return np.empty(0, np.uint64)
        start_bit = int(self.samples[start // SAMPLE_INTERVAL])
        next_sample = (stop - 1) // SAMPLE_INTERVAL + 1
        end_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        bit_positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, end_bit))[
                start % SAMPLE_INTERVAL :
            ][: stop - start]
        )
        values = (bit_positions - np.arange(start, stop)).astype(
            np.uint64
        ) << self.low_bits
        lows = _unpack_bits(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        for bit in range(self.low_bits):
            values |= lows[:, bit].astype(np.uint64) << bit
        return values


def _unpack_bits(packed: np.ndarray, start_bit: int, end_bit: int) -> np.ndarray:
    return np.unpackbits(packed[start_bit // 8 : -(-end_bit // 8)])[start_bit % 8 :][
        : end_bit - start_bit
    ]
