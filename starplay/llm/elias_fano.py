"""Elias-Fano encoding of sorted integers, with random access.

Each value takes about ``2 + log2(max_value / count)`` bits. The low bits are stored verbatim. For
the high bits, value ``i`` sets bit ``high + i`` in a bit vector, so a select query for the
``i``-th set bit recovers them.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# The select index stores the position of every Nth set bit, at a cost of 1/8 bit per value.
SAMPLE_INTERVAL = 256

# Header fields: value count, number of low bits, and number of 64-bit words in the bit vector.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence of up to 2**30 unsigned 64-bit integers."""

    count: int
    low_bits: int
    highs: np.ndarray
    samples: np.ndarray
    lows: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if not 0 < len(values) <= 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Expected between one and a billion numbers in ascending order."
            )
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        bits = np.unpackbits(
            values.astype("<u8")[:, None].view(np.uint8), 1, low_bits, "little"
        )
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        bit_vector = np.zeros((positions[-1] // 64 + 1) * 64, bool)
        bit_vector[positions] = True
        return cls(
            count=len(values),
            low_bits=low_bits,
            highs=np.packbits(bit_vector, bitorder="little").view("<u8"),
            samples=positions[::SAMPLE_INTERVAL].astype("<u4"),
            lows=np.packbits(bits, bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, num_words = _HEADER.unpack_from(data)
        highs = np.frombuffer(data, "<u8", num_words, _HEADER.size)
        samples = np.frombuffer(
            data, "<u4", -(-count // SAMPLE_INTERVAL), _HEADER.size + highs.nbytes
        )
        lows = np.frombuffer(data, np.uint8)[
            _HEADER.size + highs.nbytes + samples.nbytes :
        ]
        return cls(count, low_bits, highs, samples, lows)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.highs))
        return (
            header + self.highs.tobytes() + self.samples.tobytes() + self.lows.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} numbers.")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_bits
        )
        for bit in range(self.low_bits):
            positions = indices * self.low_bits + bit
            values |= (self.lows[positions >> 3] >> (positions & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks.

        Scans word by word from the preceding sample, then searches within the target word.
        """
        word_idx, start_bit = np.divmod(
            self.samples[ranks // SAMPLE_INTERVAL].astype(np.uint64), 64
        )
        bits = self.highs[word_idx] >> start_bit << start_bit
        remaining = ranks % SAMPLE_INTERVAL
        while (should_advance := np.bitwise_count(bits) <= remaining).any():
            remaining[should_advance] -= np.bitwise_count(bits[should_advance])
            word_idx[should_advance] += 1
            bits[should_advance] = self.highs[word_idx[should_advance]]
        unpacked = np.unpackbits(
            bits.astype("<u8")[:, None].view(np.uint8), 1, bitorder="little"
        )
        bit_offset = np.argmax(
            unpacked.cumsum(1, np.uint8) > remaining[:, None], axis=1
        )
        return word_idx.astype(np.int64) * 64 + bit_offset
