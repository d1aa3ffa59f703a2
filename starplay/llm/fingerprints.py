"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation MinHash: each shingle is hashed once, the hash determines its bin, and each bin
keeps its minimum hash. An empty bin is filled from the first non-empty bin in a probe sequence that
depends only on the bin index (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017). Only the lowest bits of each bin are stored, and the estimate is corrected for
random collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starplay.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    mix64,
    lengths_to_offsets,
    portions,
    concat_ranges,
)
from starplay.llm.batches import MAX_BATCH_TEXT_BYTES, prepare_workers
from starplay.llm.corpus import sanitize_text

_EMPTY_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Defaults give 128-byte fingerprints and a standard error under 0.035."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "The bins must fill whole 64-bit words, with up to 32 bits each."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, with bins packed into an array of 64-bit words.

        Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle counts
        as one shingle, so null, empty and blank texts all have the same fingerprint.
        """
        prepare_workers(SparkSession.active())

        @F.arrow_udf("array<bigint>")
        def minhash(strings: pa.Array) -> pa.Array:
            weights = pc.binary_length(strings).to_numpy() + 2 * self.bins
            sketches = [
                self.sketch(strings[chunk]).ravel()
                for chunk in portions(weights, MAX_BATCH_TEXT_BYTES)
            ]
            offsets = np.arange(len(strings) + 1) * (self.bins * self.bits // 64)
            words = np.concatenate([np.zeros(0, np.int64), *sketches])
            return pa.ListArray.from_arrays(offsets, words)

        return minhash(sanitize_text(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity in [0, 1], or return null if either fingerprint is null."""
        low_bit_mask = int(np.bitwise_or.reduce(1 << np.arange(0, 64, self.bits)))

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            diff_bits = left_word.bitwiseXOR(right_word)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(low_bit_mask))

        num_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins), F.lit(0), operator.add
        )
        estimate = 1 - num_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def sketch(self, strings: pa.Array) -> np.ndarray:
        """Return one row of packed 64-bit words per input text."""
        row_idx, shingle_hashes = self._shingles(TokenizedTexts.of(strings))
        min_hashes = np.full((len(strings), self.bins), _EMPTY_SENTINEL, np.uint64)
        np.minimum.at(
            min_hashes.ravel(),
            row_idx * self.bins + self._bin(shingle_hashes),
            shingle_hashes,
        )
        low_bits = self._densify(min_hashes) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        words = np.bitwise_or.reduce(
            low_bits.reshape(len(strings), -1, len(shifts)) << shifts, axis=2
        )
        return words.view(np.int64)

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) * self.bins >> 32

    def _shingles(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.maximum(tokens.counts, self.shingle_words)
        offsets = lengths_to_offsets(lengths)
        shingle_counts = lengths - self.shingle_words + 1
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], tokens.counts)] = hash_strings(
            tokens.distinct
        )[tokens.places]
        hashes = np.zeros(len(padded) - self.shingle_words + 1, np.uint64)
        for shift in range(self.shingle_words):
            hashes = mix64(hashes ^ padded[shift : shift + len(hashes)])
        shingle_hashes = np.minimum(
            hashes[concat_ranges(offsets[:-1], shingle_counts)],
            np.uint64(_EMPTY_SENTINEL - 1),
        )
        return np.repeat(np.arange(len(lengths)), shingle_counts), shingle_hashes

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        dense, (rows, bins) = min_hashes.copy(), np.nonzero(
            min_hashes == _EMPTY_SENTINEL
        )
        for attempt in count():
            if not len(rows):
                # Rehash copied values with their bin index so random collisions are not repeated.
                return np.where(
                    min_hashes == _EMPTY_SENTINEL,
                    mix64(dense ^ mix64(np.arange(self.bins))),
                    min_hashes,
                )
            source_bins = self._bin(mix64(attempt * self.bins + np.arange(self.bins)))
            dense[rows, bins] = candidates = min_hashes[rows, source_bins[bins]]
            rows = rows[candidates == _EMPTY_SENTINEL]
            bins = bins[candidates == _EMPTY_SENTINEL]


def to_hex(words: Column | str) -> Column:
    """Format an array of 64-bit words as a lowercase hex string."""
    return F.lower(
        F.array_join(F.transform(words, lambda word: F.lpad(F.hex(word), 16, "0")), "")
    )
