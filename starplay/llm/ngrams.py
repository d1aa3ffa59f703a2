"""Tokenization, vocabulary counts and compact n-gram records for language models.

A text is tokenized into its words followed by one end token. Words are identified by a 64-bit hash.
The end token is the empty string, which also pads the context before the first word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.arrays import (
    TokenizedTexts,
    mark_group_starts,
    hash_strings,
    mix64,
    lengths_to_offsets,
)
from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.packets import make_records


def word_fields(order: int) -> list[str]:
    """Return the field names: ``w0`` for the predicted word, ``w1`` for the previous one, etc."""
    return [f"w{lag}" for lag in range(order)]


def ngram_dtype(order: int) -> np.dtype:
    """Return the record dtype for an n-gram, its frequency (``times``) and lower-order results.

    These results are the predicted word's ``count`` if it is rare and, from order 2 on, ``log_p``.
    """
    int_fields = [
        (name, "i8") for name in (*word_fields(order), "doc_id", "times", "count")
    ]
    return np.dtype([*int_fields, ("log_p", "f8"), ("bucket", "u4")])


def digest(records: np.ndarray, fields: list[str]) -> np.ndarray:
    hashes = np.zeros(len(records), np.uint64)
    for name in fields:
        hashes = mix64(hashes ^ records[name].astype(np.uint64))
    return hashes


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return negative hashes of distinct words, each token's index in them, and tokens per text."""
    words = TokenizedTexts.of(texts)
    hashes = np.append(hash_strings(words.distinct), hash_strings(pa.array([""])))
    indices = np.insert(words.places, words.offsets[1:], len(words.distinct))
    return (hashes | np.uint64(2**63)).view(np.int64), indices, words.counts + 1


def _argsort_rows(columns: list[np.ndarray], radix: int) -> np.ndarray:
    """Return a stable argsort of rows of integers below ``radix``, by sorting packed keys once."""
    n_rows = max(len(columns[0]), 1)
    key = np.zeros(len(columns[0]), np.int64)
    bound = 1
    for column in columns:
        key, bound = key * radix + column, bound * radix
        if bound * max(radix, 2 * n_rows) >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
            bound = n_rows
    index_bits = n_rows.bit_length()
    return np.sort(key << index_bits | np.arange(len(key))) & (1 << index_bits) - 1


def count_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its ``count`` over the full text of all documents."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            hashes, indices, _ = _tokens(batch["text"])
            counts = np.bincount(indices)
            yield pa.record_batch(
                {"word": hashes[counts > 0], "count": counts[counts > 0]}
            )

    partial_counts = map_batches(
        docs.select("text"), count_batch_words, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class CommonWords:
    """The words with at least ``least_count`` occurrences, broadcast to every executor.

    Records encode common words by frequency rank, which compresses well, and rare words by hash.
    Rare word counts are looked up in a table, so the threshold does not affect scores.
    """

    least_count: int
    words: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    @classmethod
    def at_most(cls, limit: int, vocabulary: DataFrame) -> CommonWords:
        histogram = (
            vocabulary.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
        )
        bits = min(
            n for n in range(64) if sum(size for b, size in histogram if b > n) <= limit
        )
        return cls.from_count(2**bits, vocabulary)

    @classmethod
    def from_count(cls, min_count: int, vocabulary: DataFrame) -> CommonWords:
        table = vocabulary.filter(F.col("count") >= min_count).toArrow()
        table = table.sort_by([("count", "descending"), ("word", "ascending")])
        ranks = np.argsort(words := table["word"].to_numpy())
        # The last entry of each array is a sentinel for words that are not common.
        counts = np.append(table["count"].to_numpy(), 0)
        return cls(min_count, np.append(words[ranks], 0), np.append(ranks, 0), counts)

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Return the count for each common word, and 0 for any other word."""
        return self.counts[np.maximum(codes, -1)]

    def codes(self, words: np.ndarray) -> np.ndarray:
        # Search in sorted order for CPU cache locality.
        sort_idx = np.argsort(words)
        positions = np.empty(len(words), np.int64)
        positions[sort_idx] = np.searchsorted(self.words, words[sort_idx])
        return np.where(self.words[positions] == words, self.ranks[positions], words)

    def ngrams(
        self, batch: pa.RecordBatch, order: int, common: bool | None = None
    ) -> np.ndarray:
        """Return sorted n-grams for the common, rare or all tokens, counted per ``doc_id``."""
        hashes, indices, lengths = _tokens(batch["text"])
        codes, inverse = np.unique(self.codes(hashes), return_inverse=True)
        tokens = inverse.astype(np.int32)[indices]
        doc_starts = lengths_to_offsets(lengths)[:-1]
        is_common = tokens >= np.searchsorted(codes, 0)
        positions = (
            np.arange(len(tokens))
            if common is None
            else np.flatnonzero(is_common == common)
        )
        doc_idx = np.repeat(np.arange(len(batch), dtype=np.int32), lengths)[positions]
        padded = np.insert(tokens, np.repeat(doc_starts, order - 1), inverse[-1])
        positions += (doc_idx + 1) * (order - 1)
        columns = [padded[positions - lag] for lag in range(order)]

        sort_idx = _argsort_rows(columns[::-1], len(codes))
        columns = [column[sort_idx] for column in columns]
        doc_ids = batch["doc_id"].to_numpy()[doc_idx[sort_idx]]
        starts = np.flatnonzero(mark_group_starts(*columns, doc_ids))
        fields = {
            name: codes[column[starts]]
            for name, column in zip(word_fields(order), columns)
        }
        fields |= {
            "doc_id": doc_ids[starts],
            "times": np.diff(starts, append=len(positions)),
        }
        return make_records(ngram_dtype(order), len(starts), **fields)
