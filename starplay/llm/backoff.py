"""Katz backoff calculations and n-gram shard assignment for each model order."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from starplay.llm.arrays import mark_group_starts
from starplay.llm.ngrams import digest, ngram_dtype, word_fields
from starplay.llm.packets import Exchange, decompress, concat_records

# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# The counts whose frequencies are used to estimate the discounts.
LOW_COUNTS = range(1, MAX_DISCOUNTED_COUNT + 2)


def compute_good_turing_discounts(frequencies: list[int]) -> list[float]:
    """Compute Katz discounts, indexed by count, from the number of n-grams seen once, twice, etc.

    The last entry is 1 and applies to all higher counts. Estimates outside (0, 1) fall back to 1.
    """
    count_of_counts = [0, *frequencies]
    cutoff = MAX_DISCOUNTED_COUNT + 1
    discounts = [1.0] * (cutoff + 1)
    if cutoff * count_of_counts[cutoff] < count_of_counts[1]:
        correction = cutoff * count_of_counts[cutoff] / count_of_counts[1]
        for count in range(1, cutoff):
            adjusted_count = (
                (count + 1)
                * count_of_counts[count + 1]
                / max(count_of_counts[count], 1)
            )
            discount = (adjusted_count / count - correction) / (1 - correction)
            discounts[count] = discount if 0 < discount < 1 else 1.0
    return discounts


def context_dtype(order: int) -> np.dtype:
    """Return the record dtype for a context, its count denominator and its backoff weight."""
    int_fields = [(name, "i8") for name in (*word_fields(order)[1:], "total")]
    return np.dtype([*int_fields, ("log_backoff", "f8"), ("bucket", "u4")])


@dataclass(frozen=True)
class ModelSummary:
    """Metadata that accompanies a model's tables. ``frequencies`` has one entry per order."""

    tokens: int
    words: int
    least_common_count: int
    tokens_per_shard: int
    shards: int
    frequencies: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.frequencies)

    @property
    def unseen_words(self) -> int:
        """The Chao estimate of the number of words not seen in the training data."""
        singletons, doubletons, *_ = self.frequencies[0]
        return max(1, singletons * (singletons - 1) // (2 * doubletons + 2))

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        discounts = np.array(compute_good_turing_discounts(self.frequencies[order - 1]))
        return counts * discounts[np.minimum(counts, len(discounts) - 1)]

    def word_log_p(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram log10 probabilities.

        If nothing is discounted, one extra token is reserved for unseen words.
        """
        low_counts = np.array(LOW_COUNTS)
        leftover_mass = float(
            (low_counts - self.discounted(1, low_counts)) @ self.frequencies[0]
        )
        mass = np.where(
            counts > 0,
            self.discounted(1, counts),
            (leftover_mass or 1) / self.unseen_words,
        )
        return np.log10(mass / (self.tokens + (not leftover_mass)))


class ShardLookup:
    """In-memory lookup for one shard of a table. Missing keys return 0 for every field."""

    def __init__(
        self, payloads: Iterable[bytes], kind: np.dtype, keys: list[str], *values: str
    ):
        rows = concat_records([decompress(payload, kind) for payload in payloads], kind)
        self._keys = keys
        self._digests = pd.Index(digest(rows, keys))
        self._values = [np.append(rows[name], 0) for name in values]

    def __call__(self, records: np.ndarray) -> list[np.ndarray]:
        # Records arrive in sorted runs and mostly repeat the previous key, so look up once per group.
        starts = np.flatnonzero(
            mark_group_starts(*(records[name] for name in self._keys))
        )
        indices = self._digests.get_indexer(digest(records.take(starts), self._keys))
        lengths = np.diff(starts, append=len(records))
        return [values[indices].repeat(lengths) for values in self._values]


@dataclass(frozen=True)
class BackoffLevel:
    """Executor-side view of one model order, for shuffled records of dtype ``kind``."""

    summary: ModelSummary
    common: Broadcast
    order: int
    kind: np.dtype

    @property
    def context_fields(self) -> list[str]:
        return word_fields(self.order)[1:]

    @property
    def exchange(self) -> Exchange:
        word_shards = self.summary.words // self.summary.tokens_per_shard + 1
        return Exchange(
            self.kind, self.summary.shards if self.order > 1 else word_shards
        )

    def spread(self, records: np.ndarray) -> np.ndarray:
        """Return the number of shards to salt each context across.

        The count of a context's rarest word is an upper bound on the context's frequency.
        """
        num_shards = np.full(len(records), self.exchange.buckets)
        for name in self.context_fields:
            counts = self.common.value.count(records[name])
            num_shards = np.minimum(
                num_shards, 1 + 4 * counts // self.summary.tokens_per_shard
            )
        return num_shards

    def shards(
        self, records: np.ndarray, salts: np.ndarray | None = None
    ) -> np.ndarray:
        """Assign shards by context hash plus salt. The default salt uses the predicted word."""
        if salts is None:
            salts = records["w0"] % self.spread(records)
        context_hashes = (digest(records, self.context_fields) >> np.uint64(2)).view(
            np.int64
        )
        return (context_hashes + salts) % self.exchange.buckets

    def send(
        self, records: np.ndarray, salts: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Assign records to shards and serialize them for the shuffle."""
        records["bucket"] = self.shards(records, salts)
        return self.exchange.pack(records)

    def ngrams(self, payloads: Iterable[bytes] = ()) -> ShardLookup:
        return ShardLookup(
            payloads, ngram_dtype(self.order), word_fields(self.order), "times"
        )

    def contexts(self, payloads: Iterable[bytes] = ()) -> ShardLookup:
        dtype = context_dtype(self.order)
        return ShardLookup(payloads, dtype, self.context_fields, "total", "log_backoff")

    def word_counts(self, records: np.ndarray) -> np.ndarray:
        return records["count"] + self.common.value.count(records["w0"])

    def lower_log_p(self, records: np.ndarray) -> np.ndarray:
        """Return the records' log probabilities under the next lower order."""
        if self.order > 2:
            return records["log_p"]
        return self.summary.word_log_p(self.word_counts(records))

    def apply(
        self, records: np.ndarray, ngrams: ShardLookup, contexts: ShardLookup
    ) -> np.ndarray:
        """Apply one step of the backoff recursion to the records, using their shard's lookups."""
        (counts,) = ngrams(records)
        if self.order == 1:
            records["count"] = counts
            return records
        (totals, log_backoffs), is_seen = contexts(records), counts > 0
        log_p = log_backoffs + self.lower_log_p(records)
        log_p[is_seen] = np.log10(
            self.summary.discounted(self.order, counts[is_seen]) / totals[is_seen]
        )
        records["log_p"] = log_p
        return records
