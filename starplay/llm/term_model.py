"""A sparse linear classifier over words and word prefixes, fitted on a bounded sample."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.arrays import TokenizedTexts, find
from starplay.llm.batches import Batches, limit_batch_bytes, map_batches
from starplay.llm.corpus import sample_by_hash
from starplay.operators.joins import look_up
from starplay.session import checkpoint

# A term is either a whole word (0) or a word prefix of the given length.
TERM_PREFIX_LENGTHS = (0, 4, 5, 6, 7)

# L1 and L2 penalties. Under L1, a term must explain half a label to get a nonzero weight.
SPARSITY = 0.5
SHRINKAGE = 0.1

# A term joins the lexicon if its precision exceeds LEXICON_PRECISION and it occurs in a positive
# text covered by fewer than LEXICON_COVER higher-ranked lexicon terms.
LEXICON_PRECISION = 0.75
LEXICON_COVER = 5

# Maximum score for a text that contains none of the model's terms.
MAX_BASE_SCORE = 0.1

_MIN_GAIN = 4
_SWEEPS = 40


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def normalize_words(words: TokenizedTexts) -> pa.Array:
    """Lowercase the distinct words and strip their leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words.distinct), punctuation + "¡¿«»‘’“”„…")


def _extract_terms(normalized: pa.Array, prefix_len: int) -> pa.Array:
    return (
        pc.utf8_slice_codeunits(normalized, 0, prefix_len) if prefix_len else normalized
    )


def _count_term_occurrences(
    words: TokenizedTexts, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term ids and counts, given each distinct word's term id (-1 if none)."""
    hits = np.flatnonzero((term_ids >= 0)[words.places])
    text_indices = np.searchsorted(words.offsets, hits, "right") - 1
    pairs, counts = np.unique(
        text_indices << 32 | term_ids[words.places[hits]], return_counts=True
    )
    return pairs >> 32, pairs & 2**32 - 1, counts


@dataclass(frozen=True)
class TermModel:
    """Logistic regression on log-scaled text length and term counts."""

    bias: float
    length_weight: float
    weights: dict[int, dict[str, float]]

    def score(self, words: TokenizedTexts, normalized: pa.Array) -> np.ndarray:
        margins = self.bias + self.length_weight * np.log1p(words.counts)
        for prefix_len, weights in self.weights.items():
            vocabulary = pa.array(list(weights), normalized.type)
            text_indices, term_ids, counts = _count_term_occurrences(
                words, find(_extract_terms(normalized, prefix_len), vocabulary)
            )
            term_weights = np.fromiter(weights.values(), float)[term_ids]
            margins += np.bincount(
                text_indices, term_weights * np.log1p(counts), len(margins)
            )
        return sigmoid(margins)


def _rank_predictive_terms(sample: DataFrame) -> pa.Table:
    """Return the terms associated with high targets, by descending log-likelihood gain."""

    def compute_term_stats(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            words = TokenizedTexts.of(batch["text"])
            targets = batch["target"].to_numpy()
            normalized = normalize_words(words)
            for prefix_len in TERM_PREFIX_LENGTHS:
                encoded_terms = _extract_terms(
                    normalized, prefix_len
                ).dictionary_encode()
                text_indices, term_ids, _ = _count_term_occurrences(
                    words, encoded_terms.indices.to_numpy()
                )
                num_terms = len(encoded_terms.dictionary)
                yield pa.record_batch(
                    {
                        "kind": np.full(num_terms, prefix_len, np.int32),
                        "term": encoded_terms.dictionary,
                        "texts": np.bincount(term_ids, minlength=num_terms),
                        "targets": np.bincount(
                            term_ids, targets[text_indices], num_terms
                        ).astype(float),
                    }
                )

    prior = min(max(sample.agg(F.avg("target")).first()[0] or 0, 1e-6), 0.9)
    term_stats = map_batches(
        sample, compute_term_stats, "kind int, term string, texts long, targets double"
    )
    positives = F.sum("targets")
    rate = (F.sum("targets") + prior) / (F.sum("texts") + 1)
    negatives = F.sum("texts") - positives
    gain = positives * F.log(rate / prior) + negatives * F.log((1 - rate) / (1 - prior))
    is_predictive = (positives > 1.5) & (rate > min(3 * prior, (1 + prior) / 2))
    gains = term_stats.groupBy("kind", "term").agg(
        F.when(is_predictive, F.round(gain, 6)).alias("gain")
    )
    predictive_terms = gains.filter(F.col("gain") > _MIN_GAIN)
    return predictive_terms.orderBy(F.desc("gain"), "kind", "term").toArrow()


@dataclass(frozen=True)
class TrainingSet:
    """A training sample as a sparse matrix, with row indices and feature values for each term."""

    targets: np.ndarray
    log_lengths: np.ndarray
    columns: dict[tuple[int, str], tuple[np.ndarray, np.ndarray]]

    @classmethod
    def draw(cls, docs: DataFrame, targets: DataFrame, max_rows: int) -> TrainingSet:
        """Sample up to ``max_rows`` distinct texts by hash from those that have a ``target``.

        ``targets`` has the columns ``doc_id``, ``digest`` and ``target`` (between 0 and 1).
        """
        mean_target = F.round(F.avg("target"), 6).alias("target")
        distinct_targets = targets.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), mean_target
        )
        sampled_targets = checkpoint(
            sample_by_hash(checkpoint(distinct_targets), F.col("digest"), max_rows)
        )
        sample = checkpoint(
            look_up(docs, sampled_targets, "doc_id").select("digest", "target", "text")
        )
        ranked_terms = _rank_predictive_terms(sample)
        prefix_lengths = ranked_terms["kind"].to_pylist()
        terms = ranked_terms["term"].to_pylist()

        def extract_features(batches: Batches) -> Batches:
            for batch in limit_batch_bytes(batches):
                words = TokenizedTexts.of(batch["text"])
                # Encode text length as the count of the sentinel term id -1.
                triplets = [
                    (np.arange(len(batch)), np.full(len(batch), -1), words.counts)
                ]
                normalized = normalize_words(words)
                for prefix_len in set(prefix_lengths):
                    vocabulary = pa.array(
                        terms,
                        normalized.type,
                        mask=np.array(prefix_lengths) != prefix_len,
                    )
                    triplets.append(
                        _count_term_occurrences(
                            words,
                            find(_extract_terms(normalized, prefix_len), vocabulary),
                        )
                    )
                text_indices, term_ids, counts = map(np.concatenate, zip(*triplets))
                doc_columns = {
                    name: batch[name].take(text_indices)
                    for name in ("digest", "target")
                }
                yield pa.record_batch(doc_columns | {"term": term_ids, "count": counts})

        term_counts = map_batches(
            sample,
            extract_features,
            "digest long, target double, term long, count long",
        )
        table = term_counts.toArrow().sort_by(
            [("term", "ascending"), ("digest", "ascending")]
        )
        digests, target_values, term_ids, counts = (
            column.to_numpy() for column in table.columns
        )
        bounds = np.searchsorted(term_ids, np.arange(len(terms)))
        _, *rows = np.split(np.unique(digests, return_inverse=True)[1], bounds)
        log_lengths, *values = np.split(np.log1p(counts), bounds)
        columns = dict(zip(zip(prefix_lengths, terms), zip(rows, values)))
        return cls(target_values[term_ids < 0], log_lengths, columns)

    def lexicon(self, prefix_len: int) -> list[tuple[int, str]]:
        """Select the high-precision terms of one prefix length, skipping redundant ones."""
        prior = self.targets.sum() / (len(self.targets) + 1)
        coverage = 0 * self.targets
        selected = []
        for term, (rows, _) in self.columns.items():
            if (
                term[0] == prefix_len
                and self.targets[rows] @ (coverage[rows] < LEXICON_COVER) >= 0.5
            ):
                if self.targets[rows].sum() + prior > LEXICON_PRECISION * (
                    len(rows) + 1
                ):
                    coverage[rows] += 1
                    selected.append(term)
        return selected

    def fit(self, prefix_lengths: Collection[int] = TERM_PREFIX_LENGTHS) -> TermModel:
        """Fit by penalised coordinate descent, with term weights >= 0 and the length weight <= 0.

        Terms in a lexicon share a group weight in addition to their own, so that a rare term is not
        left at zero because more frequent terms happen to explain its texts.
        """
        groups = [
            *map(self.lexicon, prefix_lengths),
            *([t] for t in self.columns if t[0] in prefix_lengths),
        ]
        features = list(map(self._added, groups))
        weights = np.zeros(len(groups))
        bias = max_bias = math.log(MAX_BASE_SCORE / (1 - MAX_BASE_SCORE))
        margins = np.full(len(self.targets), bias)
        length_weight = 0.0
        all_rows = np.arange(len(margins))
        ones = np.ones(len(margins))

        def apply_newton_step(
            rows: np.ndarray,
            values: np.ndarray,
            penalty_grad: float,
            min_step: float,
            max_step: float,
        ) -> float:
            probs = sigmoid(margins[rows])
            gradient = values @ (self.targets[rows] - probs) - penalty_grad
            newton_step = float(gradient / (values**2 @ (probs - probs**2) + SHRINKAGE))
            delta = max(min_step, -1, min(newton_step, max_step, 1))
            margins[rows] += delta * values
            return delta

        for sweep in range(_SWEEPS):
            # Zero weights rarely become active again, so only revisit them every tenth sweep.
            for feature_idx in np.flatnonzero((weights > 0) | (sweep % 10 == 0)):
                penalty_grad = SPARSITY + SHRINKAGE * weights[feature_idx]
                weights[feature_idx] += apply_newton_step(
                    *features[feature_idx], penalty_grad, -weights[feature_idx], 1
                )
            for _ in range(3):
                bias += apply_newton_step(all_rows, ones, 0, -1, max_bias - bias)
                step_bounds = -0.2, -length_weight
                length_weight += apply_newton_step(
                    all_rows, self.log_lengths, length_weight, *step_bounds
                )

        weights_by_prefix_len = defaultdict(Counter)
        for feature_idx in np.flatnonzero(weights):
            for prefix_len, term in groups[feature_idx]:
                weights_by_prefix_len[prefix_len][term] += float(weights[feature_idx])
        return TermModel(bias, length_weight, dict(weights_by_prefix_len))

    def _added(self, terms: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
        if len(terms) == 1:
            return self.columns[terms[0]]
        total = np.zeros(len(self.targets))
        for rows, values in map(self.columns.get, terms):
            total[rows] += values
        return np.flatnonzero(total), total[total > 0]
