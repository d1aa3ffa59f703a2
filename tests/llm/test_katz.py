"""Tests for the sharded language model against a dictionary-based Katz backoff reference."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import pytest

from starplay.llm import katz
from starplay.llm.backoff import compute_good_turing_discounts
from starplay.llm.katz import KatzModel
from starplay.llm.ngrams import ngram_dtype
from starplay.llm.packets import decompress
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    deduplicate_texts_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, stored

END_TOKEN = b""


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = (
        [END_TOKEN] * (order - 1) + (text or "").encode().lower().split() + [END_TOKEN]
    )
    return list(zip(*(tokens[shift:] for shift in range(order))))


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = []
        for length in range(1, order + 1):
            counts = Counter(gram for text in texts for gram in ngrams(text, length))
            count_of_counts = Counter(counts.values())
            self.discounts.append(
                compute_good_turing_discounts(
                    [count_of_counts[count] for count in range(1, 7)]
                )
            )
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
        count_of_counts = Counter(self.followers[()].values())
        self.unseen = max(
            1,
            count_of_counts[1]
            * (count_of_counts[1] - 1)
            // (2 * count_of_counts[2] + 2),
        )
        self.distribution = cache(self.distribution)

    def distribution(self, context: tuple) -> tuple[dict, float]:
        """Return the probabilities of the words observed after a context, and its backoff weight."""
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted_counts = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        backoff_weight = (1 - sum(discounted_counts.values()) / total) / (
            1 - lower_order_mass
        )
        return {
            word: mass / total for word, mass in discounted_counts.items()
        }, backoff_weight

    def probability(self, context: tuple, word: bytes) -> float:
        probabilities, backoff_weight = self.distribution(context)
        if word in probabilities:
            return probabilities[word]
        return backoff_weight * (
            self.probability(context[1:], word) if context else 1 / self.unseen
        )

    def row(self, doc_id: int, text: str) -> tuple:
        unigram_counts = self.followers[()]
        grams = ngrams(text, self.order)
        smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        unigram_log_prob = sum(
            math.log10((unigram_counts[gram[-1]] + 0.1) / smoothed_total)
            for gram in grams
        )
        log_prob = sum(
            math.log10(self.probability(gram[:-1], gram[-1])) for gram in grams
        )
        return (
            doc_id,
            len(grams),
            sum(gram[-1] in unigram_counts for gram in grams),
            unigram_log_prob,
            log_prob,
        )


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = [1_000, 300, 150, 90, 60, 42]
    discounts = compute_good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
    assert sum(
        n * r * (1 - discounts[r]) for r, n in enumerate(count_of_counts, 1)
    ) == pytest.approx(1_000)
    assert (
        compute_good_turing_discounts([0] * 6)
        == compute_good_turing_discounts([1, 9, 0, 0, 0, 0])
        == [1] * 7
    )


@pytest.mark.parametrize("order, shard, common", [(2, 1_500_000, 2**20), (3, 300, 50)])
def test_scores_match_reference_model(large, tmp_path, order, shard, common):
    training_rows = [
        (100 + n, generate_text(100 + n, 5 * n, 3_000)) for n in range(50)
    ] + EDGE_CASE_ROWS[:5] * 2
    scoring_rows = EDGE_CASE_ROWS + training_rows[:20]
    KatzModel.fit(documents(large, training_rows), tmp_path, order, shard, common)
    reference = ReferenceKatzModel([text for _, text in training_rows], order)
    assert_rows_equal(
        KatzModel.load(large, tmp_path).score(documents(large, scoring_rows)),
        [
            reference.row(*document)
            for document in deduplicate_texts_by_id(scoring_rows).items()
        ],
    )
    for context in [*list(reference.followers)[::40], (b"unseen",) * (order - 1)]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in reference.followers[()]
        )
        oov_mass = reference.unseen * reference.probability(context, b"?")
        assert in_vocab_mass + oov_mass == pytest.approx(1, abs=1e-12)


def test_hot_context_is_split_across_shards(spark, tmp_path):
    rows = [(n, f"the {n}") for n in range(3_000)]
    KatzModel.fit(documents(spark, rows), tmp_path, tokens_per_shard=500)
    bigrams_df = stored(spark, tmp_path, "ngrams_2").selectExpr(
        "route", "frequencies[0] AS seen_once"
    )
    shard_sizes = [
        size for _, size in bigrams_df.groupBy("route").sum("seen_once").collect()
    ]
    assert sum(shard_sizes) == 6_000 and max(shard_sizes) < 500


def test_hot_oov_word_is_salted_across_scoring_tasks(spark, monkeypatch):
    # AQE would otherwise coalesce these small partitions back together.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    training_texts = [generate_text(n, 100) for n in range(20)]
    model = KatzModel.fit(
        documents(spark, enumerate(training_texts)), tokens_per_shard=100
    )
    map_batches_spy = Mock(wraps=katz.map_batches)
    monkeypatch.setattr(katz, "map_batches", map_batches_spy)
    rows = [(n, f"unheard {generate_text(n, 1)}") for n in range(3_000)]
    reference = ReferenceKatzModel(training_texts, 2)
    assert_rows_equal(
        model.score(documents(spark, rows)), [reference.row(*row) for row in rows]
    )

    lookup_dfs = [
        call.args[0]
        for call in map_batches_spy.call_args_list
        if "holds" in call.args[0].columns
    ]
    assert len(lookup_dfs) == 2
    for lookup_df in lookup_dfs:
        tokens_per_key = Counter()
        for route, salt, _, payload in lookup_df.filter(
            lookup_df.holds == katz._TOKENS
        ).collect():
            tokens_per_key[route, salt] += len(decompress(payload, ngram_dtype(2)))
        assert tokens_per_key.total() >= 3_000 and max(tokens_per_key.values()) < 2_500


@pytest.mark.parametrize("texts", [[], ["a b"] * 10])
def test_scores_every_text_with_empty_or_undiscounted_training_data(spark, texts):
    model = KatzModel.fit(documents(spark, enumerate(texts)))
    rows = [(1, "a b"), (2, "b c"), (3, "")]
    assert_rows_equal(
        model.score(documents(spark, rows)),
        [ReferenceKatzModel(texts, 2).row(*r) for r in rows],
    )
    assert model.score(documents(spark, [])).collect() == []
