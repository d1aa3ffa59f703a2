"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starplay.llm.packing import assemble_sequences, chunk_documents, pack
from starplay.llm.packing_plan import SumIndex, pack_best_fit, plan_packing
from tests.builders import make_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    listed,
    generate_text,
)
from tests.support import assert_rows_equal, max_partition_rows

LENGTHS = st.lists(st.integers(1, 24), min_size=1, max_size=14)


def sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of bins used by best-fit decreasing, placing one chunk at a time."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


@settings(deadline=None, database=None, derandomize=True)
@given(LENGTHS, st.integers(0, 3))
def test_sum_index_finds_complement_iff_one_exists(lengths, size):
    first, *others = lengths
    found = SumIndex(Counter(lengths), 24).complete(first, 24, size)
    assert bool(found) == any(
        first + sum(rest) == 24 for rest in combinations(others, size)
    )
    assert not found or (sum(found) == 24 and Counter(found) <= Counter(lengths))


@settings(deadline=None, database=None, derandomize=True)
@given(LENGTHS, st.integers(1, 5))
def test_plan_assigns_every_chunk_and_is_no_worse_than_best_fit(lengths, copies):
    histogram = Counter(lengths * copies)
    patterns = plan_packing(histogram, 24)
    assert (
        sum((Counter(p.lengths * p.sequences) for p in patterns), Counter())
        == histogram
    )
    assert all(sum(pattern.lengths) <= 24 for pattern in patterns)
    assert sequences(patterns) <= sequences(pack_best_fit(histogram, 24))
    assert sequences(pack_best_fit(histogram, 24)) == reference_best_fit_decreasing(
        lengths * copies, 24
    )


@pytest.mark.parametrize("lengths, capacity", [([4, 3, 3], 10), ([7, 5, 4, 4], 20)])
def test_exact_pairs_and_triples_beat_best_fit_at_scale(lengths, capacity):
    histogram = {length: count * 10**12 for length, count in Counter(lengths).items()}
    assert (
        sequences(plan_packing(histogram, capacity))
        == 10**12
        < sequences(pack_best_fit(histogram, capacity))
    )


def test_sequence_count_is_near_lower_bound_for_large_input():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 1_024 + 1 for _ in range(50_000)]
    assert (
        sequences(plan_packing(Counter(lengths), 1_024)) < 1.001 * sum(lengths) / 1_024
    )


def test_packs_every_document_and_splits_only_long_ones(large):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + n, generate_text(n, n)) for n in range(60)]
        + [(200, " a" * 127)]
    )
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(text) + [2]
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        bounds = enumerate(zip(starts, [*starts[1:], len(ids)]))
        expected += [
            (doc_id, n, start, end - start, ids[start:end])
            for n, (start, end) in bounds
        ]
    packed_df = pack(chunk_documents(documents(large, rows), 64), 64)
    chunks = packed_df.collect()
    assert_rows_equal([(*chunk[:4], listed(chunk.ids)) for chunk in chunks], expected)

    assembled = {
        row.sequence_id: listed(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(assembled) == list(range(len(assembled)))
        and max(map(len, assembled.values())) == 64
    )
    assert all(
        assembled[c.sequence_id][c.offset :][: c.length] == listed(c.ids)
        for c in chunks
    )
    assert len({(c.sequence_id, c.offset) for c in chunks}) == len(chunks)
    assert len(assembled) <= reference_best_fit_decreasing(
        [chunk.length for chunk in chunks], 64
    )


def test_invalid_lengths_are_unassigned_and_other_columns_are_preserved(spark):
    rows = [(length, "kept", "old") for length in (None, 0, 11, 5, 5)]
    chunks_df = make_df(spark, rows, length="int", rank="string", offset="string")
    assignments = [(None, None)] * 3 + [(0, 0), (0, 5)]
    assert_rows_equal(
        pack(chunks_df, 10),
        [(*row[:2], *assignment) for row, assignment in zip(rows, assignments)],
    )


def test_hot_length_is_split_across_partitions(large):
    chunks_df = large.range(4_000, numPartitions=40).select(F.lit(8).alias("length"))
    assert max_partition_rows(pack(chunks_df, 8)) < 1_500


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack(chunk_documents(documents(spark, [])))).collect() == []
    )
