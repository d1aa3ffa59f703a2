"""Tests for the SimHash and embedding similarity joins and their shared steps against brute force."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from starplay.llm import embedding_dedup, pigeonhole, simhash
from starplay.llm.components import find_connected_components, contract_edge_stream
from starplay.llm.embedding_dedup import (
    best_share,
    find_candidate_cells,
    find_near_duplicate_vectors,
)
from starplay.llm.tiles import join_cells
from starplay.session import ROWS_PER_TASK
from tests.builders import make_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    deduplicate_texts_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal


@pytest.fixture
def large(large):
    large.conf.set(ROWS_PER_TASK, "60")
    return large


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 4]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: dict[int, int], distance: int
) -> list[tuple]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]


def make_skewed_fingerprints() -> dict[int, int]:
    """Generate chains of near-duplicate fingerprints; half start from the same low 30 bits."""
    rng, values = random.Random(4), []
    for chain_index in range(80):
        value = rng.getrandbits(64) & ~((chain_index % 2 << 30) - chain_index % 2)
        for _ in range(4):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
            values.append(value - 2**63)
    return dict(enumerate(rng.sample(values, len(values))))


def test_connected_components_handle_long_chains_and_hubs_across_partitions(large):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, n) for n in range(200, 300)),
        (400, 401),
        (7, 7),
    ]
    edges_df = make_df(large, edges, node="bigint", parent="bigint").repartition(6)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        find_connected_components(edges_df),
        [row for row in expected.items() if row[0] != row[1]],
    )


def test_edge_contraction_in_small_batches_preserves_connectivity():
    edge_batches = np.random.default_rng(2).integers(0, 300, (25, 2, 10))
    contracted_edges = [
        tuple(row.values())
        for batch in contract_edge_stream(edge_batches, 30)
        for row in batch.to_pylist()
    ]
    all_edges = edge_batches.transpose(0, 2, 1).reshape(-1, 2).tolist()
    assert reference_connected_components(
        range(300), contracted_edges
    ) == reference_connected_components(range(300), all_edges)


def test_large_cell_is_split_into_tiles_covering_each_pair_once(large):
    def count_tile_rows(batch, starts, probe_starts, ends):
        yield pa.record_batch(
            {"members": probe_starts - starts, "probes": ends - probe_starts}
        )

    df = large.range(1_010).selectExpr(
        "id", "id DIV 1000 AS cell", "id % 5 < 2 AS is_probe"
    )
    tiles = join_cells(
        df, ["cell"], 50, count_tile_rows, "members long, probes long"
    ).collect()
    assert sum(members * probes for members, probes in tiles) == 600 * 400 + 6 * 4
    assert max(map(max, tiles)) < 100


def test_allocate_thresholds_minimises_cost():
    costs = list(np.random.default_rng(3).random((3, 20, 6)).cumsum(2))
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    allocations = [units for units in product(range(6), repeat=3) if sum(units) == 5]
    for row in range(20):
        totals = {
            units: sum(cost[row, n] for cost, n in zip(costs, units))
            for units in allocations
        }
        assert (
            min_costs[row]
            == totals[tuple(thresholds[:, row] + 1)]
            == min(totals.values())
        )


def test_candidate_estimates_are_exact_for_narrow_partitions():
    values = np.random.default_rng(4).integers(0, 64, 500)
    costs = pigeonhole.estimate_costs(
        np.bincount(values, minlength=64), 6, 2, probe_cost=0
    )
    assert costs[9].tolist() == [
        (np.bitwise_count(values ^ 9) <= t).sum() for t in range(-1, 3)
    ]


def test_correlated_bits_share_a_partition():
    bits = np.tile(np.random.default_rng(5).integers(0, 2, (500, 4)), 16)
    partitions = pigeonhole.group_bits(bits.T @ bits, 500, [16] * 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


@pytest.mark.parametrize(
    "distance, probe_cost", [(4, 1), (4, 1e-4), (4, 1e-7), (0, 100)]
)
def test_hamming_join_components_match_brute_force_for_any_thresholds(
    spark, distance, probe_cost
):
    fingerprints = make_skewed_fingerprints()
    fingerprints[-1] = fingerprints[0]
    fingerprints_df = make_df(
        spark, fingerprints.items(), id="bigint", fingerprint="bigint"
    )
    edges = pigeonhole.find_hamming_edges(
        fingerprints_df, distance, probe_cost, tile_rows=16
    ).collect()
    expected = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected


def test_fingerprints_skip_probing_skewed_partition(spark):
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = make_df(
        spark, fingerprints.items(), id="bigint", fingerprint="bigint"
    )
    thresholds = pigeonhole.PartitionScheme.fit(fingerprints_df, 4, 1).thresholds(
        np.array([*fingerprints.values()])
    )
    assert set((thresholds + 1).sum(0)) == {5} and {-1, 0, 1} <= set(thresholds.ravel())


def test_simhash_groups_match_brute_force(large):
    edited_rows = [
        (100 + n, f"{generate_text(n % 3, 600)} {generate_text(n, n // 3)}".upper())
        for n in range(45)
    ]
    docs = documents(large, EDGE_CASE_ROWS + edited_rows)
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in deduplicate_texts_by_id(
            EDGE_CASE_ROWS + edited_rows
        ).items()
    }
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values())) - 10
    assert_rows_equal(
        [
            (doc_id, value % 2**64, group_id)
            for doc_id, value, group_id in simhash.find_near_duplicate_groups(
                docs
            ).collect()
        ],
        [
            (doc_id, fingerprints[doc_id], component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "extra") for doc_id in set(component_ids.values())],
    )


def unit_vectors(count: int, dim: int) -> np.ndarray:
    points = np.random.default_rng(7).normal(size=(count, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def vectors(spark, rows):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "space", "size"], F.lit("extra")
    )
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


@pytest.mark.parametrize("pivots, share", [(None, None), (80, None), (80, 0.5)])
def test_near_duplicate_vectors_match_brute_force(large, monkeypatch, pivots, share):
    if share:
        monkeypatch.setattr(embedding_dedup, "best_share", lambda *_: share)
    rng = np.random.default_rng(6)
    points = np.vstack(
        [rng.normal(size=(240, 4)), rng.normal(5, 0.1, (60, 4)), np.ones((60, 4))]
    )
    labels = np.arange(360) % 3
    unit_points = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_points @ unit_points.T >= 0.93) & (labels == labels[:, None])
    component_ids = reference_connected_components(
        range(360), np.argwhere(adjacency).tolist()
    )
    vectors_df = vectors(large, zip(range(360), points.tolist(), labels.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(vectors_df, pivots=pivots, tile_rows=16),
        [
            (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
            for n in range(360)
        ],
    )


def test_only_vectors_near_cell_boundary_are_replicated():
    angles = np.radians([0, 40, 90, 180])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    home_cells, probe_mask = find_candidate_cells(points, points[[0, 2, 3]], radius=0.1)
    assert home_cells.tolist() == [0, 0, 1, 2]
    assert [np.flatnonzero(row).tolist() for row in probe_mask] == [
        [0],
        [0, 1],
        [1],
        [2],
    ]


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_candidate_cells_cover_every_pair_within_radius(share):
    points = unit_vectors(2_000, 5)
    home_cells, probe_mask = find_candidate_cells(points, points[:200], 0.4, share)
    left, right = np.nonzero(points @ points.T >= 1 - 0.4**2 / 2)
    assert (
        home_cells[left] != home_cells[right]
    ).sum() > 1_000 and probe_mask.mean() < 0.2
    assert (
        probe_mask[left, home_cells[right]] | probe_mask[right, home_cells[left]]
    ).all()


def test_many_pivots_prune_most_cells_for_uniform_vectors():
    points = unit_vectors(2_200, 64)
    radius = math.sqrt(2 - 2 * 0.93)
    assert [best_share(points[:count], radius) for count in (1, 2_000)] == [1.0, 0.5]
    assert (
        find_candidate_cells(points[2_000:], points[:2_000], radius, 0.5)[1].mean()
        < 0.15
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    singleton_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
    ]
    duplicate_rows = [
        (30, [1, 1], 1),
        (31, [1e200, 1e200], 1),
        (32, [1e-200, 1e-200], 1),
    ]
    # The cosine similarity of this pair is exactly 0.93.
    threshold_rows = [(40, [1, 0, 0, 0, 0], 1), (41, [93, 35, 11, 2, 1], 1)]
    ignored_rows = [(None, [1, 1], 1), (30, [1, 1], 1), (31, None, 1)]
    assert_rows_equal(
        find_near_duplicate_vectors(
            vectors(
                spark, singleton_rows + duplicate_rows + threshold_rows + ignored_rows
            )
        ),
        [(n, 0, n, True) for n, *_ in singleton_rows]
        + [(n, 2, 30, n == 30) for n, *_ in duplicate_rows]
        + [(n, 1, 40, n == 40) for n, *_ in threshold_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
