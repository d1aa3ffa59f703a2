"""Test graph iteration, neighbour search and regression against dense NumPy implementations."""

from __future__ import annotations

import math
import random
from unittest.mock import Mock

import numpy as np
import pytest

from starplay.operators import graph, joins, ridge
from starplay.operators.graph import compute_hop_distances, propagate_values, page_rank
from starplay.operators.neighbours import (
    find_nearest_neighbours,
    find_points_within_radius,
)
from starplay.operators.ridge import fit_ridge
from tests.builders import make_df
from tests.support import assert_rows_equal, max_partition_rows


def test_propagation_with_hub_node_matches_matrix_multiplication(large):
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.2, (12, 12)) * (rng.random((12, 12)) < 0.2)
    weights[:, 0] = 0.1
    biases = rng.normal(0, 1, (12, 12)) * (weights != 0)
    edge_rows = [
        (s, t, weights[t, s], biases[t, s]) for t, s in np.argwhere(weights).tolist()
    ]
    edges_df = make_df(
        large, edge_rows, source="int", target="int", weight="double", bias="double"
    )
    values = np.zeros(12)
    for _ in range(7):
        values = biases.sum(axis=1) + weights @ values
    assert_rows_equal(propagate_values(edges_df, 7), enumerate(values.tolist()))


def test_page_rank_redistributes_dangling_node_scores_uniformly(spark):
    # Node 0 has no incoming edges, and node 4 has no outgoing edges.
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 2, 1),
        (2, 1, 5),
        (2, 4, 2),
        (3, 3, 1),
        (3, 4, 1),
    ]
    counts = np.zeros((5, 5))
    for source, target, count in edges:
        counts[source, target] = count
    counts[4] = 1
    scores = np.full(5, 0.2)
    for _ in range(3):
        scores = 0.1 / 5 + 0.9 * scores @ (counts / counts.sum(axis=1, keepdims=True))
    result_df = page_rank(
        make_df(spark, edges, source="int", target="int", count="bigint"), 3, 0.9
    )
    assert_rows_equal(result_df, enumerate(scores.tolist()))


@pytest.fixture(params=["spark", "large"])
def session(request):
    return request.getfixturevalue(request.param)


def spy_on(monkeypatch, target: object, name: str) -> Mock:
    spy = Mock(wraps=getattr(target, name))
    monkeypatch.setattr(target, name, spy)
    return spy


def test_hop_distances_use_shortest_path_and_checkpoint_only_frontiers(
    session, monkeypatch
):
    groups = ["ab", "ba", "bc", "cd", "de", "ae", "df", "xy", "dg", "dh"]
    rows = [(member, group) for group in groups for member in group]
    memberships_df = make_df(session, rows, member="string", group="string")
    sources_df = make_df(session, [("a",), ("a",), ("absent",)], member="string")
    expected = {"a": 0, "b": 1, "e": 1, "c": 2, "d": 2, "x": None, "y": None}
    checkpoint_spy = spy_on(monkeypatch, graph, "checkpoint")
    assert_rows_equal(
        compute_hop_distances(memberships_df, sources_df),
        (expected | dict.fromkeys("fgh", 3)).items(),
    )
    assert [call.args[0].columns for call in checkpoint_spy.call_args_list[-5:]] == [
        ["member"]
    ] * 5


def make_skewed_points():
    rng = random.Random(2)
    dense_points = [
        (0.5 + rng.gauss(0, 1e-3), 0.25 + rng.gauss(0, 1e-3)) for _ in range(60)
    ]
    sparse_points = [(rng.random(), rng.random()) for _ in range(40)]
    return [*dense_points, *[(0.75, 0.75)] * 50, *sparse_points, (0.0, 0.0)]


@pytest.mark.parametrize(
    "places", [make_skewed_points(), [(0.1, 0.1), (0.9, 0.9)], [(0, 0)]]
)
def test_nearest_neighbours_are_exact(large, places):
    rows = [(point_id, *point) for point_id, point in enumerate(places)]
    expected = []
    for point_id, point in enumerate(places):
        neighbours = sorted(
            (math.dist(point, other), n)
            for n, other in enumerate(places)
            if n != point_id
        )
        expected += [
            (point_id, rank, n, distance)
            for rank, (distance, n) in enumerate(neighbours[:3], 1)
        ]
    points_df = make_df(large, rows, id="int", x="double", y="double")
    assert_rows_equal(find_nearest_neighbours(points_df, 3), expected)


def test_radius_search_avoids_partition_skew_when_outlier_matches_all_points(session):
    points_df = session.range(400, numPartitions=16).selectExpr(
        "id", "id / 1e6 AS x", "0d AS y"
    )
    query_df = session.sql("SELECT 0.9d AS x, 0.9d AS y, 0 AS level, 1.3d AS radius")
    pairs_df = find_points_within_radius(points_df, query_df)
    assert pairs_df.count() == 400 and max_partition_rows(pairs_df) < 200


def test_ridge_solves_normal_equations_and_selects_join_strategy_once(
    session, monkeypatch
):
    rng = np.random.default_rng(4)
    matrix = rng.choice([-1.0, 0, 0, 1.0], (40, 5))
    weights = rng.random(40)
    targets = rng.normal(0, 3, 40)
    entries = [
        (row, column, matrix[row, column], weights[row], weights[row] * targets[row])
        for row, column in np.argwhere(matrix).tolist()
    ]
    column_types = dict.fromkeys(["value", "weight", "outcome"], "double")
    design_df = make_df(
        session, entries, observation="int", feature="int", **column_types
    )
    gram = matrix.T @ (weights[:, None] * matrix) + 2 * np.eye(5)
    expected = np.linalg.solve(gram, matrix.T @ (weights * targets))
    join_spies = spy_on(monkeypatch, joins, "measured_bytes"), spy_on(
        monkeypatch, joins.HotKeys, "find"
    )
    coefficients = dict(fit_ridge(design_df, penalty=2, tolerance=1e-7).collect())
    assert [coefficients[feature] for feature in range(5)] == pytest.approx(
        expected, abs=1e-6
    )
    assert sum(spy.call_count for spy in join_spies) == 1


def test_ridge_iterates_while_residual_decreases_and_raises_on_stall(
    spark, monkeypatch
):
    design_df = spark.sql(
        "SELECT 1 observation, 1 feature, 1d value, 1d weight, 1d outcome"
    )
    slow_step = Mock(side_effect=lambda entries, state, penalty: (state, 0.99))
    monkeypatch.setattr(ridge, "_step", slow_step)
    fit_ridge(design_df, penalty=1, tolerance=1e-4)
    assert 0.99**slow_step.call_count <= 1e-8
    monkeypatch.setattr(ridge, "_step", lambda entries, state, penalty: (state, 1.0))
    with pytest.raises(ridge.NotConvergedError):
        fit_ridge(design_df, penalty=1)
