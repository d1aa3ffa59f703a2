"""Iterative graph algorithms on DataFrames: message passing and breadth-first search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starplay.operators.combine import union_all
from starplay.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys, explode_salts
from starplay.operators.joins import look_up, repeated_look_up
from starplay.session import checkpoint, kept_in_place

STEPS_PER_CHECKPOINT = 5


def _with_salted_hubs(edges: DataFrame) -> DataFrame:
    """Add a ``salt`` for each edge's source, and its target's ``SALT_BUCKETS_COLUMN``."""
    hubs = HotKeys.find(edges, ["source"])
    salt = F.pmod(F.xxhash64("target"), SALT_BUCKETS_COLUMN)
    if hubs is None:
        return edges.withColumn(SALT_BUCKETS_COLUMN, F.lit(1)).withColumn("salt", salt)
    return hubs.mark(
        hubs.mark(edges).withColumn("salt", salt).drop(SALT_BUCKETS_COLUMN), ["target"]
    )


def _step(edges: DataFrame, values: DataFrame | None) -> DataFrame:
    """Compute the next ``value`` of each target ``node`` from ``values`` (all zeros if None)."""
    messages = edges.withColumn("value", F.lit(0.0))
    if values is not None:
        salted = values.select(
            F.col("node").alias("source"), "value", explode_salts().alias("salt")
        )
        messages = edges.join(salted.hint("shuffle_hash"), ["source", "salt"])
    total = F.sum(F.col("bias") + F.col("weight") * F.col("value"))
    return messages.groupBy(F.col("target").alias("node"), SALT_BUCKETS_COLUMN).agg(
        total.alias("value")
    )


def propagate_values(
    edges: DataFrame, steps: int, turns: Sequence[Column] = ()
) -> DataFrame:
    """Propagate node values along edges with ``source``, ``target``, ``weight`` and ``bias``.

    Values start at zero. Each step sets a target to the sum of ``bias + weight * source value``, so
    every source must also be a target. ``turns`` optionally lists edge filters to cycle through,
    one per step. Returns ``node`` and ``value`` for the last step's targets.

    Edges are partitioned once and reused; only values are shuffled. A hub's edges are salted and
    its value is replicated to each salt bucket, which avoids a straggler task in every step.
    """
    values = None
    with kept_in_place(
        _with_salted_hubs(checkpoint(edges)), "source", "salt"
    ) as partitioned:
        for step in range(1, steps + 1):
            active_edges = (
                partitioned.filter(turns[(step - 1) % len(turns)])
                if turns
                else partitioned
            )
            values = _step(active_edges, values)
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                values = checkpoint(values)
    return values.select("node", "value")


def page_rank(links: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``source``, ``target`` and ``count`` rows.

    Links are weighted by count, and scores sum to 1. Teleport and dangling-node mass is distributed
    uniformly. A virtual node holds that uniform share, so each score is the node's value plus the
    virtual node's, and no step has to wait for a global aggregate.
    """
    totals = links.groupBy("source").agg(F.sum("count").alias("total"))
    weight = damping * F.col("count") / F.col("total")
    weighted = look_up(links, totals, "source").withColumn("weight", weight)
    endpoints = weighted.unpivot("weight", ["source", "target"], "end", "node")
    nodes = checkpoint(
        endpoints.groupBy("node").agg(
            F.sum(F.when(F.col("end") == "target", F.col("weight")).otherwise(0)).alias(
                "inflow"
            ),
            F.max(F.when(F.col("end") == "source", damping).otherwise(0)).alias(
                "outflow"
            ),
        )
    )
    num_nodes, outflow = nodes.agg(F.count("*"), F.sum("outflow")).first()
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))

    def wrap_id(identifier: Column) -> Column:
        return F.struct(identifier.alias("id"))

    node = wrap_id(F.col("node"))
    virtual_node = wrap_id(F.lit(None).cast(nodes.schema["node"].dataType))
    edge_dfs = [
        weighted.select(
            wrap_id(F.col("source")), wrap_id(F.col("target")), "weight", F.lit(0.0)
        ),
        nodes.select(virtual_node, node, "inflow", F.lit(0.0)),
        nodes.select(node, virtual_node, -F.col("outflow") / num_nodes, F.lit(0.0)),
        nodes.sparkSession.range(1).select(
            virtual_node,
            virtual_node,
            F.lit(-outflow / num_nodes),
            F.lit(1 / num_nodes),
        ),
    ]
    edges = union_all(df.toDF("source", "target", "weight", "bias") for df in edge_dfs)
    # The first step only initializes the uniform distribution.
    values = propagate_values(edges, steps + 1).select(
        F.col("node.id").alias("node"), "value"
    )
    uniform_share = values.filter(F.col("node").isNull()).first().value
    return values.dropna().select(
        "node", (F.col("value") + uniform_share).alias("score")
    )


def deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Deduplicate groups by member set, using a 128-bit hash to avoid collecting member lists."""
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in range(2))
    group_hashes = memberships.groupBy("group").agg(F.array(*digests).alias("members"))
    unique_groups = (
        group_hashes.groupBy("members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    return look_up(memberships, checkpoint(unique_groups), "group", "left_semi")


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from ``sources`` to each ``member``; null if unreachable.

    Members of the same ``group`` are one hop apart. The breadth-first search traverses groups, so
    member pairs are never materialized. Memberships are not reshuffled between levels, and each
    level stores only its frontier.
    """
    edges = checkpoint(deduplicate_groups(checkpoint(memberships.distinct())))
    members, groups = (edges.select(name).distinct() for name in ("member", "group"))
    levels = [checkpoint(members.join(sources.distinct(), "member", "left_semi"))]
    with (
        repeated_look_up(edges, members, "member", "group") as join_on_member,
        repeated_look_up(edges, groups, "group", "member") as join_on_group,
    ):
        while not levels[-1].isEmpty():
            neighbours = join_on_group(
                join_on_member(levels[-1]).select("group").distinct()
            ).select("member")
            # A neighbour of the frontier is unvisited unless it is in one of the last two levels.
            visited = union_all(levels[-2:])
            levels.append(
                checkpoint(neighbours.distinct().join(visited, "member", "left_anti"))
            )
    visited = union_all(
        level.withColumn("hops", F.lit(hops)) for hops, level in enumerate(levels)
    )
    return members.join(visited, "member", "left")
