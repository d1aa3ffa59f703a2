"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.batches import Batches, map_batches
from starplay.operators.joins import look_up
from starplay.session import checkpoint, rows_per_task

EDGE_SCHEMA = "node long, parent long"

Edges = tuple[np.ndarray, np.ndarray]


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> Edges:
    """Return a spanning forest linking each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    (src, dst), root = np.split(endpoints, 2), np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def contract_edge_stream(
    edge_chunks: Iterable[Edges], buffer_size: int = 2**20
) -> Batches:
    """Contract a stream of edges to stars, buffering about ``buffer_size`` edges at a time."""
    buffer, num_buffered = [], 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        num_buffered += len(chunk[0])
        if num_buffered >= buffer_size:
            buffer = [contract_to_stars(*map(np.concatenate, zip(*buffer)))]
            num_buffered = len(buffer[0][0])
            if 2 * num_buffered >= buffer_size:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                num_buffered = 0
    if buffer:
        yield pa.record_batch(
            list(contract_to_stars(*map(np.concatenate, zip(*buffer)))),
            ["node", "parent"],
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the minimum reachable node) for each non-root node.

    Each iteration contracts edges within bounded-size tasks, hooks all parents of a node to its
    minimum parent, and applies pointer jumping. Iterations are checkpointed, and their number is
    logarithmic in the longest path. Edges are never grouped by parent, which avoids skew from
    nodes with many children.
    """
    partition_size = rows_per_task(edges.sparkSession)

    def contract_partition(batches: Batches) -> Batches:
        return contract_edge_stream(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    while True:
        edges = checkpoint(edges)
        num_partitions = max(1, math.ceil(edges.count() / partition_size))
        edges = checkpoint(
            map_batches(edges.coalesce(num_partitions), contract_partition, EDGE_SCHEMA)
        )
        parent_bounds = F.min("parent").alias("least"), F.max("parent").alias("most")
        parents = checkpoint(edges.groupBy("node").agg(*parent_bounds))
        grandparents = parents.select(
            F.col("node").alias("least"), F.col("least").alias("above")
        )
        ancestors = look_up(parents, grandparents, "least", "left")
        if ancestors.filter("least < most OR above IS NOT NULL").count() == 0:
            return parents.select(
                F.col("node").alias("id"), F.col("least").alias("component_id")
            )
        targets = checkpoint(
            ancestors.select("node", F.coalesce("above", "least").alias("target"))
        )
        endpoints = F.explode(F.array("node", "parent")).alias("node")
        reparented = look_up(edges, targets, "node").select(
            endpoints, F.col("target").alias("parent")
        )
        edges = reparented.filter("node != parent").distinct()
