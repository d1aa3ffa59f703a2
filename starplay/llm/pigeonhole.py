"""Exact Hamming distance self-join of 64-bit fingerprints, by the generalised pigeonhole principle.

Split the bits into partitions and assign each a threshold of at least -1, such that the sum of
``threshold + 1`` over all partitions is ``distance + 1``. Two fingerprints within the distance then
differ by no more than the threshold in at least one partition. This holds for any such allocation,
so each fingerprint uses the one with the lowest estimated cost. The estimates affect only
performance, never the result.

Based on Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starplay.llm.arrays import portions, concat_ranges
from starplay.llm.batches import Batches, map_batches, sum_over_batches
from starplay.llm.components import EDGE_SCHEMA, Edges, contract_edge_stream
from starplay.llm.tiles import join_cells

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

TILE_ROWS = 2_048

# Histograms cover this many bits of a partition; the remaining bits are assumed to be random.
_COUNTED_BITS = 16

_PAIRS_PER_BATCH = 2**19


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(
        fingerprints.astype("<u8")[:, None].view(np.uint8), 1, bitorder="little"
    )


def _project_bits(bits: np.ndarray, partition: list[int]) -> np.ndarray:
    return bits[:, partition].astype(np.int64) @ (1 << np.arange(len(partition)))


def _get_partition_widths(num_partitions: int) -> list[int]:
    return [len(partition) for partition in np.array_split(range(BITS), num_partitions)]


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    """Return the number of values within each Hamming radius from -1 to ``distance``."""
    return np.cumsum([0.0, *(math.comb(width, flips) for flips in range(distance + 1))])


def _build_flip_masks(width: int, threshold: int) -> np.ndarray:
    subsets = (
        bits
        for count in range(threshold + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in subsets], np.uint64
    ).astype(np.int64)


def group_bits(
    cooccurrence: np.ndarray, num_rows: int, widths: list[int]
) -> list[list[int]]:
    """Group correlated bits into the same partition, based on their co-occurrence counts.

    This concentrates skew in some partitions, which threshold allocation can then avoid probing.
    """
    means = np.diag(cooccurrence) / max(num_rows, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    covariances = cooccurrence / max(num_rows, 1) - np.outer(means, means)
    abs_corr = np.abs(covariances) / np.outer(stddevs, stddevs)
    unassigned, partitions = list(range(BITS)), []
    for width in widths:
        partition = []
        while len(partition) < width:
            partition.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, partition or unassigned)]
                    .sum(1)
                    .argmax()
                )
            )
        partitions.append(partition)
    return partitions


def estimate_costs(
    histogram: np.ndarray, width: int, distance: int, probe_cost: float
) -> np.ndarray:
    """Estimate the cost of each threshold from -1 to ``distance`` for every histogram bin."""
    values = np.arange(len(histogram))
    counts_by_distance = np.zeros((len(histogram), distance + 2))
    counts_by_distance[:, 1] = histogram
    for bit in range(width):
        if bit < _COUNTED_BITS:
            counts_by_distance[:, 1:] += counts_by_distance[values ^ 1 << bit, :-1]
        else:
            counts_by_distance[:, 1:] = (
                counts_by_distance[:, 1:] + counts_by_distance[:, :-1]
            ) / 2
    return counts_by_distance.cumsum(1) + probe_cost * _hamming_ball_sizes(
        width, distance
    )


def allocate_thresholds(costs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's cheapest thresholds (one row per partition) and their total cost.

    ``costs[partition][fingerprint, units]`` is the cost of threshold ``units - 1``. Dynamic
    programming tracks the minimum cost of allocating each number of units to the partitions so far.
    """
    num_rows, num_choices = costs[0].shape
    min_costs, allocations = costs[0], [
        np.broadcast_to(np.arange(num_choices), (num_rows, num_choices))
    ]
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(num_choices)
        ]
        min_costs = np.column_stack([option.min(1) for option in options])
        allocations.append(np.column_stack([option.argmin(1) for option in options]))
    remaining = np.full(num_rows, num_choices - 1)
    thresholds = []
    for allocation in reversed(allocations):
        units = allocation[np.arange(num_rows), remaining]
        thresholds.insert(0, units - 1)
        remaining = remaining - units
    return np.array(thresholds), min_costs[:, -1]


def choose_partition_count(num_rows: int, distance: int, probe_cost: float) -> int:
    """Choose the cheapest number of bit partitions. Larger inputs favour fewer, wider ones."""

    def estimate_total_cost(num_partitions: int) -> float:
        unit_costs = [
            (width, probe_cost + num_rows / 2**width)
            for width in _get_partition_widths(num_partitions)
        ]
        costs = [
            _hamming_ball_sizes(width, distance)[None] * unit_cost
            for width, unit_cost in unit_costs
        ]
        return allocate_thresholds(costs)[1].item()

    return min(range(1, distance + 2), key=estimate_total_cost)


@dataclass(frozen=True)
class PartitionScheme:
    """Bit partitions and their cost tables from ``estimate_costs``."""

    partitions: list[list[int]]
    costs: list[np.ndarray]

    @classmethod
    def fit(
        cls, df: DataFrame, distance: int, probe_cost: float = PROBE_COST
    ) -> PartitionScheme:
        """Fit a scheme from statistics over all fingerprints, which do not grow with the data."""
        if not 0 <= distance < BITS:
            raise ValueError(f"The distance must be at least 0 and less than {BITS}.")

        def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(np.float64)
            return (bits.T @ bits).ravel()

        num_rows, num_bins = df.count(), 2**_COUNTED_BITS
        widths = _get_partition_widths(
            choose_partition_count(num_rows, distance, probe_cost)
        )
        cooccurrence = sum_over_batches(df, count_cooccurrences, BITS * BITS).reshape(
            BITS, BITS
        )
        partitions = group_bits(cooccurrence, num_rows, widths)

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["fingerprint"].to_numpy())
            values = (
                _project_bits(bits, partition[:_COUNTED_BITS])
                for partition in partitions
            )
            return np.concatenate(
                [np.bincount(value, minlength=num_bins) for value in values]
            )

        histograms = sum_over_batches(df, count_values, len(widths) * num_bins).reshape(
            -1, num_bins
        )
        costs = [
            estimate_costs(histogram[: 2**width], width, distance, probe_cost)
            for histogram, width in zip(histograms, widths)
        ]
        return cls(partitions, costs)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints)
        bins = (
            _project_bits(bits, partition[:_COUNTED_BITS])
            for partition in self.partitions
        )
        return allocate_thresholds(
            [cost[value] for cost, value in zip(self.costs, bins)]
        )[0]

    def entries(self, batch: pa.RecordBatch) -> Batches:
        """Yield an index entry per row and partition, and probes for values within the threshold."""
        fingerprints = batch["fingerprint"].to_numpy()
        bits = unpack_bits(fingerprints)
        thresholds = self.thresholds(fingerprints)

        def build_entries(
            row_indices: np.ndarray,
            partition_idx: int,
            values: np.ndarray,
            is_probe: bool,
        ):
            num_rows = len(row_indices)
            columns = [
                np.full(num_rows, partition_idx, np.int32),
                values,
                np.full(num_rows, is_probe),
            ]
            names = ["id", "fingerprint", "partition", "value", "is_probe"]
            return pa.record_batch([*batch.take(row_indices).columns, *columns], names)

        for partition_idx, partition in enumerate(self.partitions):
            values = _project_bits(bits, partition)
            yield build_entries(np.arange(len(batch)), partition_idx, values, False)
            for threshold in np.setdiff1d(thresholds[partition_idx], [-1]):
                flip_masks = _build_flip_masks(len(partition), threshold)
                probe_rows = np.flatnonzero(thresholds[partition_idx] == threshold)
                num_chunks = len(probe_rows) * len(flip_masks) // _PAIRS_PER_BATCH + 1
                for chunk in np.array_split(probe_rows, num_chunks):
                    probe_values = (values[chunk, None] ^ flip_masks).ravel()
                    yield build_entries(
                        np.repeat(chunk, len(flip_masks)),
                        partition_idx,
                        probe_values,
                        True,
                    )


def find_hamming_edges(
    df: DataFrame,
    distance: int,
    probe_cost: float = PROBE_COST,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges that transitively connect ``id``s with ``fingerprint``s within ``distance``.

    Every matching pair is verified, but each task emits only a spanning forest of its matches,
    which preserves the connected components exactly.
    """
    df = df.select("id", "fingerprint")
    scheme = df.sparkSession.sparkContext.broadcast(
        PartitionScheme.fit(df, distance, probe_cost)
    )

    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            yield from scheme.value.entries(batch)

    def verify_candidates(
        batch: pa.RecordBatch,
        starts: np.ndarray,
        probe_starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[Edges]:
        ids = batch["id"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        probes = concat_ranges(probe_starts, ends - probe_starts)
        tile_idx = np.repeat(range(len(ends)), ends - probe_starts)
        candidate_counts = (probe_starts - starts)[tile_idx]
        for chunk in portions(candidate_counts, _PAIRS_PER_BATCH):
            probe_idx = np.repeat(probes[chunk], candidate_counts[chunk])
            member_idx = concat_ranges(starts[tile_idx[chunk]], candidate_counts[chunk])
            is_match = (
                np.bitwise_count(fingerprints[probe_idx] ^ fingerprints[member_idx])
                <= distance
            )
            # Each pair is found in both directions, so keep only one.
            is_match &= ids[probe_idx] > ids[member_idx]
            yield ids[probe_idx[is_match]], ids[member_idx[is_match]]

    entries = map_batches(
        df,
        generate_entries,
        "id long, fingerprint long, partition int, value long, is_probe boolean",
    )
    join_keys = ["partition", "value"]
    return join_cells(
        entries,
        join_keys,
        tile_rows,
        lambda *args: contract_edge_stream(verify_candidates(*args)),
        EDGE_SCHEMA,
    )
