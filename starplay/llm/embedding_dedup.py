"""Near-duplicate detection for embeddings, using an exact range join over Voronoi cells.

On the unit sphere, a cosine similarity of at least ``t`` means a distance of at most
``r = sqrt(2 - 2t)``. Each vector is assigned to the cell of its nearest pivot, its home cell. If a
matching pair spans two cells, the segment between the vectors crosses the cell boundary, so by the
triangle inequality their distances to the boundary sum to at most ``r``. For any split of ``r``
between the two cells, at least one vector therefore lies within its cell's share, and only such
vectors probe the other cell. Each cell is then joined with its probes independently.

Smaller cells prune more pairs, but each vector has to probe more of them. To limit replication,
cells are shuffled in blocks, and a vector is sent only once to each block with a cell it probes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starplay.llm.arrays import (
    flatten_strings,
    from_flat_buffer,
    lengths_to_offsets,
    portions,
)
from starplay.llm.batches import Batches, map_batches
from starplay.llm.components import (
    Edges,
    find_connected_components,
    contract_edge_stream,
)
from starplay.llm.corpus import sample_by_hash, deduplicate_by_id
from starplay.llm.tiles import join_cells
from starplay.operators.joins import look_up
from starplay.session import checkpoint

THRESHOLD = 0.93

# Pivots are broadcast to every executor. Fewer pivots mean larger cells, but no missed matches.
MAX_PIVOTS = 8_192

# Approximate limits on the number of vectors and total vector components on each side of a tile.
TILE_ROWS = 16_384
TILE_COMPONENTS = 2**21

_PAIRS_PER_BATCH = 2**20
_TRIAL_POINTS = 128

_MATCH_COLUMNS = ["id", "links", "parent"]

# Tolerance for floating-point error in the triangle inequality distances.
_EPSILON = 1e-6


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a matrix, along with its row norms.

    Each row is scaled by a power of two so that squaring cannot overflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(1))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(vectors)
    return matrix / norms[:, None]


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float, radius_share: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of cells to probe, including the home cell.

    For each pair of cells, the lower-indexed one gets the fraction ``radius_share`` of the radius
    and the other gets the remainder.
    """
    cosines = points @ pivots.T
    home_cells = cosines.argmax(1)
    probe_radii = radius * np.where(
        np.arange(len(pivots)) > home_cells[:, None], radius_share, 1 - radius_share
    )
    # The cell boundary is the hyperplane that bisects the two pivots.
    margins = cosines.max(1, keepdims=True) - cosines
    return (
        home_cells,
        margins
        <= probe_radii * _compute_pivot_distances(pivots[home_cells], pivots)
        + _EPSILON,
    )


def best_share(pivots: np.ndarray, radius: float) -> float:
    """Choose the radius share (1.0 or 0.5) that produces fewer probes on a sample of the pivots.

    An even split is better once there are so many cells that few vectors lie near a given boundary.
    """
    sample, remaining_pivots = np.split(pivots, [min(len(pivots) // 4, _TRIAL_POINTS)])
    return min(
        (1.0, 0.5),
        key=lambda share: find_candidate_cells(sample, remaining_pivots, radius, share)[
            1
        ].sum(),
    )


def _assign_cells(
    distinct_vectors: DataFrame, threshold: float, pivots: int | None, tile_rows: int
) -> DataFrame:
    """Add ``home``, ``home_block``, ``reach`` (a bitmask of cells to probe) and their ``blocks``.

    Each label uses the pivots sampled from its own vectors. A label with none forms a single cell.
    """
    num_vectors = max(distinct_vectors.count(), 1)
    radius = math.sqrt(2 - 2 * threshold)
    num_pivots = min(pivots or math.isqrt(num_vectors), MAX_PIVOTS)
    # Cell sizes vary, so size each block to fill only three quarters of a tile.
    cells_per_block = max(1, 3 * tile_rows * num_pivots // (4 * num_vectors))
    pivots_by_space = defaultdict(list)
    for row in sample_by_hash(
        distinct_vectors, F.col("digest")[0], num_pivots
    ).collect():
        pivots_by_space[row.space, len(row.embedding)].append(row.embedding)
    unit_pivots = {
        space: _normalize_vectors(pa.array(vectors))
        for space, vectors in pivots_by_space.items()
    }
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(
        {
            space: (space_pivots, best_share(space_pivots, radius))
            for space, space_pivots in unit_pivots.items()
        }
    )

    def add_cell_columns(
        batch: pa.RecordBatch, space_pivots: np.ndarray, radius_share: float
    ) -> pa.RecordBatch:
        home_cells, probe_mask = find_candidate_cells(
            _normalize_vectors(batch["embedding"]), space_pivots, radius, radius_share
        )
        bits = np.packbits(probe_mask, axis=1, bitorder="little")
        block_mask = np.logical_or.reduceat(
            probe_mask, np.arange(0, len(space_pivots), cells_per_block), axis=1
        )
        cell_columns = {
            "home": home_cells,
            "home_block": home_cells // cells_per_block,
            "reach": from_flat_buffer(
                bits.ravel(), np.arange(len(bits) + 1) * bits.shape[1]
            ),
            "blocks": pa.ListArray.from_arrays(
                lengths_to_offsets(block_mask.sum(1)), block_mask.nonzero()[1]
            ),
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | cell_columns
        )

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            rows_by_space = (
                batch.select(["space", "size"])
                .to_pandas()
                .groupby(["space", "size"])
                .indices
            )
            for space, rows in rows_by_space.items():
                space_pivots, radius_share = broadcast_pivots.value.get(
                    space, (np.zeros((1, space[1])), 1.0)
                )
                for chunk in portions(
                    np.full(len(rows), len(space_pivots)), _PAIRS_PER_BATCH
                ):
                    yield add_cell_columns(
                        batch.take(rows[chunk]), space_pivots, radius_share
                    )

    df = distinct_vectors.drop("digest")
    cell_schema = "home long, home_block long, reach binary, blocks array<long>"
    return map_batches(
        df, process_batches, f"{df.schema.toNullable().toDDL()}, {cell_schema}"
    )


class _TileSide:
    """One side of a tile (members or probes), with each vector's match count within the tile."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["id"].to_numpy()
        self.homes = rows["home"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.links = np.zeros(len(rows), np.int64)
        self.vectors, self.norms = _to_scaled_matrix(rows["embedding"])
        self.rough = (self.vectors / self.norms[:, None]).astype(np.float32)
        self._reach = flatten_strings(rows["reach"])[0].reshape(len(rows), -1)

    def visits(self, rows: np.ndarray | slice, cells: np.ndarray | int) -> np.ndarray:
        return (self._reach[rows, cells // 8] >> cells % 8 & 1).astype(bool)


def _find_similar_pairs(
    probes: _TileSide, members: _TileSide, threshold: float
) -> Iterator[Edges]:
    """Yield the probe and member indices of pairs that meet the similarity threshold, per cell."""
    # A float32 pre-filter drops probes with no match. Its rounding error is below this tolerance.
    tolerance = (probes.rough.shape[1] + 4) * 2.0**-23
    for cell in np.unique(members.homes):
        cell_members = np.flatnonzero(members.homes == cell)
        cell_probes = np.flatnonzero(probes.visits(slice(None), cell))
        unit_f32 = members.rough[cell_members].T
        vectors = members.vectors[cell_members].T
        norms = members.norms[cell_members]
        for chunk in portions(
            np.full(len(cell_probes), len(cell_members)), _PAIRS_PER_BATCH
        ):
            candidates = cell_probes[chunk]
            candidates = candidates[
                (probes.rough[candidates] @ unit_f32).max(1) >= threshold - tolerance
            ]
            cosines = (
                probes.vectors[candidates]
                @ vectors
                / np.outer(probes.norms[candidates], norms)
            )
            probe_idx, member_idx = np.nonzero(cosines >= threshold)
            if len(probe_idx):
                yield candidates[probe_idx], cell_members[member_idx]


def _compare_tile(members: _TileSide, probes: _TileSide, threshold: float) -> Batches:
    """Yield spanning forest edges and per-vector match counts for the matches in a tile."""

    def count_and_yield_pairs() -> Iterator[Edges]:
        for probe_idx, member_idx in _find_similar_pairs(probes, members, threshold):
            # Deduplicate: vectors that probe each other's home cell match once in each direction.
            is_mutual = members.visits(member_idx, probes.homes[probe_idx])
            keep_mask = ~is_mutual | (probes.ids[probe_idx] > members.ids[member_idx])
            probe_idx = probe_idx[keep_mask]
            member_idx = member_idx[keep_mask]
            np.add.at(probes.links, probe_idx, members.copies[member_idx])
            np.add.at(members.links, member_idx, probes.copies[probe_idx])
            yield probes.ids[probe_idx], members.ids[member_idx]

    for forest in contract_edge_stream(count_and_yield_pairs()):
        nodes, parents = forest.columns
        yield pa.record_batch(
            [nodes, np.zeros(len(nodes), np.int64), parents], _MATCH_COLUMNS
        )
    for side in (probes, members):
        has_match = side.links > 0
        yield pa.record_batch(
            [side.ids[has_match], side.links[has_match], side.ids[has_match]],
            _MATCH_COLUMNS,
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    pivots: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Match ``embedding`` values with the same ``label`` and cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component)
    and ``kept``. A vector has no matches if it or its label is null, if it is empty or all zeros,
    or if it contains a null or non-finite value. Vectors of different dimensions never match.
    Identical vectors match each other. Rows with a null ``vec_id`` are dropped, and duplicate ids
    resolve to the row with the greatest embedding and label. Other columns are ignored.

    ``pivots`` is the number of pivots and defaults to the square root of the vector count.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine, from -1 to 1.")
    space = F.col("label").cast("string").alias("space")
    df = vectors.select(F.col("vec_id").cast("long"), "embedding", space)
    is_valid = (
        F.col("space").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    # Collapse exact duplicates into one weighted vector; results are joined back on a 128-bit hash.
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "space", "embedding") for seed in range(2))
    )
    df = deduplicate_by_id(df, "vec_id", ["embedding", "space"])
    df = df.withColumn("digest", F.when(is_valid, digest))
    distinct_vectors = checkpoint(
        df.where(is_valid)
        .groupBy("digest", "space", F.size("embedding").alias("size"), "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    def compare_tiles(batch: pa.RecordBatch, *bounds: np.ndarray) -> Batches:
        for start, probe_start, end in zip(*bounds):
            if start < probe_start < end:
                yield from _compare_tile(
                    _TileSide(batch[start:probe_start]),
                    _TileSide(batch[probe_start:end]),
                    threshold,
                )

    assignments = checkpoint(
        _assign_cells(distinct_vectors, threshold, pivots, tile_rows)
    )
    exploded_blocks = F.posexplode(
        F.array_prepend("blocks", F.col("home_block"))
    ).alias("visit", "block")
    replicated = assignments.select("*", exploded_blocks).withColumn(
        "is_probe", F.col("visit") > 0
    )
    replicated = replicated.drop("home_block", "blocks", "visit")
    rows_per_side = F.least(F.lit(tile_rows), F.ceil(TILE_COMPONENTS / F.col("size")))
    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    matches = checkpoint(
        join_cells(
            replicated, ["space", "size", "block"], rows_per_side, compare_tiles, schema
        )
    )
    components = find_connected_components(
        matches.where("id != parent").select(F.col("id").alias("node"), "parent")
    )
    partial_results = (
        distinct_vectors.select("id", "digest", (F.col("copies") - 1).alias("links"))
        .unionByName(matches.drop("parent"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
    )
    results = partial_results.groupBy("id").agg(
        F.max("digest").alias("digest"),
        F.sum("links").alias("n_links"),
        F.coalesce(F.min("component_id"), "id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return look_up(
        df.select("vec_id", "digest"), checkpoint(results), "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
