"""Skew-tolerant tiled join of the probe rows and member rows that share a join key."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starplay.llm.batches import Batches, map_batches, rebatch_by_group
from starplay.operators.joins import look_up
from starplay.session import checkpoint

# Takes a batch of complete tiles and each tile's start, first probe and end offsets.
TileComparator = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], Batches]


def join_cells(
    df: DataFrame,
    join_keys: list[str],
    tile_rows: int | Column,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Pair each probe with each member of its cell exactly once and return ``compare``'s output.

    A cell is the set of rows with the same ``join_keys``; rows also need ``id`` and ``is_probe``.
    The probes and members of a large cell are each salted into slices of about ``tile_rows`` rows,
    and each pair of a probe slice and a member slice forms a tile that any task can process.
    ``tile_rows`` may be an expression over the join keys. The input is scanned twice.
    """
    slice_counts = df.groupBy(*join_keys).agg(
        F.ceil(F.count_if("is_probe") / tile_rows).alias("probe_slices"),
        F.ceil(F.count_if(~F.col("is_probe")) / tile_rows).alias("member_slices"),
    )
    hot_keys = checkpoint(slice_counts.filter("probe_slices > 1 OR member_slices > 1"))
    probe_slices, member_slices = (
        F.greatest(name, F.lit(1)) for name in ("probe_slices", "member_slices")
    )
    salt = F.pmod(
        F.xxhash64("id"),
        F.when(F.col("is_probe"), probe_slices).otherwise(member_slices),
    )
    probe_tiles = F.sequence(salt * member_slices, (salt + 1) * member_slices - 1)
    member_tiles = F.sequence(salt, probe_slices * member_slices - 1, member_slices)
    tile = F.explode(F.when(F.col("is_probe"), probe_tiles).otherwise(member_tiles))
    tiled = look_up(df, hot_keys, join_keys, "left").select(
        *df.columns, tile.alias("tile")
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, [*join_keys, "tile"]):
            is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
            probe_starts = bounds[1:] - np.add.reduceat(
                is_probe, bounds[:-1], dtype=np.int64
            )
            yield from compare(batch, bounds[:-1], probe_starts, bounds[1:])

    shuffled = tiled.repartition(*join_keys, "tile").sortWithinPartitions(
        *join_keys, "tile", "is_probe"
    )
    return map_batches(shuffled, compare_tiles, schema)
