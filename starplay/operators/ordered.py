"""Skew-tolerant running sums, lag/lead and run-length encoding over ordered groups.

A plain window sends a whole group to one task. Here, hot groups are range-partitioned by their key
and sort columns, which splits each into blocks in proportion to its size. Windows run within each
block, and the small carry-over between blocks is computed from block aggregates and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starplay.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys
from starplay.session import checkpoint, rows_per_task

_BLOCK_COLUMN = "_block"

# Block id for groups that are small enough not to need splitting.
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``; ties are ordered arbitrarily."""

    placed: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_blocks: int | None = None,
    ) -> OrderedGroups:
        """Split hot groups into roughly equal blocks; by default, one per shuffle partition."""
        df = checkpoint(df)
        hot_keys = HotKeys.find(df, keys)
        if hot_keys is None:
            return cls(
                df.withColumn(_BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK)), keys, order_by
            )
        marked = hot_keys.mark(df)
        is_hot = F.col(SALT_BUCKETS_COLUMN) > 1
        range_cols = [*keys, *order_by]
        partitioned = marked.filter(is_hot).repartitionByRange(
            *([num_blocks] if num_blocks else []), *range_cols
        )
        # Range bounds are sampled, so checkpoint to give every consumer the same blocks.
        split_df = checkpoint(
            partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        unsplit_df = marked.filter(~is_hot).withColumn(
            _BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK)
        )
        return cls(
            split_df.unionByName(unsplit_df).drop(SALT_BUCKETS_COLUMN), keys, order_by
        )

    @property
    def rows(self) -> DataFrame:
        return self.placed.drop(_BLOCK_COLUMN)

    def running_sums(self, **values: Column) -> OrderedGroups:
        """Add each value's cumulative sum within the group, including the current row."""
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._inside_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = self._per_block(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        carry = F.when(
            F.row_number().over(self._across_blocks()) > 1,
            F.struct(
                *(F.sum(name).over(preceding_blocks).alias(name) for name in values)
            ),
        )
        sums = {
            name: F.sum(value).over(running_window)
            + F.coalesce(F.col("_carry")[name], F.lit(0))
            for name, value in values.items()
        }
        return self._with_columns(totals, carry, sums)

    def size(self, name: str) -> OrderedGroups:
        """Add the group's total row count."""
        full_frame = Window.unboundedPreceding, Window.unboundedFollowing
        counts = self._per_block(F.count("*").alias("_rows"))
        total = F.sum("_rows").over(self._across_blocks().rowsBetween(*full_frame))
        carry = F.when(total > F.col("_rows"), total)
        block_size = F.count("*").over(self._inside_block().rowsBetween(*full_frame))
        return self._with_columns(
            counts, carry, {name: F.coalesce("_carry", block_size)}
        )

    def previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's value (lag); null for the first row of a group."""
        return self._neighbour(name, value, F.max_by(value, F.struct(*self.order)), 1)

    def following(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's value (lead); null for the last row of a group."""
        return self._neighbour(name, value, F.min_by(value, F.struct(*self.order)), -1)

    def last_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null value among the group's preceding rows."""
        preceding_frame = Window.unboundedPreceding, -1
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        boundaries = self._per_block(F.max_by(value, sort_key).alias("_edge"))
        carry = F.last("_edge", True).over(
            self._across_blocks().rowsBetween(*preceding_frame)
        )
        local_value = F.last(value, True).over(
            self._inside_block().rowsBetween(*preceding_frame)
        )
        return self._with_columns(
            boundaries, carry, {name: F.coalesce(local_value, "_carry")}
        )

    def _neighbour(
        self, name: str, value: Column, boundary_agg: Column, offset: int
    ) -> OrderedGroups:
        boundaries = self._per_block(boundary_agg.alias("_edge"))
        carry = F.lag("_edge", offset).over(self._across_blocks())
        # The struct distinguishes a null value from having no adjacent row in the block.
        local_value = F.lag(F.struct(value.alias("value")), offset).over(
            self._inside_block()
        )
        adjacent_value = F.coalesce(
            local_value, F.struct(F.col("_carry").alias("value"))
        )["value"]
        return self._with_columns(boundaries, carry, {name: adjacent_value})

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)

    def _per_block(self, *aggregates: Column) -> DataFrame:
        split_df = self.placed.filter(F.col(_BLOCK_COLUMN) != _UNSPLIT_BLOCK)
        return split_df.groupBy(*self.keys, _BLOCK_COLUMN).agg(*aggregates)

    def _with_columns(
        self, block_aggs: DataFrame, carry: Column, columns: dict[str, Column]
    ) -> OrderedGroups:
        block_key = F.struct(*self.keys, _BLOCK_COLUMN).alias("_piece")
        carry_df = block_aggs.select(block_key, carry.alias("_carry")).filter(
            F.col("_carry").isNotNull()
        )
        # Only one group can span each block boundary, so at most two rows per block are broadcast.
        joined = self.placed.select("*", block_key).join(
            F.broadcast(carry_df), "_piece", "left"
        )
        return replace(
            self, placed=joined.withColumns(columns).drop("_piece", "_carry")
        )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value_col`` (null-safe).

    The output has the keys, the value, ``run_no`` (1-based), ``length``, and three structs of the
    sort columns: ``first``, ``last`` and ``next`` (the start of the group's next run, if any).
    """
    sort_key = F.struct(*order_by)
    value_struct = F.struct(value_col)
    numbered = (
        OrderedGroups.split(df, keys, order_by)
        .previous("_before", value_struct)
        .running_sums(run_no=(~F.col("_before").eqNullSafe(value_struct)).cast("int"))
        .following("_after", sort_key)
    )
    return numbered.rows.groupBy(*keys, "run_no", value_col).agg(
        F.count("*").alias("length"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.max_by("_after", sort_key).alias("next"),
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    aggregates: dict[str, Column],
) -> DataFrame:
    """Add rolling aggregates over the trailing ``window_size`` rows of each group.

    ``position_col`` must number each group's rows consecutively from 1. Groups are split into
    chunks of consecutive rows, each overlapping the end of the previous chunk.
    """
    chunk_size = max(rows_per_task(df.sparkSession), window_size)
    chunk_id = F.floor(F.col(position_col) / chunk_size)
    target_chunks = F.sequence(
        chunk_id, F.floor((F.col(position_col) + window_size - 1) / chunk_size)
    )
    window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_chunk", F.explode(target_chunks))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_chunk") == chunk_id)
        .drop("_chunk")
    )
