"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key.

Adaptive query execution only splits a hot key when both sides come directly from a shuffle. That
does not hold for a table just aggregated by the join key, which is the usual case here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starplay.operators.hot_keys import SALT_BUCKETS_COLUMN, HotKeys, explode_salts
from starplay.session import kept_in_place, get_max_broadcast_bytes

MAX_PUSHED_KEYS = 1_000

# Join types for which replicating lookup rows cannot add rows to the result.
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def measured_bytes(table: DataFrame) -> int:
    """Estimate table size as its JSON length plus 8 bytes per field; tends to overestimate."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * (len(table.columns) + 1)
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _fits_broadcast(table: DataFrame) -> bool:
    max_bytes = get_max_broadcast_bytes(table.sparkSession)
    return max_bytes > 0 and measured_bytes(table) <= max_bytes


def _with_salt(df: DataFrame, hot: HotKeys | None, salt: Column) -> DataFrame:
    if hot is None:
        return df
    return hot.mark(df).select(*df.columns, salt.alias("_salt"))


def _partition_salt() -> Column:
    """Salt by input partition, which also spreads duplicate rows and is stable on task retry."""
    return F.pmod(F.spark_partition_id(), SALT_BUCKETS_COLUMN)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup rows to each bucket."""
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"The join type must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}."
        )
    hot = HotKeys.find(rows, keys)
    left = _with_salt(rows, hot, _partition_salt())
    right = _with_salt(table, hot, explode_salts())
    return left.join(right, [*keys, "_salt"] if hot else list(keys), how).drop("_salt")


def look_up(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join``, broadcasting ``table`` if it fits and using ``salted_join`` if not.

    Estimating the table's size takes an extra scan, so persist or checkpoint it first if it is
    expensive to compute.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how)


@contextmanager
def repeated_look_up(
    rows: DataFrame, largest: DataFrame, key: str, next_key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins materialized ``rows`` to tables no larger than ``largest``.

    The join strategy and salts are chosen once, and no join reshuffles ``rows``. With broadcast
    joins, ``rows`` is partitioned by ``next_key`` so a later step on that key also skips a shuffle.
    """
    if _fits_broadcast(largest):
        with kept_in_place(rows, next_key) as partitioned:
            yield lambda table: partitioned.join(F.broadcast(table), key)
        return
    hot = HotKeys.find(rows, [key])
    keys = [key, "_salt"] if hot else [key]
    with kept_in_place(_with_salt(rows, hot, _partition_salt()), *keys) as partitioned:

        def join(table: DataFrame) -> DataFrame:
            salted_table = _with_salt(table, hot, explode_salts()).hint("shuffle_hash")
            return partitioned.join(salted_table, keys).drop("_salt")

        yield join


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    column: str,
    max_pushed_keys: int = MAX_PUSHED_KEYS,
) -> DataFrame:
    """Keep the rows whose ``column`` occurs in ``keys``, using predicate pushdown to limit reads.

    Up to ``max_pushed_keys`` keys are pushed to the Parquet scan as an IN filter, which skips
    non-matching row groups. Larger key sets use a pushed range filter followed by a semi join.
    """
    distinct_keys = keys.select(column).distinct()
    key_rows = distinct_keys.take(max_pushed_keys + 1)
    if len(key_rows) <= max_pushed_keys:
        return rows.filter(F.col(column).isin([row[0] for row in key_rows]))
    matched = look_up(
        filter_by_key_range(rows, distinct_keys, column),
        distinct_keys,
        column,
        "left_semi",
    )
    return matched.select(*rows.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` by ``keys`` without a shuffle; some non-matching rows may remain.

    Intended for wide rows that shrink in a later step, after which the exact join is cheap.
    """
    in_range = filter_by_key_range(rows, keys, column)
    key_df = keys.select(column)
    return (
        in_range.join(F.broadcast(key_df), column, "left_semi")
        if _fits_broadcast(key_df)
        else in_range
    )


def filter_by_key_range(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter to the min/max range of ``keys`` with a predicate pushed down to the Parquet scan."""
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    return rows.filter(F.col(column).between(min_key, max_key))
