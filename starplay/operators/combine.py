"""Union and upsert operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Merge ``source`` into ``target``, returning one row per non-null key with its ``outcome``.

    Each side is deduplicated by keeping the greatest row per key, comparing columns in schema order
    with null lowest. A source row replaces the entire target row. The outcome is inserted, kept,
    unchanged or updated. A single aggregation deduplicates and matches both sides.
    """
    row = F.struct(*target.columns)
    combined = target.select(key, row.alias("old")).unionByName(
        source.select(key, row.alias("new")), allowMissingColumns=True
    )
    pairs = (
        combined.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = pairs.select(F.coalesce(new, old).alias("row"), outcome.alias("outcome"))
    return merged.select("row.*", "outcome")
