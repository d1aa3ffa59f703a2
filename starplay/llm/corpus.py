"""Input schema and shared helpers for document tables.

A document table has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Operators read no other columns, so additional columns can have any name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full, sanitized ``text`` of each row."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_cols`` for each id.

    The duplicate check reads only the id column, so full rows are not shuffled if ids are unique.
    """
    valid_rows = df.filter(F.col(id_col).isNotNull())
    if valid_rows.groupBy(id_col).count().filter("count > 1").count() == 0:
        return valid_rows
    max_row = F.max_by(F.struct("*"), F.struct(*order_cols))
    return valid_rows.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions in joins."""
    return docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))


def sample_by_hash(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return a deterministic sample of the ``sample_size`` rows with the smallest hashes.

    ``df`` should be materialized, and ``hash_col`` should hold distinct 64-bit hashes.
    """
    # Pre-filter to bound the total number of candidates, regardless of the number of tasks.
    fraction = min(1.0, (2 * sample_size + 100) / max(df.count(), 1))
    return (
        df.filter(hash_col <= (2 * fraction - 1) * 2.0**63)
        .orderBy(hash_col)
        .limit(sample_size)
    )
