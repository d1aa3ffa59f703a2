"""Flattening nested arrays into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_path(
    documents: DataFrame,
    path: Sequence[str],
    fields: Mapping[str, str],
    keep: Sequence[str] = (),
    positions: Sequence[str] = (),
) -> DataFrame:
    """Explode the nested arrays along ``path`` into one row per innermost element.

    ``path`` starts with an array column; each later segment names an array within the previous
    one's elements. Null and empty arrays produce no rows. ``fields`` maps output columns to element
    fields, with dot notation for nested structs. ``keep`` lists document columns to repeat on each
    row, and ``positions`` names one column per segment for the 1-based index in that array.
    """
    passthrough_cols = list(keep)
    df = documents
    for depth, segment in enumerate(path):
        elements = F.posexplode(f"_entry.{segment}" if depth else segment)
        df = df.select(*passthrough_cols, elements.alias("_index", "_entry"))
        if positions:
            df = df.withColumn(positions[depth], F.col("_index") + 1)
            passthrough_cols.append(positions[depth])
    field_cols = (F.col(f"_entry.{key}").alias(name) for name, key in fields.items())
    return df.select(*passthrough_cols, *field_cols)
