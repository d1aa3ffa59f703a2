"""Top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    share_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in the ``place`` column.

    Spark plans a rank with a constant bound (up to 1000 by default) as a group limit on both sides
    of the shuffle. Each input task therefore shuffles only its local top rows, regardless of skew.
    """
    rank = F.rank() if share_ties else F.row_number()
    ranked = df.withColumn(
        "place", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("place") <= n)
