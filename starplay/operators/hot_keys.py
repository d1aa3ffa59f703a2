"""Detection of hot keys: skewed keys with more rows than a single task should process."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starplay.session import checkpoint, rows_per_task

# This many 16-byte entries are safe to broadcast, and any key beyond the limit accounts for at
# most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000

# No cluster runs more concurrent tasks than this, so more buckets would only add replication.
MAX_SALT_BUCKETS = 100_000

# Key counts are estimated from a sample with about this many rows per salt bucket.
SAMPLES_PER_SALT_BUCKET = 200

# Column holding the number of salt buckets (tasks) to spread a key's rows across.
SALT_BUCKETS_COLUMN = "_portions"


def _digest(keys: Sequence[str], key_types: StructType) -> Column:
    values = (F.col(key).cast(field.dataType) for key, field in zip(keys, key_types))
    return F.xxhash64(*values).alias("_digest")


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and the number of salt buckets each one needs."""

    portions: DataFrame
    key_types: StructType

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys, including null, from sampled counts; return None if there are none."""
        key_types = df.select(*keys).schema.toNullable()
        bucket_size = rows_per_task(df.sparkSession)
        fraction = min(1.0, SAMPLES_PER_SALT_BUCKET / bucket_size)
        sample = df.select(_digest(keys, key_types)).sample(fraction, seed=0)
        num_buckets = F.least(
            F.ceil(F.count("*") / (fraction * bucket_size)), F.lit(MAX_SALT_BUCKETS)
        )
        hot_keys = (
            sample.groupBy("_digest")
            .agg(num_buckets.alias(SALT_BUCKETS_COLUMN))
            .filter(F.col(SALT_BUCKETS_COLUMN) > 1)
        )
        top_keys = checkpoint(
            hot_keys.orderBy(F.desc(SALT_BUCKETS_COLUMN)).limit(MAX_HOT_KEYS)
        )
        return None if top_keys.isEmpty() else cls(top_keys, key_types)

    def mark(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Add ``SALT_BUCKETS_COLUMN`` to each row. ``keys`` defaults to the original key names."""
        hashed = df.select("*", _digest(keys or self.key_types.names, self.key_types))
        marked = hashed.join(F.broadcast(self.portions), "_digest", "left")
        return marked.fillna({SALT_BUCKETS_COLUMN: 1}).drop("_digest")


def explode_salts() -> Column:
    """Replicate a marked row once per salt bucket of its key, with salts numbered from 0."""
    return F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS_COLUMN) - 1))
