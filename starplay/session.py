"""Spark session configuration, checkpointing, caching and concurrent job execution."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings affect performance only, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Size estimates are far too low after an explode, so let AQE broadcast based on runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A play-by-play document is about 80 KB, so the default batch of 4096 rows would use 300 MB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The fact table is partitioned by day, and one task per partition costs more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library-specific config keys and their defaults. All values are integers.
ROWS_PER_TASK = "spark.starplay.rowsPerTask"
MAX_BROADCAST_BYTES = "spark.starplay.maxBroadcastBytes"
_DEFAULTS = {ROWS_PER_TASK: 250_000, MAX_BROADCAST_BYTES: 64 * 2**20}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, using spark-submit's master by default."""
    builder = SparkSession.builder.appName("starplay").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, None) or _DEFAULTS[ROWS_PER_TASK])


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES, None) or _DEFAULTS[MAX_BROADCAST_BYTES]
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starplay-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_run_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/starplay-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_in_place(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache ``rows``, partitioned and sorted by ``keys``, to avoid a shuffle on each loop iteration.

    The input should be a table or checkpoint, so partitions can be recomputed after executor loss.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(rows.count() / rows_per_task(spark))
    repartitioned = rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
    cached = repartitioned.sortWithinPartitions(*keys).persist()
    try:
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not wait for large ones.

    All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
