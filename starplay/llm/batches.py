"""Helpers for running Python functions over size-limited Arrow batches on the executors."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

import starplay
from starplay.llm.arrays import mark_group_starts, portions
from starplay.session import get_shared_dir
from starplay.sources import files

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of text.
MAX_BATCH_TEXT_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(starplay.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{get_shared_dir(spark)}/starplay-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.get_qualified_path(spark, path))
    _contexts_with_library.add(sc)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and cap the Arrow batch size if it is not already set."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, MAX_BATCH_TEXT_BYTES)


@lru_cache(maxsize=1)
def _release_memory(stage: int) -> None:
    """Once per stage, release worker memory that Arrow and malloc retained from earlier stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this library."""

    def process_partition(batches: Batches) -> Batches:
        _release_memory(TaskContext.get().stageId())
        return work(batches)

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch and sum the resulting vectors of length ``size``."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map(batch_fn, batches), np.zeros(size))
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums_df = map_batches(rows, sum_partition, "place long, value double")
    sums = partial_sums_df.groupBy("place").sum("value").toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_TEXT_BYTES,
) -> Batches:
    """Slice batches to about ``limit`` bytes of ``column``. Oversized values are never split."""
    for batch in batches:
        for row_slice in portions(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Batches, keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches.

    Yield each batch with the offsets of its group boundaries.
    """
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        columns = (batch[key].to_numpy(zero_copy_only=False) for key in keys)
        starts = np.flatnonzero(mark_group_starts(*columns))
        carryover = [batch[starts[-1] :]]
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
    for batch in carryover:
        yield batch, np.array([0, len(batch)])
