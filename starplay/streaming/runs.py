"""Helpers for scheduled streaming runs that process all new data and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starplay.schemas import Table
from starplay.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_checkpoint_dir(name: str) -> str:
    """Return a stream's checkpoint directory (offsets and state), relative to the warehouse."""
    return f"_streams/{name}"


def build_append_writer(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataStreamWriter:
    """Build a writer for Spark's file sink, whose metadata log exposes each batch exactly once."""
    writer = df.select(*table.columns).writeStream.format("parquet")
    return writer.option("path", warehouse.path(table))


def _start_query(
    warehouse: Warehouse, name: str, writer: DataStreamWriter
) -> StreamingQuery:
    conf = warehouse.spark.conf
    # State grows with the data, so keep it on disk in RocksDB unless the session sets a provider.
    is_provider_unset = conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
    if is_provider_unset:
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        checkpoint_path = f"{warehouse.root}/{get_checkpoint_dir(name)}"
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        if is_provider_unset:
            conf.unset(_STATE_STORE_PROVIDER_KEY)


def run_available_now(warehouse: Warehouse, **writers: DataStreamWriter) -> None:
    """Run the named streams from their checkpoints until all available data is processed."""
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(_start_query(warehouse, name, writer))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
