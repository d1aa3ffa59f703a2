"""Ingest JSON files from the landing zone into the three document tables.

Millions of small files are slow to list and open, and a refetch may overwrite a file. They are
therefore read once, and all downstream jobs use the tables, which retain every fetch.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starplay.operators.joins import filter_by_keys
from starplay.schemas import DOCUMENT_TABLES, Table
from starplay.session import checkpoint, run_concurrently
from starplay.sources.landing import extract_landed_documents, read_objects
from starplay.sources.warehouse import ARRIVAL, Warehouse

# Filter the listing by exact path for up to this many new files, and by path range beyond that.
_MAX_EXPLICIT_PATHS = 20_000


def _with_object_key(table: Table) -> Table:
    return replace(table, columns={**table.columns, "object_key": "string"})


def ingest_landed_documents(
    spark: SparkSession, landing_dir: str, data_dir: str, since: datetime | None = None
) -> None:
    """Append landed documents to the tables in ``data_dir``, skipping already ingested fetches.

    A fetch is identified by file name and timestamp, so new files are found without opening any.
    """
    warehouse = Warehouse.at(spark, data_dir)
    objects = read_objects(spark, landing_dir, since)

    def append_new_documents(table: Table) -> None:
        landed = extract_landed_documents(objects, table)
        target = _with_object_key(table)
        listing = landed.drop("body")
        existing = warehouse.read_for_update(target)
        file_keys = ["object_key", "fetched_at"]
        request_keys = listing.drop("object_key").columns
        # Rows loaded outside this job have no file name, so match them on request and timestamp.
        external = existing.filter(F.col("object_key").isNull())
        new_files = listing.join(existing, file_keys, "left_anti").join(
            external, request_keys, "left_anti"
        )
        new_docs = filter_by_keys(
            landed, checkpoint(new_files), "object_key", _MAX_EXPLICIT_PATHS
        )
        # Colocate files with the same request and timestamp so their ids follow file name order.
        new_docs = new_docs.repartition(*request_keys).withColumn(
            ARRIVAL, F.struct("fetched_at", "object_key")
        )
        warehouse.append_keyed(target, new_docs)

    run_concurrently(
        spark, *(partial(append_new_documents, table) for table in DOCUMENT_TABLES)
    )
