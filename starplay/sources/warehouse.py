"""A directory of plain Parquet tables, written so that an interrupted job can be safely rerun.

Spark's commit protocol handles lost executors, but not a job that fails mid-commit. Each append and
rewrite therefore first records its intent in ``_journal``, and the next write to that table rolls
back the incomplete append or completes the interrupted rewrite. Only one job may write to a table
at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starplay.operators.joins import look_up, filter_by_keys
from starplay.schemas import Table
from starplay.session import generate_run_path, run_concurrently
from starplay.sources import files
from starplay.sources.tables import create_empty_df, read_table, table_path

# Optional input column that breaks ties in the table's sort order when assigning surrogate keys.
ARRIVAL = "arrival"


def _is_missing_key_column(table: Table, df: DataFrame) -> bool:
    return table.key is not None and table.key not in df.columns


def _apply_table_layout(
    table: Table, df: DataFrame, first_key: int | None = None
) -> DataFrame:
    """Partition, sort and cast rows for the table, generating missing keys from ``first_key``."""
    if table.partition and not table.few_partitions:
        # Unlike a repartition, a rebalance splits skewed partitions across multiple tasks.
        df = df.hint("rebalance", table.partition)
    sort_columns = [
        name for name in (table.partition, *table.order, ARRIVAL) if name in df.columns
    ]
    if sort_columns:
        df = df.sortWithinPartitions(*sort_columns)
    if first_key is not None:
        # Generate keys after the last shuffle, so that a task retry cannot produce duplicates.
        new_key = F.monotonically_increasing_id() + first_key
        has_key_column = table.key in df.columns
        df = df.withColumn(
            table.key, F.coalesce(table.key, new_key) if has_key_column else new_key
        )
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) `{name}`"
            for name, data_type in table.columns.items()
        )
    )


def _build_writer(
    table: Table, df: DataFrame, overwrite_mode: str = "static"
) -> DataFrameWriter:
    writer = df.write.option("partitionOverwriteMode", overwrite_mode)
    # With the default attempt ID, Hadoop would also commit task output left by a killed job.
    writer = writer.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    )
    for name in table.searched:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", True)
    return writer.partitionBy(table.partition) if table.partition else writer


def get_partition_values(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct partition values. Cardinality is low: days, months or seasons."""
    values_df = (
        df.select(table.partition)
        .distinct()
        .select(F.col(table.partition).cast("string"))
    )
    return sorted(row[0] for row in values_df.collect())


def filter_partitions(
    table: Table, df: DataFrame, partitions: Sequence[str]
) -> DataFrame:
    """Filter on partition values to enable partition pruning."""
    return df.filter(F.col(table.partition).cast("string").isin(list(partitions)))


def _define_index_table(table: Table) -> Table:
    columns = {
        name: table.columns[name] for name in (table.listed, table.partition, table.key)
    }
    return Table(f"{table.name}_contents", columns, order=(table.listed,))


def _build_index_rows(table: Table, df: DataFrame) -> DataFrame:
    return df.groupBy(table.listed, table.partition).agg(
        F.max(table.key).alias(table.key)
    )


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``, which any report can read as a data directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the cluster's shared directory."""
        return cls(spark, str(root).rstrip("/") if root else generate_run_path(spark))

    def path(self, table: Table) -> str:
        return table_path(self.root, table.name)

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def read_for_update(self, table: Table) -> DataFrame:
        """Recover any interrupted write, then read the table. A missing table reads as empty."""
        if table.partition:
            self._require_folders(table)
        self.settle(table)
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table)
        )

    def read_partitions(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions of a table without listing the files of other partitions."""
        existing_names = set(files.list_names(self.spark, self.path(table)))
        partition_dirs = sorted(
            existing_names & {f"{table.partition}={value}" for value in partitions}
        )
        if not partition_dirs:
            return create_empty_df(self.spark, table)
        reader = self.spark.read.schema(table.ddl).option("basePath", self.path(table))
        df = reader.parquet(*(f"{self.path(table)}/{name}" for name in partition_dirs))
        return df.select(*table.columns)

    def contents(self, table: Table) -> DataFrame:
        """Return rows for looking up the values and maximum keys in each partition of a table.

        For a table with a ``listed`` column, this is a small index table. Appends and rewrites keep
        the index up to date; after any other write, or an interrupted one, it is rebuilt here.
        """
        if not table.listed:
            return self.read_for_update(table)
        self._require_folders(table)
        self.settle(table)
        if not self._is_listed(table):
            self.overwrite(
                _define_index_table(table),
                _build_index_rows(table, self.read_for_update(table)),
            )
            self._set_listed(table, True)
        return self.read(_define_index_table(table))

    def recreate(self, tables: Iterable[Table]) -> None:
        """Drop the tables if they exist and recreate them empty with their declared schemas."""
        jobs = (
            partial(self.overwrite, table, create_empty_df(self.spark, table))
            for table in tables
        )
        run_concurrently(self.spark, *jobs)

    def start_from(self, data_dir: str, tables: Iterable[Table]) -> None:
        """Import the given tables from ``data_dir``, skipping those already in the warehouse."""

        def import_table(table: Table) -> None:
            self.settle(table)
            if not self.exists(table) or "importing" in self._intent(table):
                self._note(table, importing=True)
                self._write(table, read_table(self.spark, data_dir, table), "overwrite")
                self._note(table)

        run_concurrently(
            self.spark, *(partial(import_table, table) for table in tables)
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from it.

        If the key column is missing, surrogate keys are generated starting at 0.
        """
        if self._intent(table):
            self._note(table)
        self._write(
            table, df, "overwrite", 0 if _is_missing_key_column(table, df) else None
        )

    def save(
        self, name: str, df: DataFrame, lookup_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a derived table, such as a report or quarantine table, and read it back.

        With ``lookup_by``, rows are range-partitioned on those columns so lookups can skip files.
        """
        table = Table(name, dict(df.dtypes), order=tuple(lookup_by))
        self._write(
            table, df.repartitionByRange(*lookup_by) if lookup_by else df, "overwrite"
        )
        return self.read(table)

    def set_aside(
        self, name: str, rejected_df: DataFrame, delivery_id: str | None = None
    ) -> None:
        """Quarantine rejected rows in a separate partition for each delivery.

        ``delivery_id`` defaults to a hash of the rows, which makes reruns idempotent.
        """
        if delivery_id is None:
            row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
            delivery_id = f"rows-{int(rejected_df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"
        rejected_df.write.parquet(
            f"{table_path(self.root, name)}/delivery={delivery_id}", mode="overwrite"
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without generating surrogate keys."""
        self.settle(table)
        self._write(table, df, "append")

    def append_keyed(
        self, table: Table, df: DataFrame, commit_marker: str | None = None
    ) -> int:
        """Append all rows or none to a partitioned table, and return the new keys' lower bound.

        The append is committed once ``commit_marker`` exists. A caller that may retry, such as a
        stream, should supply the marker name and check for it first.
        """
        commit_marker = commit_marker or f"_journal/receipts/{uuid.uuid4().hex}"
        first_key = self._next_key(table)
        partitions = get_partition_values(table, df) if table.listed else None
        if partitions == []:
            self.mark(commit_marker)
            return first_key
        self._note(table, first_key=first_key, receipt=commit_marker)
        self._write(table, df, "append", first_key)
        self.mark(commit_marker)
        if partitions:
            affected_df = self.read_partitions(table, partitions)
            new_index_df = _build_index_rows(
                table, affected_df.filter(F.col(table.key) >= first_key)
            )
            self.append(_define_index_table(table), new_index_df)
            self._set_listed(table, True)
        return first_key

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Sequence[str] | None = None,
        first_key: int | None = None,
    ) -> None:
        """Overwrite the table, or the given partitions, with rows that may be derived from it."""
        if partitions is not None and not partitions:
            return
        was_index_current = self._is_listed(table)
        with files.work_folder(self.spark, f"{self.root}/_journal") as staging_dir:
            _build_writer(table, _apply_table_layout(table, df, first_key)).parquet(
                table_path(staging_dir, table.name)
            )
            self._note(
                table,
                copy=staging_dir.removeprefix(f"{self.root}/"),
                partitions=partitions,
            )
            self.settle(table)
        if was_index_current and partitions:
            index_table = _define_index_table(table)
            is_unaffected = (
                ~F.col(table.partition).cast("string").isin(list(partitions))
            )
            new_index_df = _build_index_rows(
                table, self.read_partitions(table, partitions)
            )
            self.rewrite(
                index_table,
                self.read(index_table).filter(is_unaffected).union(new_index_df),
            )
            self._set_listed(table, True)

    def replace_by(
        self, table: Table, df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> None:
        """Delete the existing rows that match ``keys_df`` on ``join_key``, and insert ``df``.

        For a partitioned table, only partitions with deletes or inserts are read and rewritten.
        Rows without the table's key get new surrogate keys; all other rows keep theirs.
        """
        first_key = self._next_key(table) if _is_missing_key_column(table, df) else None
        partitions = None
        if table.partition:
            matched_partitions_df = filter_by_keys(
                self.contents(table), keys_df, join_key
            ).select(table.partition)
            partitions = get_partition_values(
                table, matched_partitions_df.union(df.select(table.partition))
            )
            existing_df = self.read_partitions(table, partitions)
        else:
            existing_df = self.read_for_update(table)
        retained_df = look_up(
            existing_df, keys_df.select(join_key), join_key, "left_anti"
        )
        self.rewrite(
            table,
            retained_df.unionByName(df, allowMissingColumns=True),
            partitions,
            first_key,
        )

    def settle(self, table: Table) -> None:
        """Complete a pending rewrite, or roll back an append left by an interrupted job."""
        journal_entry = self._intent(table)
        if "copy" in journal_entry:
            self._swap_in(
                table,
                f"{self.root}/{journal_entry['copy']}",
                journal_entry["partitions"],
            )
            self._note(table)
        elif "receipt" in journal_entry and not self.is_marked(
            journal_entry["receipt"]
        ):
            self._undo_append(table, journal_entry["first_key"])
            self._note(table)

    def mark(self, name: str) -> None:
        """Write a persistent marker file at a path relative to the warehouse root."""
        files.write_text(self.spark, f"{self.root}/{name}")

    def is_marked(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}")

    def _write(
        self, table: Table, df: DataFrame, mode: str, first_key: int | None = None
    ) -> None:
        self._set_listed(table, False)
        _build_writer(table, _apply_table_layout(table, df, first_key)).parquet(
            self.path(table), mode=mode
        )

    def _is_listed(self, table: Table) -> bool:
        return (
            files.read_text(self.spark, f"{self.root}/_journal/{table.name}.listed")
            == "True"
        )

    def _set_listed(self, table: Table, is_current: bool) -> None:
        if table.listed:
            files.write_text(
                self.spark, f"{self.root}/_journal/{table.name}.listed", str(is_current)
            )

    def _require_folders(self, table: Table) -> None:
        """Reject unpartitioned files, which Spark silently skips once a partition is added."""
        path = self.path(table)
        if files.is_file(self.spark, path) or files.is_file(
            self.spark, f"{path}/*.parquet"
        ):
            raise ValueError(
                f"{path} has no folder per {table.partition}; give a new out_dir."
            )

    def _next_key(self, table: Table) -> int:
        existing_df = self.contents(table)
        # The last key range started above all older keys, so Parquet statistics skip older files.
        first_key_path = f"{self.root}/_journal/{table.name}.first_key"
        lower_bound = int(files.read_text(self.spark, first_key_path) or 0)
        max_key = (
            existing_df.filter(F.col(table.key) >= lower_bound)
            .agg(F.max(table.key))
            .first()[0]
        )
        first_key = lower_bound if max_key is None else max_key + 1
        files.write_text(self.spark, first_key_path, str(first_key))
        return first_key

    def _journal(self, table: Table) -> str:
        return f"{self.root}/_journal/{table.name}.json"

    def _intent(self, table: Table) -> dict:
        return json.loads(files.read_text(self.spark, self._journal(table)) or "{}")

    def _note(self, table: Table, **journal_entry: object) -> None:
        files.write_text(self.spark, self._journal(table), json.dumps(journal_entry))

    def _swap_in(
        self, table: Table, staging_dir: str, partitions: Sequence[str] | None
    ) -> None:
        self._set_listed(table, False)
        staged_df = read_table(self.spark, staging_dir, table)
        if sort_columns := [name for name in (table.partition, *table.order) if name]:
            staged_df = staged_df.sortWithinPartitions(*sort_columns)
        overwrite_mode = "static" if partitions is None else "dynamic"
        _build_writer(table, staged_df, overwrite_mode).parquet(
            self.path(table), mode="overwrite"
        )
        # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
        target_dirs = {f"{table.partition}={value}" for value in partitions or ()}
        for partition_dir in target_dirs - set(
            files.list_names(self.spark, table_path(staging_dir, table.name))
        ):
            empty_df = create_empty_df(self.spark, table).drop(table.partition)
            empty_df.write.parquet(
                f"{self.path(table)}/{partition_dir}", mode="overwrite"
            )

    def _undo_append(self, table: Table, first_key: int) -> None:
        if self.exists(table):
            existing_df = self.read(table)
            is_appended = F.col(table.key) >= first_key
            partitions = get_partition_values(table, existing_df.filter(is_appended))
            retained_df = filter_partitions(table, existing_df, partitions).filter(
                ~is_appended
            )
            self.rewrite(table, retained_df, partitions)
