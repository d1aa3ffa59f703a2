"""Bulk copy of source CSV files into the typed staging tables.

The data directory holds the files either as raw CSV, under PlayByPlay, Schedule, Players and Teams,
or as rows of its ``csv_objects`` table. ``source`` overrides a table's input location with a
directory, a prefix or a single file, inside or outside the data directory.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.joins import look_up
from starplay.schemas import (
    STAGING_PBP,
    STAGING_PLAYERS,
    STAGING_SCHEDULE,
    STAGING_TEAMS,
    Table,
)
from starplay.session import checkpoint
from starplay.sources import files
from starplay.sources.landing import read_source_records
from starplay.sources.warehouse import Warehouse

COPY_ORDER = (STAGING_PBP, STAGING_PLAYERS, STAGING_TEAMS, STAGING_SCHEDULE)

_REJECTION_FIELDS = {
    "object_key": "string",
    "record_no": "int",
    "reason": "string",
    "bad_records": "bigint",
}

EXCLUDED_FILES = Table("excluded_files", {"table_name": "string"} | _REJECTION_FIELDS)
COPY_RUNS = Table(
    "copy_runs",
    {
        "run_no": "int",
        "table_name": "string",
        "status": "string",
        "stored_rows": "bigint",
        "bad_records": "bigint",
        "object_key": "string",
        "record_no": "int",
    },
)


@dataclass
class BadRecordError(ValueError):
    """Raised when a strict copy finds bad records; reports the first by file and record number."""

    table_name: str
    bad_records: int
    object_key: str
    record_no: int
    reason: str

    def __str__(self) -> str:
        return (
            f"{self.table_name} was not loaded: record {self.record_no} of {self.object_key} "
            f"is bad ({self.reason}). Bad records in all: {self.bad_records}."
        )


def rejected_files_table(table: Table) -> Table:
    """Define the table of rejected files: first bad record, its error and the bad record count."""
    return Table(f"{table.name}_rejected_files", _REJECTION_FIELDS)


def copy_records(
    warehouse: Warehouse, records: DataFrame, table: Table, strict: bool = False
) -> DataFrame:
    """Overwrite a staging table with the source records, parsing them once, and return it.

    Each file is loaded in full or rejected and listed in ``<table>_rejected_files``. If any file is
    rejected, a ``strict`` copy raises ``BadRecordError`` and leaves the table unchanged.
    """
    parsed = checkpoint(records)
    errors_by_file = parsed.dropna(subset="fault").groupBy("object_key")
    error_summary = errors_by_file.agg(
        F.min("record_no").alias("record_no"),
        F.min_by("fault", "record_no").alias("reason"),
        F.count("*").alias("bad_records"),
    )
    rejected = warehouse.save(rejected_files_table(table).name, error_summary)
    if strict:
        first_error = F.min(F.struct("object_key", "record_no", "reason"))
        bad_record_count, record = rejected.agg(
            F.sum("bad_records"), first_error
        ).first()
        if bad_record_count:
            raise BadRecordError(table.name, bad_record_count, *record)
    warehouse.overwrite(table, look_up(parsed, rejected, "object_key", "left_anti"))
    return warehouse.read(table)


@dataclass(frozen=True)
class BulkCopy:
    """A strict, resumable copy of all four staging tables, each from its own source."""

    warehouse: Warehouse
    data_dir: str
    plays: str | None = None
    players: str | None = None
    teams: str | None = None
    schedule: str | None = None

    def run(self, resume: bool = False) -> None:
        """Copy the tables in order, raising ``BadRecordError`` at the first with a bad record.

        A new run truncates all four tables and the exclusion list. Resuming skips loaded tables.
        """
        spark = self.warehouse.spark
        sources = (self.plays, self.players, self.teams, self.schedule)
        if not resume or not files.exists(spark, self._progress):
            files.write_text(spark, self._progress, "0")
            self.warehouse.recreate([*COPY_ORDER, EXCLUDED_FILES])
        for index in range(len(self.loaded()), len(COPY_ORDER)):
            table = COPY_ORDER[index]
            excluded = self.warehouse.read(EXCLUDED_FILES).filter(
                F.col("table_name") == table.name
            )
            records = read_source_records(spark, self.data_dir, table, sources[index])
            included = look_up(records, excluded, "object_key", "left_anti")
            copy_records(self.warehouse, included, table, strict=True)
            files.write_text(spark, self._progress, str(index + 1))

    def loaded(self) -> tuple[Table, ...]:
        return COPY_ORDER[
            : int(files.read_text(self.warehouse.spark, self._progress) or 0)
        ]

    def exclude_rejected(self) -> None:
        """Record the failed table's rejected files in ``excluded_files`` without moving them."""
        for table in COPY_ORDER[len(self.loaded()) :][:1]:
            rejected = self.warehouse.read_for_update(rejected_files_table(table))
            exclusions = rejected.select(F.lit(table.name).alias("table_name"), "*")
            existing = self.warehouse.read_for_update(EXCLUDED_FILES)
            self.warehouse.append(EXCLUDED_FILES, exclusions.subtract(existing))

    @property
    def _progress(self) -> str:
        return f"{self.warehouse.root}/_journal/bulk_copy.tables_loaded"


def copy_all_or_fail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plays: str | None = None,
    players: str | None = None,
    teams: str | None = None,
    schedule: str | None = None,
) -> DataFrame:
    """Retry the strict copy until it succeeds, excluding the rejected files after each failure.

    Returns one row per run and table with its status (loaded, kept, failed or not_reached), its row
    count after that run and, on failure, the bad record count and the first bad record.
    """
    copy = BulkCopy(
        Warehouse.at(spark, out_dir), data_dir, plays, players, teams, schedule
    )
    report, row_counts = [], {}
    for run_no in count(1):
        statuses = {table.name: "kept" for table in row_counts}
        failures = {}
        try:
            copy.run(resume=run_no > 1)
        except BadRecordError as error:
            statuses[error.table_name] = "failed"
            failures[error.table_name] = (
                error.bad_records,
                error.object_key,
                error.record_no,
            )
            copy.exclude_rejected()
        for table in copy.loaded()[len(row_counts) :]:
            statuses[table.name], row_counts[table] = (
                "loaded",
                copy.warehouse.read(table).count(),
            )
        for table in COPY_ORDER:
            row = (
                run_no,
                table.name,
                statuses.get(table.name, "not_reached"),
                row_counts.get(table, 0),
            )
            values = map(F.lit, (*row, *failures.get(table.name, [None] * 3)))
            report.append(F.struct(*values).cast(f"struct<{COPY_RUNS.ddl}>"))
        if not failures:
            return copy.warehouse.save(
                COPY_RUNS.name, spark.tvf.inline(F.array(*report))
            )


def _copy_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    source: str | None,
    strict: bool,
    table: Table,
) -> DataFrame:
    records = read_source_records(spark, data_dir, table, source)
    return copy_records(Warehouse.at(spark, out_dir), records, table, strict)


def copy_plays_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load play files into staging, rejecting files with a non-integer coordinate."""
    return _copy_to_staging(spark, data_dir, out_dir, source, strict, STAGING_PBP)


def copy_schedule_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load schedule files into staging, rejecting files with an invalid date."""
    return _copy_to_staging(spark, data_dir, out_dir, source, strict, STAGING_SCHEDULE)


def copy_players_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load player files into staging, keeping all values as unvalidated strings."""
    return _copy_to_staging(spark, data_dir, out_dir, source, strict, STAGING_PLAYERS)


def copy_teams_to_staging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load team files into staging, rejecting files with an invalid flag or an overlong tricode."""
    return _copy_to_staging(spark, data_dir, out_dir, source, strict, STAGING_TEAMS)
