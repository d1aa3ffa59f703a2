"""Read raw files from a landing directory or bucket as the jobs' input tables.

JSON documents land as ``<league>/<season>/schedule.json``, ``players.json``, ``teams.json`` and
``plays/<game id>.json``. A refetch may overwrite its file or add any dot-separated suffix to the
name, as in ``schedule.0105.json``. A file's modification time is used as its fetch time. Ties are
broken by file name, with the name that sorts last treated as the latest.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.schemas import CSV_OBJECTS, PBP_DOCS, ROSTER_DOCS, SCHEDULE_DOCS, Table
from starplay.sources import files
from starplay.sources.csv_files import (
    FOLDERS,
    parse_records,
    assemble_records_from_lines,
    split_objects_into_records,
)
from starplay.sources.tables import read_bodies, table_path

# For each document table: the file name pattern within a season, and the column it captures.
_DOCUMENT_PATH_PATTERNS = {
    SCHEDULE_DOCS: ("schedule", None),
    PBP_DOCS: ("plays/([^/.]+)", "game_id"),
    ROSTER_DOCS: ("(players|teams)", "kind"),
}


def _object_key(spark: SparkSession, directory: str) -> Column:
    """Return the path of each row's source file, relative to ``directory``."""
    prefix = files.get_qualified_path(spark, str(directory)).rstrip("/") + "/"
    # _metadata.file_path is percent-encoded, but filters on it are pushed down to the file listing.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(prefix) + 1)).alias("object_key")


def read_objects(
    spark: SparkSession, directory: str, since: datetime | None = None
) -> DataFrame:
    """Read one row per file: ``object_key`` (relative path), ``written_at`` (UTC) and ``body``.

    Files older than ``since``, or excluded by a downstream filter on the key, are never opened.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(directory))
    )
    modified_at = F.col("modificationTime")
    if since:
        files_df = files_df.filter(
            modified_at >= since.replace(tzinfo=since.tzinfo or timezone.utc)
        )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return files_df.select(
        _object_key(spark, directory),
        F.timestamp_add("MICROSECOND", F.unix_micros(modified_at), epoch).alias(
            "written_at"
        ),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def read_lines(spark: SparkSession, directory: str, prefix: str) -> DataFrame:
    """Read each ``line`` and its ``position`` from files whose ``object_key`` has the prefix."""
    object_key = _object_key(spark, directory)
    parent_dir = f"{directory}/{prefix}".rpartition("/")[0]
    scan_dir = parent_dir if files.exists(spark, parent_dir) else str(directory)
    lines_df = spark.read.text(scan_dir, lineSep="\n", recursiveFileLookup=True)
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return lines_df.filter(object_key.startswith(prefix)).select(
        object_key, position.alias("position"), F.make_valid_utf8("value").alias("line")
    )


def _has_object_table(spark: SparkSession, data_dir: str) -> bool:
    return files.exists(spark, table_path(data_dir, CSV_OBJECTS.name))


def _require_source_dirs(spark: SparkSession, data_dir: str) -> None:
    if not set(FOLDERS.values()) & set(files.list_names(spark, str(data_dir))):
        expected = ", ".join([f"{CSV_OBJECTS.name}.parquet", *FOLDERS.values()])
        raise FileNotFoundError(f"{data_dir} holds none of {expected}.")


def read_csv_objects(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Read one row per small source file, from ``csv_objects`` if it exists or else raw files."""
    if _has_object_table(spark, data_dir):
        objects_df = read_bodies(spark, data_dir, CSV_OBJECTS)
    else:
        _require_source_dirs(spark, data_dir)
        objects_df = read_objects(spark, data_dir)
    return objects_df.filter(F.col("object_key").startswith(prefix))


def read_source_records(
    spark: SparkSession, data_dir: str, table: Table, source: str | None = None
) -> DataFrame:
    """Read the source records for a staging table and parse them with ``parse_records``.

    ``source`` is a directory, a path prefix or a single file, and defaults to the table's source
    directory. A relative source is matched against the keys of the ``csv_objects`` table in
    ``data_dir``, or against its files if that table is missing. Raw files are read line by line.
    """
    directory = str(data_dir)
    prefix = str(source or f"{FOLDERS[table]}/")
    if prefix.startswith("/") or ":/" in prefix:
        directory, _, prefix = prefix.rpartition("/")
    elif _has_object_table(spark, data_dir):
        return parse_records(
            split_objects_into_records(read_csv_objects(spark, data_dir, prefix)), table
        )
    parent_dir, _, name_prefix = f"{directory}/{prefix}".rpartition("/")
    if not source:
        _require_source_dirs(spark, data_dir)
    elif not any(
        name.startswith(name_prefix) for name in files.list_names(spark, parent_dir)
    ):
        raise FileNotFoundError(f"No path begins with {directory}/{prefix}.")
    return parse_records(
        assemble_records_from_lines(read_lines(spark, directory, prefix)), table
    )


def extract_landed_documents(objects_df: DataFrame, table: Table) -> DataFrame:
    """Map a document table's files to its columns, with ``object_key`` in place of ``doc_id``."""
    name_pattern, captured_column = _DOCUMENT_PATH_PATTERNS[table]
    pattern = rf"\A([^/]+)/([0-9]{{4}})/{name_pattern}(?:\.[^/]*)?\.json\z"

    def extract_group(group: int) -> Column:
        return F.regexp_extract("object_key", pattern, group)

    return objects_df.filter(F.col("object_key").rlike(pattern)).select(
        "object_key",
        extract_group(1).alias("league"),
        extract_group(2).try_cast("int").alias("season"),
        *([extract_group(3).alias(captured_column)] if captured_column else []),
        F.col("written_at").alias("fetched_at"),
        "body",
    )
