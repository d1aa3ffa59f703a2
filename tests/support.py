"""Helpers for comparing Spark results with DuckDB and with plain Python values."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay import schemas
from starplay.catalog import Job, get_result_sql
from starplay.session import MAX_BROADCAST_BYTES, ROWS_PER_TASK

INPUT_TABLES = [
    *schemas.DOCUMENT_TABLES,
    schemas.CSV_OBJECTS,
    *schemas.STAGING_TABLES,
    *schemas.STAR_TABLES,
]

# Surrogate keys differ between runs, so the reference SQL for some jobs omits pk_id.
_WITHOUT_KEYS_SUFFIX = "_without_keys"

_LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    MAX_BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "3",
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job failure at a chosen point."""


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_large_data_session(spark: SparkSession) -> SparkSession:
    """Create a session that treats small data as large: many partitions, hot keys and no broadcasts."""
    session = spark.newSession()
    for name, value in _LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


def stored(spark: SparkSession, data_dir: Path | str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def data_file_mtimes(data_dir: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet and CSV file under a directory."""
    paths = (
        path for path in data_dir.rglob("*") if path.suffix in (".parquet", ".csv")
    )
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in an in-process DuckDB with the tables in data_dir registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        if path.exists():
            source = f"{path}/**/*.parquet" if path.is_dir() else path
            columns = ", ".join(table.columns)
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT {columns} FROM '{source}'"
            )
    return connection.execute(sql)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=_sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    cursor = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower()))
        for name, duckdb_type, *_ in cursor.description
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"got {result.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(result, cursor.fetchall())


def has_reference_sql(job: Job) -> bool:
    return bool(get_result_sql(job) or get_result_sql(job, _WITHOUT_KEYS_SUFFIX))


def assert_unique_keys(plays: DataFrame) -> None:
    keys = [row.pk_id for row in plays.select("pk_id").collect()]
    assert None not in keys and len(set(keys)) == len(keys), "keys are null or repeated"


def assert_matches_reference_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the result matches the job's reference SQL run on the tables in data_dir."""
    if sql := get_result_sql(job):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert_matches_sql(
            result.drop("pk_id"), get_result_sql(job, _WITHOUT_KEYS_SUFFIX), data_dir
        )
        assert_unique_keys(result)
