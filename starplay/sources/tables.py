"""Read tables from a data directory, each stored as a file or directory ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.schemas import STAR_TABLES, Table
from starplay.sources import files

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema and column order."""
    df = spark.read.schema(table.ddl).parquet(table_path(data_dir, table.name))
    return df.select(*table.columns) if table.partition else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan uses at most half the cores; otherwise avoid a shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_bodies(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read document or file bodies for parsing, repartitioning small scans.

    Bodies compress so well that even a small scan is expensive to parse.
    """
    return spread(read_table(spark, data_dir, table), table.key)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read an append-only table as a stream, processing any backlog in bounded micro-batches."""
    path = table_path(data_dir, table.name)
    if files.is_file(spark, path):
        # A file stream only accepts a single file as a glob match, hence the braces.
        path = table_path(data_dir, f"{{{table.name}}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(table.ddl).parquet(path)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in table.columns.items()
    )
    return spark.range(0).select(*null_columns)


def register_views(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = STAR_TABLES
) -> None:
    """Register each table as a temporary view of the same name, for use in ``spark.sql``."""
    for table in tables:
        read_table(spark, data_dir, table).createOrReplaceTempView(table.name)
