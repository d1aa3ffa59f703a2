"""Audits of delivered CSV files, to be run before they are copied into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.combine import union_all
from starplay.operators.joins import look_up
from starplay.schemas import STAGING_TABLES, STAGING_PBP
from starplay.session import checkpoint
from starplay.sources.csv_files import FOLDERS, split_fields, extract_first_record
from starplay.sources.landing import read_csv_objects, read_source_records
from starplay.sources.warehouse import Warehouse


def find_stale_objects(objects: DataFrame) -> DataFrame:
    """Return all but the latest play file for each game. Contents are compared by SHA-256 hash."""
    first_record = extract_first_record(F.col("body"))
    # Retry with a closing quote so the game code parses even if a later field is unterminated.
    fields = F.coalesce(
        split_fields(first_record), split_fields(F.concat(first_record, F.lit('"')))
    )
    file_metadata = objects.select(
        F.get(fields, list(STAGING_PBP.columns).index("game_code")).alias("game_code"),
        F.struct("written_at", "object_key", F.sha2("body", 256).alias("digest")).alias(
            "file"
        ),
    )
    game_files = checkpoint(file_metadata).filter(F.col("game_code") != "")
    games = game_files.groupBy("game_code").agg(
        F.max("file").alias("current"), F.count("*").alias("n")
    )
    file_versions = look_up(game_files, games.filter(F.col("n") > 1), "game_code")
    return file_versions.filter(F.col("file") != F.col("current")).select(
        "file.object_key",
        "game_code",
        F.col("current.object_key").alias("current_key"),
        (F.col("file.digest") == F.col("current.digest")).alias("identical"),
    )


def csv_load_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return every CSV record that would make the bulk copy reject its file."""
    columns = "object_key", "record_no", F.col("fault").alias("reason")
    records = union_all(
        read_source_records(spark, data_dir, table).select(*columns)
        for table in STAGING_TABLES
    )
    errors = records.dropna(subset="reason")
    return Warehouse.at(spark, out_dir).save("csv_load_errors", errors)


def stale_csv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the play files superseded by a later file for the same game.

    The bulk copy loads every file, so these would duplicate their games. No files are deleted.
    """
    return find_stale_objects(
        read_csv_objects(spark, data_dir, f"{FOLDERS[STAGING_PBP]}/")
    )
