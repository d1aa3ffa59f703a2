"""Full loads from staging into the star schema, without merging or deduplicating rows or keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.combine import union_all
from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups
from starplay.schemas import (
    DIMENSIONS,
    PLAY_BY_PLAY,
    STAGING_PBP,
    STAGING_SCHEDULE,
    STAR_TABLES,
    Table,
)
from starplay.session import run_concurrently
from starplay.sources.tables import read_table
from starplay.sources.warehouse import ARRIVAL, Warehouse

# Batch id for rows quarantined by a full load; they replace those from the previous full load.
FULL_LOAD = "full-load"


def date_plays(staged: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``game_date`` to staged plays by inner joining dated schedule rows on game code.

    Plays of unscheduled games are dropped, and duplicate schedule rows duplicate their plays. The
    staging order is kept in a column so that surrogate keys can be assigned in that order.
    """
    dates = schedule.filter(F.col("game_date").isNotNull()).select(
        "game_code", "game_date"
    )
    plays = staged.filter(F.col("game_code").isNotNull())
    return look_up(
        plays.withColumn(ARRIVAL, F.monotonically_increasing_id()), dates, "game_code"
    )


def with_dense_keys(plays: DataFrame) -> DataFrame:
    """Assign consecutive keys from 0 in game date order. This requires a global sort."""
    single_group = plays.withColumn("group", F.lit(0))
    ordered = OrderedGroups.split(
        single_group, ["group"], ["game_date", "game_code", ARRIVAL]
    )
    return ordered.running_sums(place=F.lit(1)).rows.withColumn(
        "pk_id", F.col("place") - 1
    )


def fill_fact(warehouse: Warehouse, staging_dir: str, dense_keys: bool = False) -> None:
    """Overwrite the fact table from staging; plays with a null game date go to undated_plays."""
    staged = read_table(warehouse.spark, staging_dir, STAGING_PBP)
    schedule = read_table(warehouse.spark, staging_dir, STAGING_SCHEDULE)
    undated_games = schedule.filter(F.col("game_date").isNull()).select(
        "game_id", "game_code"
    )
    plays, undated_plays = run_concurrently(
        warehouse.spark,
        partial(date_plays, staged, schedule),
        partial(look_up, staged, undated_games, "game_code"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(
            PLAY_BY_PLAY, with_dense_keys(plays) if dense_keys else plays
        ),
        partial(warehouse.set_aside, "undated_plays", undated_plays, FULL_LOAD),
    )


def set_aside_keyless(
    warehouse: Warehouse, table: Table, staged: DataFrame, delivery: str | None = None
) -> None:
    """Quarantine staged rows with a null key in ``keyless_<table>``."""
    warehouse.set_aside(
        f"keyless_{table.name}", staged.filter(F.col(table.key).isNull()), delivery
    )


def insert_dimensions(
    warehouse: Warehouse, staging_dir: str, replace: bool = False
) -> None:
    """Append staged rows with non-null keys to each dimension, or overwrite it if ``replace``."""
    write, delivery = (
        (warehouse.overwrite, FULL_LOAD) if replace else (warehouse.append, None)
    )
    jobs = []
    for table, staging in DIMENSIONS.items():
        staged = read_table(warehouse.spark, staging_dir, staging)
        jobs.append(partial(write, table, staged.dropna(subset=table.key)))
        jobs.append(partial(set_aside_keyless, warehouse, table, staged, delivery))
    run_concurrently(warehouse.spark, *jobs)


def count_non_nulls_by_column(name: str, rows: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, the table's row count and its non-null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled"),
        )
        for ordinal, column in enumerate(rows.columns, 1)
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def load_play_by_play(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dense_keys: bool = False,
) -> DataFrame:
    """Overwrite the fact table with the staged plays, adding game dates and new surrogate keys.

    The inner join drops unscheduled games and duplicates games that are scheduled twice;
    ``load_reconciliation`` predicts both. Keys have gaps unless ``dense_keys`` is set, which is
    slower but lets them fit a 32-bit column in downstream systems.
    """
    warehouse = Warehouse.at(spark, out_dir)
    fill_fact(warehouse, data_dir, dense_keys)
    return warehouse.read(PLAY_BY_PLAY)


def load_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append staged dimension rows with non-null keys; return all three tables cast to strings.

    This is not idempotent: running it twice duplicates the rows. The upserts are safe to rerun.
    """
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.start_from(data_dir, DIMENSIONS)
    insert_dimensions(warehouse, data_dir)
    return union_all(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_key"),
            F.array(*(F.col(name).cast("string") for name in table.columns)).alias(
                "row_values"
            ),
        )
        for table in DIMENSIONS
    )


def rebuild_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from staging, and return the non-null count of each column.

    The counts make empty tables and all-null columns easy to spot.
    """
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.recreate(STAR_TABLES)
    run_concurrently(
        spark,
        lambda: fill_fact(warehouse, data_dir),
        lambda: insert_dimensions(warehouse, data_dir),
    )
    return union_all(
        count_non_nulls_by_column(table.name, warehouse.read(table))
        for table in STAR_TABLES
    )
