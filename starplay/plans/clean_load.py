"""Strict load that enforces the star schema's primary key and foreign key constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id
from starplay.functions.text import first_matching_reason
from starplay.operators.joins import look_up
from starplay.schemas import (
    DIMENSIONS,
    GAME_KEYS,
    GAME_SCHEDULE,
    PLAY_BY_PLAY,
    PLAY_COLUMNS,
    PLAYERS,
    STAGING_PBP,
    TEAMS,
    Table,
)
from starplay.session import checkpoint, run_concurrently
from starplay.sources.tables import read_table
from starplay.sources.warehouse import ARRIVAL, Warehouse


def validate_dimension(staged: DataFrame, table: Table) -> DataFrame:
    """Drop exact duplicates and add a rejection ``reason``, which is null for valid rows.

    Conflicting rows that share a key are all rejected.
    """
    deduplicated = staged.select(*table.columns).distinct()
    null_checks = {"null_key": F.col(table.key).isNull()}
    if "game_date" in table.columns:
        null_checks["null_date"] = F.col("game_date").isNull()
    complete = deduplicated.filter(first_matching_reason(null_checks).isNull())
    conflicts = complete.groupBy(table.key).count().filter(F.col("count") > 1)
    reason = first_matching_reason(
        null_checks | {"conflicting_rows": F.col("count").isNotNull()}
    )
    validated = look_up(deduplicated, conflicts, table.key, "left")
    return validated.select(*table.columns, reason.alias("reason"))


def validate_plays(
    staged: DataFrame, schedule: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add each play's game date and first rejection ``reason`` using the validated dimensions."""
    plays = staged.withColumn(ARRIVAL, F.monotonically_increasing_id())
    plays = look_up(plays, schedule.select(*GAME_KEYS), "game_code", "left")
    for key, dimension in {"player_id": players, "team_id": teams}.items():
        # There are far fewer orphan ids than dimension ids, so joining them rarely needs a shuffle.
        used_ids = staged.filter(is_known_id(key)).select(key).distinct()
        orphans = used_ids.join(dimension, key, "left_anti").withColumn(
            f"bad_{key}", F.lit(True)
        )
        plays = look_up(plays, checkpoint(orphans), key, "left")
    reasons = {
        "no_game": F.col("game_date").isNull(),
        "no_player": F.col("bad_player_id"),
        "no_team": F.col("bad_team_id"),
    }
    return plays.select(
        *GAME_KEYS,
        *PLAY_COLUMNS,
        ARRIVAL,
        first_matching_reason(reasons).alias("reason"),
    )


def _load_or_quarantine(
    warehouse: Warehouse, table: Table, validated: DataFrame
) -> DataFrame:
    """Write valid rows to the table; save the rest to ``quarantined_<table>`` and return those."""
    validated = checkpoint(validated)
    is_valid = F.col("reason").isNull()
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(table, validated.filter(is_valid)),
        lambda: warehouse.save(
            f"quarantined_{table.name}", validated.filter(~is_valid).drop(ARRIVAL)
        ),
    )
    return quarantined


def clean_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the star schema, enforcing key constraints; return each staged play with its outcome."""
    warehouse = Warehouse.at(spark, out_dir)

    def load_dimension(table: Table) -> None:
        staged = read_table(spark, data_dir, DIMENSIONS[table])
        _load_or_quarantine(warehouse, table, validate_dimension(staged, table))

    run_concurrently(spark, *(partial(load_dimension, table) for table in DIMENSIONS))
    validated = validate_plays(
        read_table(spark, data_dir, STAGING_PBP),
        warehouse.read(GAME_SCHEDULE),
        warehouse.read(PLAYERS),
        warehouse.read(TEAMS),
    )
    quarantined = _load_or_quarantine(warehouse, PLAY_BY_PLAY, validated)
    loaded = (
        warehouse.read(PLAY_BY_PLAY)
        .drop("pk_id")
        .withColumn("outcome", F.lit("loaded"))
    )
    return loaded.unionByName(quarantined.withColumnRenamed("reason", "outcome"))
