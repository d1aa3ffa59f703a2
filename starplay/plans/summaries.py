"""Maintain a monthly shooting summary incrementally, without rescanning the fact table.

Per-game counts are stored alongside the totals. This allows a redelivered game's previous counts
to be removed, and makes applying a delivery idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id, is_made, is_shot, month_start
from starplay.operators.joins import look_up, filter_by_key_range
from starplay.plans.incremental import get_staged_games
from starplay.schemas import PLAY_BY_PLAY, STAGING_PBP, STAGING_SCHEDULE, Table
from starplay.session import checkpoint
from starplay.sources.tables import read_table
from starplay.sources.warehouse import (
    Warehouse,
    filter_partitions,
    get_partition_values,
)

SHOOTING_TOTALS = Table(
    "shooting_totals",
    {"player_id": "string", "month_start": "date", "shots": "bigint", "made": "bigint"},
    partition="month_start",
    order=("player_id",),
)
SHOOTING_BY_GAME = Table(
    "shooting_by_game",
    {"game_code": "string", **SHOOTING_TOTALS.columns},
    partition="month_start",
    order=("game_code",),
)

_BUILD_MARKER_PATH = "_journal/shooting_totals.built"


def _count_shots(plays: DataFrame, *group_keys: str) -> DataFrame:
    shots = plays.filter(is_shot() & is_known_id("player_id"))
    return shots.groupBy("player_id", *group_keys).agg(
        F.count("*").alias("shots"), F.count_if(is_made()).alias("made")
    )


def _aggregate_by_month(game_counts: DataFrame) -> DataFrame:
    return game_counts.groupBy("player_id", "month_start").agg(
        F.sum("shots").alias("shots"), F.sum("made").alias("made")
    )


def build_totals(warehouse: Warehouse, plays: DataFrame) -> None:
    """Rebuild the summary from the full fact table."""
    plays_with_month = plays.withColumn("month_start", month_start())
    warehouse.overwrite(
        SHOOTING_BY_GAME, _count_shots(plays_with_month, "game_code", "month_start")
    )
    warehouse.overwrite(
        SHOOTING_TOTALS, _aggregate_by_month(warehouse.read(SHOOTING_BY_GAME))
    )
    warehouse.mark(_BUILD_MARKER_PATH)


def update_totals(
    warehouse: Warehouse, staged: DataFrame, schedule: DataFrame
) -> list[str]:
    """Replace the shot counts of the staged games and return the rewritten month partitions."""
    games = checkpoint(
        get_staged_games(staged, schedule).select(
            "game_code", month_start().alias("month_start")
        )
    )
    existing = warehouse.read_for_update(SHOOTING_BY_GAME)
    existing_games = (
        filter_by_key_range(existing, games, "game_code")
        .select(*games.columns)
        .distinct()
    )
    stale_games = existing_games.join(games, "game_code", "left_semi")
    months = get_partition_values(SHOOTING_BY_GAME, stale_games.union(games))
    unchanged = look_up(
        filter_partitions(SHOOTING_BY_GAME, existing, months),
        games,
        "game_code",
        "left_anti",
    )
    game_counts = unchanged.unionByName(
        look_up(_count_shots(staged, "game_code"), games, "game_code")
    )
    # Write the totals first: until the per-game counts change, a retry finds the same months.
    warehouse.settle(SHOOTING_TOTALS)
    warehouse.rewrite(SHOOTING_TOTALS, _aggregate_by_month(game_counts), months)
    warehouse.rewrite(SHOOTING_BY_GAME, game_counts, months)
    return months


def maintain_shooting_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the staged delivery to the players' monthly shot totals, and return the totals."""
    warehouse = Warehouse.at(spark, out_dir)
    if not warehouse.is_marked(_BUILD_MARKER_PATH):
        build_totals(warehouse, read_table(spark, data_dir, PLAY_BY_PLAY))
    staged = read_table(spark, data_dir, STAGING_PBP)
    update_totals(warehouse, staged, read_table(spark, data_dir, STAGING_SCHEDULE))
    return warehouse.read(SHOOTING_TOTALS)
