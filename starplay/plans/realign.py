"""Backfill the players dimension for players that appear in the fact table before any roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id
from starplay.functions.text import empty_to_null
from starplay.operators.joins import filter_by_keys
from starplay.schemas import PLAY_BY_PLAY, PLAYERS
from starplay.session import checkpoint
from starplay.sources.tables import create_empty_df, read_table
from starplay.sources.warehouse import Warehouse

# For these play types, the description has only the last name between the team tag and the action.
_LAST_NAME_PATTERN = (
    r"\A\[[^\]]*\] ([^\n]+?) (?:3pt Shot|Foul|Free Throw|Rebound|Substitution|Turnover)"
)


def infer_missing_players(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Infer the most frequent last name and latest team of each player missing from ``players``."""
    referenced_ids = (
        plays.filter(is_known_id("player_id")).select("player_id").distinct()
    )
    existing_ids = players.select("player_id").distinct()
    missing_ids = checkpoint(
        referenced_ids.join(existing_ids, "player_id", "left_anti")
    )
    name = empty_to_null(F.regexp_extract("description", _LAST_NAME_PATTERN, 1)).alias(
        "name"
    )
    team_record = F.when(
        is_known_id("team_id"), F.struct("game_date", "pk_id", "team_id")
    )
    name_variants = filter_by_keys(plays, missing_ids, "player_id").groupBy(
        "player_id", name
    )
    name_variants = name_variants.agg(
        F.count("*").alias("plays"), F.max(team_record).alias("latest")
    )
    most_frequent = F.min(
        F.when(F.col("name").isNotNull(), F.struct(-F.col("plays"), "name"))
    )
    return name_variants.groupBy("player_id").agg(
        most_frequent["name"].alias("last_name"),
        F.max("latest")["team_id"].alias("team_id"),
        F.sum("plays").alias("plays"),
    )


def add_unlisted_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert placeholder rows for players with plays but no roster entry, and return those players.

    Without a placeholder, joins to the players dimension drop the player's plays. Its values are
    inferred from the plays, and ``upsert_players`` replaces it once the player appears on a roster.
    """
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.start_from(data_dir, [PLAYERS])
    plays = read_table(spark, data_dir, PLAY_BY_PLAY)
    inferred = checkpoint(
        infer_missing_players(plays, warehouse.read_for_update(PLAYERS))
    )
    placeholders = create_empty_df(spark, PLAYERS).unionByName(
        inferred, allowMissingColumns=True
    )
    warehouse.append(PLAYERS, placeholders)
    return inferred
