"""Dashboard profiles and monthly shooting splits, queried by name or precomputed for all players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import (
    SHOT_TYPES,
    is_shot_attempt,
    is_shot_made,
    full_name,
    is_known_id,
    month_start,
)
from starplay.operators.joins import filter_by_keys
from starplay.schemas import PLAY_BY_PLAY, PLAYERS, TEAMS
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse

# The dashboard's default player and maximum rows per page.
FEATURED_PLAYER = "Tavrin Okselund"
PAGE_SIZE = 500

_PROFILE_COLUMNS = [
    "player_id",
    "team_id",
    "full_name",
    "position",
    "college_name",
    "team_name",
]


def filter_players_by_name(
    players: DataFrame, name: str, player_id: str | None = None
) -> DataFrame:
    """Filter players by exact full name; ``player_id`` disambiguates duplicate names."""
    matches = players.filter(full_name() == name)
    return (
        matches
        if player_id is None
        else matches.filter(F.col("player_id") == player_id)
    )


def build_profiles(plays: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Join player details to each franchise they played for, with first and last game dates.

    Uses the play's team rather than the player's current team, so traded players have several rows.
    """
    player_teams = plays.groupBy("player_id", "team_id").agg(
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )
    players_with_names = players.withColumn("full_name", full_name())
    player_details = players_with_names.select(
        "player_id", "full_name", "position", "college_name"
    )
    franchises = teams.filter("isnbafranchise").selectExpr(
        "team_id", "full_name AS team_name"
    )
    return (
        player_teams.join(
            player_details.dropna(subset="full_name").distinct(), "player_id"
        )
        .join(franchises.distinct(), "team_id")
        .select(*_PROFILE_COLUMNS, "first_game_date", "last_game_date")
    )


def look_up_profile(
    plays: DataFrame, selected_players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the first page of profiles for ``selected_players``."""
    profiles = build_profiles(
        filter_by_keys(plays, selected_players, "player_id"), selected_players, teams
    )
    return (
        profiles.select(*_PROFILE_COLUMNS)
        .orderBy(*map(F.asc_nulls_last, _PROFILE_COLUMNS))
        .limit(PAGE_SIZE)
    )


def build_monthly_splits(plays: DataFrame) -> DataFrame:
    """Aggregate attempts, makes and shooting percentage for each shot type by player and month."""
    agg_exprs = []
    for shot_type in SHOT_TYPES:
        attempts = F.count_if(is_shot_attempt(shot_type))
        made = F.count_if(is_shot_made(shot_type))
        agg_exprs += [
            attempts.alias(f"attempts_{shot_type}"),
            made.alias(f"made_{shot_type}"),
            F.try_divide(made, attempts).alias(f"pct_{shot_type}"),
        ]
    return plays.groupBy("player_id", month_start().alias("month_start")).agg(
        *agg_exprs
    )


def look_up_splits(plays: DataFrame, selected_players: DataFrame) -> DataFrame:
    """Return combined monthly shooting percentages for ``selected_players``.

    Each play is counted once per matching player row, so duplicate IDs carry more weight.
    """
    splits = build_monthly_splits(filter_by_keys(plays, selected_players, "player_id"))
    player_row_counts = selected_players.groupBy("player_id").agg(
        F.count("*").alias("listings")
    )

    def weighted_sum(column: str) -> Column:
        return F.sum(F.col(column) * F.col("listings"))

    percentages = (
        F.try_divide(
            weighted_sum(f"made_{shot_type}"), weighted_sum(f"attempts_{shot_type}")
        ).alias(f"pct_{shot_type}")
        for shot_type in SHOT_TYPES
    )
    by_month = splits.join(player_row_counts, "player_id").groupBy(
        F.month("month_start").alias("month_num"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        F.year("month_start").alias("game_year"),
    )
    return by_month.agg(*percentages).orderBy("game_year", "month_num").limit(PAGE_SIZE)


def player_profile(
    spark: SparkSession,
    data_dir: str,
    name: str = FEATURED_PLAYER,
    player_id: str | None = None,
) -> DataFrame:
    """Return a player's details and franchise history for the dashboard header.

    There is one row per player ID and franchise, so trades and duplicate names yield several rows.
    """
    return look_up_profile(
        read_table(spark, data_dir, PLAY_BY_PLAY),
        filter_players_by_name(read_table(spark, data_dir, PLAYERS), name, player_id),
        read_table(spark, data_dir, TEAMS),
    )


def monthly_shooting_splits(
    spark: SparkSession,
    data_dir: str,
    name: str = FEATURED_PLAYER,
    player_id: str | None = None,
) -> DataFrame:
    """Return a player's monthly shooting percentages for the dashboard chart.

    There is one row per month with plays. The three rates are fractions, or null with no attempts.
    """
    return look_up_splits(
        read_table(spark, data_dir, PLAY_BY_PLAY),
        filter_players_by_name(read_table(spark, data_dir, PLAYERS), name, player_id),
    )


def dashboard_player_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all player profiles, sorted by name for dashboard lookups."""
    profiles = build_profiles(
        *(
            read_table(spark, data_dir, table)
            for table in (PLAY_BY_PLAY, PLAYERS, TEAMS)
        )
    )
    warehouse = Warehouse.at(spark, out_dir)
    return warehouse.save(
        "player_profiles", profiles, lookup_by=["full_name", "player_id"]
    )


def dashboard_monthly_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all monthly shooting splits, sorted by player ID to keep same-name players separate."""
    plays = read_table(spark, data_dir, PLAY_BY_PLAY).filter(is_known_id("player_id"))
    return Warehouse.at(spark, out_dir).save(
        "monthly_splits",
        build_monthly_splits(plays),
        lookup_by=["player_id", "month_start"],
    )
