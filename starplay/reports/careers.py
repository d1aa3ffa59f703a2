"""Career reports: player attributes, scoring by background and team history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id, points
from starplay.functions.text import (
    empty_to_null,
    is_full_match,
    missing_to_null,
    parse_date,
)
from starplay.operators.ordered import collapse_runs
from starplay.schemas import GAME_KEYS, PLAY_BY_PLAY, PLAYERS
from starplay.sources.tables import read_table

# Maps each background category to its source column.
BACKGROUND_COLUMNS = {
    "college": "college_name",
    "country": "country",
    "draft_year": "draft_season_year",
}


def cast_player_columns(players: DataFrame) -> DataFrame:
    """Cast string columns to integers, dates and booleans; invalid values become null."""

    def clean_string(column: str) -> Column:
        return missing_to_null(F.col(column))

    def parse_int(column: str) -> Column:
        return F.when(
            is_full_match(F.col(column), "[0-9]{1,4}"), F.col(column).try_cast("int")
        )

    active_flag = F.col("isactive")
    return players.select(
        "player_id",
        empty_to_null(
            F.concat_ws(" ", clean_string("first_name"), clean_string("last_name"))
        ).alias("full_name"),
        F.when(active_flag.isin("True", "False"), active_flag == "True").alias(
            "is_active"
        ),
        (12 * parse_int("height_feet") + parse_int("height_inches")).alias(
            "total_inches"
        ),
        parse_int("weight_pound").alias("pounds"),
        parse_date(F.col("date_of_birth")).alias("birth_date"),
        parse_int("draft_season_year").alias("draft_year"),
        parse_int("draft_round").alias("draft_round"),
        parse_int("draft_pick_num").alias("draft_pick"),
        clean_string("college_name").alias("college_name"),
        clean_string("country").alias("country"),
    )


def find_stints(plays: DataFrame) -> DataFrame:
    """Return one row per stint, a player's consecutive games for the same team.

    To tolerate team ID typos, each game uses the most frequent team among the player's plays.
    """
    appearances = (
        plays.filter(is_known_id("player_id") & is_known_id("team_id"))
        .groupBy("player_id", *GAME_KEYS, "team_id")
        .count()
        .groupBy("player_id", *GAME_KEYS)
        .agg(F.min(F.struct(-F.col("count"), "team_id"))["team_id"].alias("team_id"))
    )
    return collapse_runs(
        appearances, ["player_id"], ["game_date", "game_code"], "team_id"
    ).select(
        "player_id",
        F.col("run_no").cast("int").alias("stint_no"),
        "team_id",
        F.col("first.game_date").alias("first_date"),
        F.col("last.game_date").alias("last_date"),
        F.col("length").alias("games"),
        F.col("next").isNull().alias("is_latest"),
    )


def aggregate_scoring_by_background(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate points and find the top scorer for each college, country and draft class."""
    label_columns = (
        F.coalesce(missing_to_null(F.col(column)), F.lit("unknown")).alias(background)
        for background, column in BACKGROUND_COLUMNS.items()
    )
    backgrounds = players.select("player_id", *label_columns)
    backgrounds = backgrounds.unpivot(
        "player_id", list(BACKGROUND_COLUMNS), "background", "label"
    ).distinct()
    player_points = plays.groupBy("player_id").agg(F.sum(points()).alias("scored"))
    return (
        backgrounds.join(player_points, "player_id", "left")
        .fillna({"scored": 0})
        .groupBy("background", "label")
        .agg(
            F.count("*").alias("player_count"),
            F.sum("scored").alias("points"),
            F.avg("scored").alias("points_per_player"),
            F.min(F.struct(-F.col("scored"), "player_id"))["player_id"].alias(
                "top_player_id"
            ),
        )
    )


def typed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with string columns cast to integers, dates and booleans.

    Rows are not deduplicated or filtered. Values that cannot be parsed become null.
    """
    return cast_player_columns(read_table(spark, data_dir, PLAYERS))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's sequence of team stints from the play-by-play data.

    Returning to a former team starts a new stint; a new season does not.
    """
    return find_stints(read_table(spark, data_dir, PLAY_BY_PLAY))


def scoring_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate career points by college, by country and by draft year.

    Players without plays are included with zero points, and missing labels default to "unknown".
    """
    return aggregate_scoring_by_background(
        read_table(spark, data_dir, PLAY_BY_PLAY), read_table(spark, data_dir, PLAYERS)
    )
