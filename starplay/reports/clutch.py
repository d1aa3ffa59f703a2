"""Clutch shooting statistics for the final minutes of close games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id, is_made, is_shot, parse_clock_seconds
from starplay.schemas import PBP_DOCS
from starplay.sources.documents import (
    get_latest_fetches_with_plays,
    extract_play_columns,
)
from starplay.sources.tables import read_bodies

# Clutch time: the last five minutes of the fourth period or later, with a margin of at most five.
CLUTCH_PERIOD = 4
CLUTCH_SECONDS = 5 * 60
CLUTCH_MARGIN = 5


def split_clutch_shots(fetches: DataFrame) -> DataFrame:
    """Compute clutch and non-clutch shooting splits for each player season with a clutch shot."""
    columns = ["description", "player_id", "clock", "home_score", "visitor_score"]
    plays = (
        get_latest_fetches_with_plays(fetches, columns)
        .select(
            "game_id", "season", F.posexplode("periods").alias("period_no", "period")
        )
        .select("*", F.posexplode("period.pla").alias("play_no", "play"))
        .select("*", "period.p", *extract_play_columns(F.col("play"), columns))
    )
    # Each game comes from a single document, so its rows are already co-located.
    game_window = Window.partitionBy("game_id").orderBy("period_no", "play_no")
    margin = F.abs(F.col("home_score").cast("bigint") - F.col("visitor_score"))
    is_clutch = (
        (F.col("p") >= CLUTCH_PERIOD)
        & (F.col("gap_before") <= CLUTCH_MARGIN)
        & (parse_clock_seconds(F.col("clock")) <= CLUTCH_SECONDS)
    )
    shots = (
        plays.withColumn("gap_before", F.lag(margin).over(game_window))
        .filter(is_shot() & is_known_id("player_id"))
        .withColumns(
            {"clutch": is_clutch.eqNullSafe(True), "made": is_made().cast("int")}
        )
    )
    clutch, made = F.col("clutch"), F.col("made")
    player_stats = shots.groupBy("season", "player_id").agg(
        F.count_if(clutch).alias("clutch_shots"),
        F.count_if(clutch & (made == 1)).alias("clutch_made"),
        F.avg(F.when(clutch, made)).alias("clutch_pct"),
        F.avg(F.when(~clutch, made)).alias("other_pct"),
    )
    return player_stats.filter(F.col("clutch_shots") > 0)


def clutch_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's clutch and non-clutch shooting per season.

    The fact table has no clock or score columns, so this reads each game's latest document. The
    score margin is measured before the shot.
    """
    return split_clutch_shots(read_bodies(spark, data_dir, PBP_DOCS))
