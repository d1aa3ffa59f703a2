"""Shooting leaderboards. Plays are aggregated per player before any ranking or join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import (
    UNITS_PER_FOOT,
    is_shot_attempt,
    is_shot_made,
    full_name,
    is_known_id,
    squared_distance,
)
from starplay.operators.ranking import top_n_per_group
from starplay.schemas import PLAY_BY_PLAY, PLAYERS
from starplay.sources.tables import read_table

DEFAULT_TOP_N = 5

# Distances in feet. A shot on the boundary of two bands is assigned to the one listed first.
DISTANCE_BANDS = (10, 20, 15)
BAND_TOLERANCE_FEET = 2.5


def _aggregate_attempts(
    plays: DataFrame, shot_type: str, *group_keys: str
) -> DataFrame:
    attempts = plays.filter(is_shot_attempt(shot_type) & is_known_id("player_id"))
    return attempts.groupBy(*group_keys, "player_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_shot_made(shot_type)).alias("made"),
    )


def _with_player_names(leaders: DataFrame, players: DataFrame) -> DataFrame:
    player_names = players.groupBy("player_id").agg(
        F.min(full_name()).alias("full_name")
    )
    return leaders.join(player_names, "player_id", "left")


def rank_shooters(
    plays: DataFrame, players: DataFrame, shot_type: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank players by attempts and by makes for a shot type, breaking ties on the other metric."""
    totals = _aggregate_attempts(plays, shot_type).withColumn(
        "ranking", F.explode(F.lit(["attempts", "made"]))
    )
    metric = F.when(F.col("ranking") == "made", F.col("made")).otherwise(
        F.col("attempts")
    )
    order_by = [metric.desc(), F.desc("attempts"), F.desc("made"), "player_id"]
    leaders = _with_player_names(
        top_n_per_group(totals, ["ranking"], order_by, places), players
    )
    return leaders.select(
        "ranking", "place", "player_id", "full_name", "attempts", "made"
    )


def distance_band(bands: Sequence[int] = DISTANCE_BANDS) -> Column:
    """Return the first band within tolerance of the shot distance, or null if none matches.

    Comparing squared distances avoids rounding errors at band boundaries.
    """

    def is_in_band(feet: int) -> Column:
        min_distance = max(feet - BAND_TOLERANCE_FEET, 0) * UNITS_PER_FOOT
        max_distance = (feet + BAND_TOLERANCE_FEET) * UNITS_PER_FOOT
        return squared_distance().between(min_distance**2, max_distance**2)

    return F.coalesce(*(F.when(is_in_band(feet), feet) for feet in bands))


def rank_jump_shooters(
    plays: DataFrame,
    players: DataFrame,
    bands: Sequence[int] = DISTANCE_BANDS,
    places: int = DEFAULT_TOP_N,
    min_attempts: int = 1,
) -> DataFrame:
    """Rank jump shooters by efficiency within each distance band, breaking ties by most attempts."""
    banded_plays = plays.withColumn("band_feet", distance_band(bands)).dropna(
        subset="band_feet"
    )
    totals = _aggregate_attempts(banded_plays, "2pt", "band_feet").filter(
        F.col("attempts") >= min_attempts
    )
    player_stats = totals.withColumn("efficiency", F.col("made") / F.col("attempts"))
    order_by = [F.desc("efficiency"), F.desc("attempts"), "player_id"]
    return _with_player_names(
        top_n_per_group(player_stats, ["band_feet"], order_by, places), players
    ).select(
        "band_feet", "place", "player_id", "full_name", "attempts", "made", "efficiency"
    )


def top_three_point_shooters(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top three-point shooters, ranked separately by attempts and by makes."""
    plays = read_table(spark, data_dir, PLAY_BY_PLAY)
    return rank_shooters(plays, read_table(spark, data_dir, PLAYERS), "3pt", places)


def top_two_point_shooters(
    spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top two-point shooters, ranked separately by attempts and by makes.

    Only jump shots are counted, matching the dashboard's definition of two-point shooting.
    """
    plays = read_table(spark, data_dir, PLAY_BY_PLAY)
    return rank_shooters(plays, read_table(spark, data_dir, PLAYERS), "2pt", places)


def jump_shot_leaders_by_distance(
    spark: SparkSession,
    data_dir: str,
    places: int = DEFAULT_TOP_N,
    min_attempts: int = 1,
) -> DataFrame:
    """Rank jump shooters by shooting percentage in the 10, 15 and 20 foot distance bands.

    By default a single attempt qualifies; raise ``min_attempts`` to exclude small samples.
    """
    plays = read_table(spark, data_dir, PLAY_BY_PLAY)
    players = read_table(spark, data_dir, PLAYERS)
    return rank_jump_shooters(plays, players, places=places, min_attempts=min_attempts)
