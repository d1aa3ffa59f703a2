"""Pace and efficiency ratings, based on possessions counted play by play rather than estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import (
    FREE_THROW_EVENT,
    MADE_SHOT_EVENT,
    MISSED_SHOT_EVENT,
    TURNOVER_EVENT,
    is_known_id,
)
from starplay.reports.timeline import (
    GAME_MINUTES,
    OPPOSING_SIDES,
    build_game_events,
    period_window,
)
from starplay.schemas import PBP_DOCS
from starplay.sources.tables import read_bodies

# Event types that only the team in possession can produce.
ATTACKING_EVENTS = [
    MADE_SHOT_EVENT,
    MISSED_SHOT_EVENT,
    FREE_THROW_EVENT,
    TURNOVER_EVENT,
]


def mark_possessions(events: DataFrame) -> DataFrame:
    """Flag each possession's first offensive play as ``opens_possession`` and add ``possession_no``.

    A possession ends at the end of the period, on an opponent's offensive play, on a turnover, or
    after a made shot and any and-one free throw. An offensive rebound continues the possession.
    """
    event_type = F.col("event_type")
    is_offensive_play = (
        event_type.isin(ATTACKING_EVENTS) & is_known_id("team_id")
    ).eqNullSafe(True)
    preceding_window = period_window().rowsBetween(Window.unboundedPreceding, -1)
    offensive_play = F.when(is_offensive_play, F.struct("team_id", event_type))
    last_offensive_play = F.last(offensive_play, ignorenulls=True).over(
        preceding_window
    )
    previous_play = F.col("last_attack")
    continues_possession = (
        (previous_play["team_id"] == F.col("team_id"))
        & (previous_play["event_type"] != TURNOVER_EVENT)
        & (
            (previous_play["event_type"] != MADE_SHOT_EVENT)
            | (event_type == FREE_THROW_EVENT)
        )
    )
    return (
        events.withColumn("last_attack", last_offensive_play)
        .withColumn(
            "opens_possession",
            is_offensive_play & ~continues_possession.eqNullSafe(True),
        )
        .withColumn(
            "possession_no", F.count_if("opens_possession").over(period_window())
        )
        .drop("last_attack")
    )


def compute_pace_and_ratings(events: DataFrame) -> DataFrame:
    """Compute pace (per 48 minutes) and points for and against per 100 possessions by season and team."""
    opens_possession = {
        side: F.col("opens_possession") & (F.col("team_id") == F.col(f"team_{side}"))
        for side in OPPOSING_SIDES
    }
    side_structs = (
        F.struct(
            F.col(f"team_{side}").alias("team_id"),
            F.count_if(opens_possession[side]).alias("possessions"),
            F.count_if(opens_possession[opponent]).alias("opponent_possessions"),
            F.sum(f"points_{side}").alias("points_for"),
            F.sum(f"points_{opponent}").alias("points_against"),
        )
        for side, opponent in OPPOSING_SIDES.items()
    )
    total_cols = ["possessions", "opponent_possessions", "points_for", "points_against"]
    team_totals = (
        mark_possessions(events)
        .groupBy("season", "game_id", "team_a", "team_b")
        .agg(F.sum("seconds").alias("seconds"), F.array(*side_structs).alias("sides"))
        .select("season", "seconds", F.inline("sides"))
        .groupBy("season", "team_id")
        .agg(
            F.count("*").alias("games"),
            (F.sum("seconds") / 60).alias("minutes"),
            *(F.sum(name).alias(name) for name in total_cols),
        )
    )
    possessions_per_side = (F.col("possessions") + F.col("opponent_possessions")) / 2
    offensive_rating = 100 * F.try_divide("points_for", "possessions")
    defensive_rating = 100 * F.try_divide("points_against", "opponent_possessions")
    return team_totals.withColumns(
        {
            "pace": GAME_MINUTES * F.try_divide(possessions_per_side, "minutes"),
            "offensive_rating": offensive_rating,
            "defensive_rating": defensive_rating,
            "net_rating": offensive_rating - defensive_rating,
        }
    )


def possession_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offensive and defensive ratings, normalized per 100 possessions to adjust for pace.

    Returns one row per season and team; ``pace`` is one side's possessions per 48 minutes.
    """
    return compute_pace_and_ratings(
        build_game_events(read_bodies(spark, data_dir, PBP_DOCS))
    )
