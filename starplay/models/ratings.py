"""Opponent-adjusted ratings: team strength, shooting percentage and player plus-minus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id, is_made, is_shot
from starplay.operators.graph import propagate_values
from starplay.operators.joins import look_up
from starplay.operators.ridge import fit_ridge
from starplay.reports.games import (
    compute_game_scores,
    unpivot_to_team_games,
    pivot_team_scores,
)
from starplay.reports.lineups import find_spells
from starplay.reports.timeline import GAME_MINUTES
from starplay.schemas import GAME_KEYS, PBP_DOCS, PLAY_BY_PLAY
from starplay.session import checkpoint
from starplay.sources.tables import read_bodies, read_table

# Shrinkage priors: each rating is computed as if this much average play had also been observed.
PRIOR_GAMES = 2
PRIOR_SHOTS = 50
PRIOR_MINUTES = 1_000


def rate_teams(
    games: DataFrame, iterations: int = 20, prior_games: int = PRIOR_GAMES
) -> DataFrame:
    """Rate each team per season as the regularized mean of its margin plus opponent rating."""
    matchups = checkpoint(
        unpivot_to_team_games(games)
        .groupBy(
            F.struct("season", "team_id").alias("target"),
            F.struct("season", F.col("opponent_id").alias("team_id")).alias("source"),
        )
        .agg(F.count("*").alias("meetings"), F.sum("margin").alias("margin"))
    )
    teams = matchups.groupBy("target").agg(
        F.sum("meetings").alias("games"),
        (F.sum("margin") / F.sum("meetings")).alias("mean_margin"),
    )
    denominator = F.col("games") + prior_games
    edges = look_up(matchups, teams, "target").select(
        "source",
        "target",
        (F.col("meetings") / denominator).alias("weight"),
        (F.col("margin") / denominator).alias("bias"),
    )
    ratings = propagate_values(edges, iterations).toDF("target", "rating")
    return teams.join(ratings, "target").select(
        "target.*", "games", "mean_margin", "rating"
    )


def _count_shots_by_opponent(plays: DataFrame) -> DataFrame:
    """Count ``shots`` and ``made`` per ``player`` and opposing ``team`` in a single scan."""
    shot_counts = checkpoint(
        plays.filter(is_known_id("team_id"))
        .groupBy(*GAME_KEYS, "team_id", "player_id")
        .agg(F.count_if(is_shot()).alias("shots"), F.count_if(is_made()).alias("made"))
    )
    games = pivot_team_scores(shot_counts.withColumn("points", F.lit(0))).select(
        *GAME_KEYS, "team_a", "team_b"
    )
    shooters = shot_counts.filter(is_known_id("player_id") & (F.col("shots") > 0))
    is_team_a = F.col("team_id") == F.col("team_a")
    opponent_id = F.when(is_team_a, F.col("team_b")).otherwise(F.col("team_a"))

    def build_node(name: str, identifier: Column) -> Column:
        is_player = F.lit(name == "player").alias("is_player")
        return F.struct(is_player, identifier.alias("id")).alias(name)

    return (
        look_up(shooters, games, GAME_KEYS)
        .groupBy(
            build_node("player", F.col("player_id")), build_node("team", opponent_id)
        )
        .agg(F.sum("shots").alias("shots"), F.sum("made").alias("made"))
    )


def rate_shooters(
    plays: DataFrame, iterations: int = 10, prior_shots: int = PRIOR_SHOTS
) -> DataFrame:
    """Model make rate as a base rate plus shooter and defence effects, fitted alternately."""
    matchups = checkpoint(_count_shots_by_opponent(plays))
    base_rate = F.lit(matchups.agg(F.sum("made") / F.sum("shots")).first()[0]).cast(
        "double"
    )
    bidirectional = matchups.withColumnsRenamed(
        {"player": "target", "team": "source"}
    ).unionByName(matchups.withColumnsRenamed({"player": "source", "team": "target"}))
    totals = bidirectional.groupBy("target").agg(
        F.sum("shots").alias("total"), (F.sum("made") / F.sum("shots")).alias("raw_pct")
    )
    denominator = F.col("total") + prior_shots
    edges = look_up(bidirectional, totals, "target").select(
        "source",
        "target",
        (-F.col("shots") / denominator).alias("weight"),
        ((F.col("made") - base_rate * F.col("shots")) / denominator).alias("bias"),
    )
    to_player = F.col("target.is_player")
    # Skip the final defence update, since it would not change any shooter effect.
    effects = propagate_values(edges, 2 * iterations - 1, turns=[to_player, ~to_player])
    return totals.join(effects.toDF("target", "effect"), "target").select(
        F.col("target.id").alias("player_id"),
        F.col("total").alias("shots"),
        "raw_pct",
        (base_rate + F.col("effect")).alias("adjusted_pct"),
    )


def rate_players(spells: DataFrame, prior_minutes: float = PRIOR_MINUTES) -> DataFrame:
    """Regress each spell's margin on the ten players on court, in points per 48 minutes.

    Spells are weighted by duration, and those with an unknown lineup are excluded.
    """
    matchups = (
        spells.dropna(subset=["lineup_a", "lineup_b"])
        .groupBy("lineup_a", "lineup_b")
        .agg(
            (F.sum("seconds") / (60 * GAME_MINUTES)).alias("weight"),
            F.sum(F.col("points_a") - F.col("points_b")).alias("outcome"),
        )
    )

    def encode_lineup(lineup_col: str, sign: int) -> Column:
        value = F.lit(sign).alias("value")
        return F.transform(
            lineup_col, lambda player: F.struct(player.alias("feature"), value)
        )

    design_matrix = checkpoint(
        matchups.withColumn("observation", F.monotonically_increasing_id()).select(
            "observation",
            "weight",
            "outcome",
            F.inline(
                F.concat(encode_lineup("lineup_a", 1), encode_lineup("lineup_b", -1))
            ),
        )
    )
    margin = F.sum(F.col("value") * F.col("outcome"))
    raw_stats = design_matrix.groupBy("feature").agg(
        (GAME_MINUTES * F.sum("weight")).alias("minutes"),
        margin.alias("plus_minus"),
        F.try_divide(margin, F.sum("weight")).alias("raw_per_48"),
    )
    ratings = raw_stats.join(
        fit_ridge(design_matrix, prior_minutes / GAME_MINUTES), "feature"
    )
    return ratings.withColumnsRenamed(
        {"feature": "player_id", "coefficient": "adjusted_per_48"}
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a power rating per season and team, adjusted for strength of schedule."""
    return rate_teams(compute_game_scores(read_table(spark, data_dir, PLAY_BY_PLAY)))


def opponent_adjusted_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each player's make rate for opponent strength and sample size."""
    return rate_shooters(read_table(spark, data_dir, PLAY_BY_PLAY))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's points added per 48 minutes, controlling for the others on court.

    The result includes raw plus-minus. Estimates based on few minutes shrink towards zero.
    """
    return rate_players(find_spells(read_bodies(spark, data_dir, PBP_DOCS)))
