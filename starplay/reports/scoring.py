"""Player scoring reports: box scores, season efficiency, daily top scorers and rolling averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import (
    FOUL_EVENT,
    REBOUND_EVENT,
    TURNOVER_EVENT,
    is_shot_attempt,
    is_shot_made,
    is_known_id,
    is_made,
    is_shot,
    points,
    season,
)
from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups, with_rolling_aggregates
from starplay.operators.ranking import top_n_per_group
from starplay.schemas import GAME_KEYS, PLAY_BY_PLAY
from starplay.session import checkpoint
from starplay.sources.tables import read_table

# Minimum shots in a season for a player to qualify for a percentile rank.
MIN_QUALIFYING_SHOTS = 20

# Standard estimate of the fraction of free throw attempts that end a possession.
FREE_THROW_WEIGHT = 0.44


def build_box_scores(plays: DataFrame) -> DataFrame:
    """Return one box score row per game and player with at least one play."""
    event_type = F.col("event_type")
    stat_conditions = {
        "shots": is_shot(),
        "shots_made": is_made(),
        "threes": is_shot_attempt("3pt"),
        "threes_made": is_shot_made("3pt"),
        "free_throws": is_shot_attempt("free_throw"),
        "free_throws_made": is_shot_made("free_throw"),
        "rebounds": event_type == REBOUND_EVENT,
        "turnovers": event_type == TURNOVER_EVENT,
        "fouls": event_type == FOUL_EVENT,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in stat_conditions.items()
    )
    player_games = plays.filter(is_known_id("player_id")).groupBy(
        *GAME_KEYS, "player_id"
    )
    return player_games.agg(F.sum(points()).alias("points"), *counts)


def _get_player_game_points(plays: DataFrame) -> DataFrame:
    return build_box_scores(plays).select(
        "player_id", "game_date", "game_code", "points"
    )


def compute_season_efficiency(
    plays: DataFrame, min_shots: int = MIN_QUALIFYING_SHOTS
) -> DataFrame:
    """Compute eFG% and TS% by season and player, with an eFG% percentile among qualified players."""
    shots = F.count_if(is_shot())
    free_throws = F.count_if(is_shot_attempt("free_throw"))
    total_points = F.sum(points())
    field_goal_points = F.sum(F.when(is_made(), points()).otherwise(0))
    efficiency = checkpoint(
        plays.filter(is_known_id("player_id"))
        .groupBy(season().alias("season"), "player_id")
        .agg(
            shots.alias("shots"),
            total_points.alias("points"),
            F.try_divide(field_goal_points, 2 * shots).alias("effective_pct"),
            F.try_divide(
                total_points, 2 * (shots + FREE_THROW_WEIGHT * free_throws)
            ).alias("true_pct"),
        )
        .filter(F.col("shots") > 0)
    )
    is_qualified = F.col("shots") >= min_shots
    pct_counts = OrderedGroups.split(
        efficiency.filter(is_qualified).groupBy("season", "effective_pct").count(),
        ["season"],
        ["effective_pct"],
    )
    # Safe to broadcast: there is only one row per season.
    qualified_counts = F.broadcast(
        pct_counts.rows.groupBy("season").agg(F.sum("count").alias("regulars"))
    )
    cumulative_counts = pct_counts.running_sums(up_to=F.col("count")).rows.join(
        qualified_counts, "season"
    )
    percentile = F.when(
        is_qualified, (F.col("up_to") - F.col("count")) / F.col("regulars")
    )
    joined = look_up(efficiency, cumulative_counts, ["season", "effective_pct"], "left")
    return joined.select(*efficiency.columns, percentile.alias("percentile"))


def rank_daily_scorers(plays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's top scorers, with ties sharing a rank, and flag career highs."""
    game_points = checkpoint(_get_player_game_points(plays.filter(points() > 0)))
    top_scorers = top_n_per_group(
        game_points, ["game_date"], [F.desc("points")], top_n, share_ties=True
    )
    top_scorers = checkpoint(top_scorers)
    # Pre-aggregating to one row per player and day bounds the window size regardless of game count.
    preceding_window = Window.partitionBy("player_id").orderBy("game_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_highs = (
        look_up(
            game_points,
            top_scorers.select("player_id").distinct(),
            "player_id",
            "left_semi",
        )
        .groupBy("player_id", "game_date")
        .agg(F.max("points").alias("day_high"))
        .select(
            "player_id",
            "game_date",
            F.max("day_high").over(preceding_window).alias("record"),
        )
    )
    is_career_high = F.col("points") > F.coalesce("record", F.lit(0))
    return top_scorers.join(previous_highs, ["player_id", "game_date"]).select(
        "game_date",
        "game_code",
        "player_id",
        "points",
        "place",
        is_career_high.alias("is_career_high"),
    )


def compute_rolling_form(plays: DataFrame, window_size: int = 5) -> DataFrame:
    """Return each player's games with rolling average, prior-games average and cumulative points."""
    games_by_player = OrderedGroups.split(
        _get_player_game_points(plays), ["player_id"], ["game_date", "game_code"]
    )
    games = games_by_player.running_sums(
        game_no=F.lit(1), career_points=F.col("points")
    ).rows
    games = with_rolling_aggregates(
        games, ["player_id"], "game_no", window_size, {"recent_avg": F.avg("points")}
    )
    prior_avg = F.try_divide(
        F.col("career_points") - F.col("points"), F.col("game_no") - 1
    )
    return games.select(
        "player_id",
        "game_date",
        "game_code",
        F.col("game_no").cast("int"),
        "points",
        "recent_avg",
        prior_avg.alias("earlier_avg"),
        "career_points",
    )


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report points, shots, rebounds, turnovers and fouls by game and player."""
    return build_box_scores(read_table(spark, data_dir, PLAY_BY_PLAY))


def player_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report effective field goal (eFG%) and true shooting (TS%) percentages by season and player.

    ``effective_pct`` weights three-pointers; ``true_pct`` also includes free throws. ``percentile`` is
    the share of the season's qualified players with a lower ``effective_pct``, or null if unqualified.
    """
    return compute_season_efficiency(read_table(spark, data_dir, PLAY_BY_PLAY))


def daily_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three scorers for each game date and flag career highs.

    Ties share a rank, so a date may have more than three rows.
    """
    return rank_daily_scorers(read_table(spark, data_dir, PLAY_BY_PLAY))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's rolling scoring average and prior career average after every game.

    Games are numbered across teams and seasons; ``recent_avg`` covers the last five.
    """
    return compute_rolling_form(read_table(spark, data_dir, PLAY_BY_PLAY))
