"""Game preview reports: head-to-head records, win/loss streaks and results by rest days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.operators.ordered import collapse_runs
from starplay.reports.games import compute_game_scores, unpivot_to_team_games
from starplay.schemas import PLAY_BY_PLAY
from starplay.sources.tables import read_table

# Rest days are capped at this value, so longer breaks fall into the same bucket.
MAX_REST_DAYS = 3


def build_head_to_head_records(games: DataFrame) -> DataFrame:
    """Return the win-loss record and latest result for each pair of teams that have played each other."""
    margin = F.col("points_a") - F.col("points_b")
    latest_game = F.max(F.struct("game_date", "game_code", "winner_id"))
    return games.groupBy("team_a", "team_b").agg(
        F.count("*").alias("games"),
        F.count_if(margin > 0).alias("wins_a"),
        F.count_if(margin < 0).alias("wins_b"),
        F.avg(margin).alias("mean_margin_a"),
        latest_game["game_date"].alias("last_game_date"),
        latest_game["winner_id"].alias("last_winner_id"),
    )


def find_result_streaks(games: DataFrame) -> DataFrame:
    """Return the longest winning and losing streaks and the current streak by season and team."""
    margin = F.col("margin")
    result = F.when(margin > 0, "won").when(margin < 0, "lost").otherwise("level")
    results = unpivot_to_team_games(games).withColumn("result", result)
    streaks = collapse_runs(
        results, ["season", "team_id"], ["game_date", "game_code"], "result"
    )

    def max_streak_length(outcome: str) -> Column:
        return F.max(F.when(F.col("result") == outcome, F.col("length")).otherwise(0))

    return streaks.groupBy("season", "team_id").agg(
        F.sum("length").alias("games"),
        max_streak_length("won").alias("longest_won"),
        max_streak_length("lost").alias("longest_lost"),
        F.max_by("result", "run_no").alias("current_result"),
        F.max_by("length", "run_no").alias("current_length"),
    )


def aggregate_results_by_rest_days(games: DataFrame) -> DataFrame:
    """Aggregate results by season and rest days since the team's last game, excluding season openers."""
    daily_totals = unpivot_to_team_games(games).groupBy(
        "season", "team_id", "game_date"
    )
    daily_totals = daily_totals.agg(
        F.count("*").alias("games"),
        F.count_if(F.col("margin") > 0).alias("wins"),
        F.sum("margin").alias("margin"),
    )
    # Pre-aggregating to one row per team and day bounds the window size regardless of game count.
    previous_date = F.lag("game_date").over(
        Window.partitionBy("season", "team_id").orderBy("game_date")
    )
    with_rest_days = daily_totals.withColumn(
        "free_days", F.datediff("game_date", previous_date) - 1
    ).dropna()
    rest_days = F.least("free_days", F.lit(MAX_REST_DAYS)).alias("rest_days")
    return with_rest_days.groupBy("season", rest_days).agg(
        F.sum("games").alias("games"),
        (F.sum("wins") / F.sum("games")).alias("win_pct"),
        (F.sum("margin") / F.sum("games")).alias("mean_margin"),
    )


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the head-to-head record and most recent game for each pair of teams."""
    return build_head_to_head_records(
        compute_game_scores(read_table(spark, data_dir, PLAY_BY_PLAY))
    )


def team_result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's longest winning and losing streaks and its current streak by season."""
    return find_result_streaks(
        compute_game_scores(read_table(spark, data_dir, PLAY_BY_PLAY))
    )


def rest_day_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team results after zero, one, two, and three or more days of rest."""
    return aggregate_results_by_rest_days(
        compute_game_scores(read_table(spark, data_dir, PLAY_BY_PLAY))
    )
