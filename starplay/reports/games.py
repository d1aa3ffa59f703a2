"""Game results, standings and game flow metrics derived from play-by-play data.

Only games with exactly two teams in their plays are included; otherwise the matchup is ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id, points, season
from starplay.functions.text import empty_to_null
from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups
from starplay.schemas import GAME_KEYS, PLAY_BY_PLAY, TEAMS
from starplay.session import checkpoint, rows_per_task
from starplay.sources.tables import read_table


def pivot_team_scores(scores: DataFrame) -> DataFrame:
    """Sum ``points`` by game and ``team_id``, then pivot to one row per two-team game."""
    team_score = F.struct("team_id", "points")
    team_totals = scores.groupBy(*GAME_KEYS, "team_id").agg(
        F.sum("points").alias("points")
    )
    games = team_totals.groupBy(*GAME_KEYS).agg(
        F.count("*").alias("teams"),
        F.min(team_score).alias("a"),
        F.max(team_score).alias("b"),
    )
    return games.filter(F.col("teams") == 2).select(
        *GAME_KEYS,
        F.col("a.team_id").alias("team_a"),
        F.col("b.team_id").alias("team_b"),
        F.col("a.points").alias("points_a"),
        F.col("b.points").alias("points_b"),
    )


def compute_game_scores(plays: DataFrame) -> DataFrame:
    """Return each game's ``team_a`` (the lower ID), ``team_b``, their points and the winner."""
    games = pivot_team_scores(
        plays.filter(is_known_id("team_id")).withColumn("points", points())
    )
    margin = F.col("points_a") - F.col("points_b")
    winner = F.when(margin > 0, F.col("team_a")).when(margin < 0, F.col("team_b"))
    return games.withColumn("winner_id", winner)


def unpivot_to_team_games(games: DataFrame) -> DataFrame:
    """Unpivot each game to one row per team: ``season``, ``team_id``, ``opponent_id``, ``margin``."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return F.struct(
            F.col(f"team_{side}").alias("team_id"),
            F.col(f"team_{opponent_side}").alias("opponent_id"),
            (F.col(f"points_{side}") - F.col(f"points_{opponent_side}")).alias(
                "margin"
            ),
        )

    team_rows = F.inline(
        F.array(build_team_struct("a", "b"), build_team_struct("b", "a"))
    )
    return games.select(*GAME_KEYS, season().alias("season"), team_rows)


def build_standings(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each franchise's win-loss record and conference rank per season."""
    conference = F.coalesce(
        F.min(empty_to_null(F.col("conference_name"))), F.lit("unknown")
    )
    by_franchise = teams.filter("isnbafranchise").groupBy("team_id")
    margin = F.col("margin")
    team_records = (
        unpivot_to_team_games(compute_game_scores(plays))
        .groupBy("season", "team_id")
        .agg(
            F.count_if(margin > 0).alias("wins"),
            F.count_if(margin < 0).alias("losses"),
            F.count_if(margin == 0).alias("ties"),
            F.sum(margin).alias("point_margin"),
            (F.count_if(margin > 0) / F.count("*")).alias("win_pct"),
        )
        .join(by_franchise.agg(conference.alias("conference_name")), "team_id")
        .withColumn(
            "best_first", F.struct(-F.col("win_pct"), -F.col("point_margin"), "team_id")
        )
    )
    # Conference names are shared across leagues, so this partition key can be heavily skewed.
    by_conference = OrderedGroups.split(
        team_records, ["season", "conference_name"], ["best_first"]
    )
    return by_conference.running_sums(place=F.lit(1)).rows.select(
        "season",
        "team_id",
        "conference_name",
        "wins",
        "losses",
        "ties",
        "point_margin",
        "win_pct",
        F.col("place").cast("int"),
    )


def _is_team_a() -> Column:
    return F.col("team_id") == F.col("team_a")


def _with_running_scores(
    scoring_plays: DataFrame, bucket_totals: DataFrame, games: DataFrame
) -> DataFrame:
    """Add columns ``a`` and ``b`` with each team's running score after every play.

    Each bucket (``stretch``) is offset by the cumulative ``bucket_totals`` of the preceding ones.
    """
    points_by_side = {
        "a": F.when(_is_team_a(), F.col("points")).otherwise(0),
        "b": F.when(_is_team_a(), 0).otherwise(F.col("points")),
    }
    bucket_scores = (
        look_up(bucket_totals, games.select(*GAME_KEYS, "team_a"), GAME_KEYS)
        .groupBy(*GAME_KEYS, "stretch", "team_a")
        .agg(
            *(
                F.sum(side_points).alias(f"gain_{side}")
                for side, side_points in points_by_side.items()
            )
        )
    )
    bucket_end_scores = OrderedGroups.split(
        bucket_scores, GAME_KEYS, ["stretch"]
    ).running_sums(a=F.col("gain_a"), b=F.col("gain_b"))
    bucket_window = Window.partitionBy(*GAME_KEYS, "stretch").orderBy("pk_id")
    running_scores = {
        side: F.col(side)
        - F.col(f"gain_{side}")
        + F.sum(side_points).over(bucket_window)
        for side, side_points in points_by_side.items()
    }
    return scoring_plays.join(
        bucket_end_scores.rows, [*GAME_KEYS, "stretch"]
    ).withColumns(running_scores)


def _summarize_runs(running_scores: DataFrame) -> DataFrame:
    """Compute ``lead_changes``, ``longest_run`` and largest leads (``lead_a``, ``lead_b``) per game.

    The opponent's score is constant during a scoring run, so it serves as the grouping key. A lead
    change occurs exactly when a team starts a run trailing and ends it leading: if a run ends in a
    tie, the previous leader is the next to score.
    """
    team_score = F.when(_is_team_a(), F.col("a")).otherwise(F.col("b"))
    opponent_score = F.col("a") + F.col("b") - team_score
    runs = running_scores.groupBy(
        *GAME_KEYS, _is_team_a().alias("by_a"), opponent_score
    ).agg(
        F.sum("points").alias("run"), F.max(team_score - opponent_score).alias("lead")
    )
    lead = F.col("lead")
    return runs.groupBy(*GAME_KEYS).agg(
        F.count_if((lead > 0) & (lead < F.col("run"))).alias("lead_changes"),
        F.max("run").alias("longest_run"),
        F.max(F.when(F.col("by_a") & (lead > 0), lead)).alias("lead_a"),
        F.max(F.when(~F.col("by_a") & (lead > 0), lead)).alias("lead_b"),
    )


def compute_game_flow(plays: DataFrame) -> DataFrame:
    """Compute lead changes, largest lead, longest run and the winner's comeback for each game.

    Plays are bucketed by primary key range (``stretch``). Keys are unique, so bucket size is
    bounded and even a heavily skewed game is never sorted in a single task.
    """
    team_plays = plays.filter(is_known_id("team_id")).select(
        *GAME_KEYS,
        F.expr(f"pk_id div {rows_per_task(plays.sparkSession)}").alias("stretch"),
        "pk_id",
        "team_id",
        points().alias("points"),
    )
    by_bucket_team = team_plays.groupBy(*GAME_KEYS, "stretch", "team_id")
    bucket_totals = checkpoint(by_bucket_team.agg(F.sum("points").alias("points")))
    games = pivot_team_scores(bucket_totals)
    run_stats = _summarize_runs(
        _with_running_scores(
            team_plays.filter(F.col("points") > 0), bucket_totals, games
        )
    )
    margin = F.col("points_a") - F.col("points_b")
    summaries = games.join(run_stats, GAME_KEYS, "left").fillna(0)
    return summaries.select(
        *GAME_KEYS,
        "lead_changes",
        F.greatest("lead_a", "lead_b").alias("largest_lead"),
        "longest_run",
        F.when(margin > 0, F.col("lead_b"))
        .when(margin < 0, F.col("lead_a"))
        .alias("comeback"),
    )


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays into each game's final score; the winner is null for a tie."""
    return compute_game_scores(read_table(spark, data_dir, PLAY_BY_PLAY))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank franchises by win percentage within each conference and season.

    Ties are broken by point margin, then team ID. Games against non-franchise teams are included.
    """
    return build_standings(
        read_table(spark, data_dir, PLAY_BY_PLAY), read_table(spark, data_dir, TEAMS)
    )


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's lead changes, largest lead, longest run and comeback for match reports.

    Plays are ordered by primary key. ``comeback`` is the largest deficit that the winner
    overcame, or null if the game ended in a tie.
    """
    return compute_game_flow(read_table(spark, data_dir, PLAY_BY_PLAY))
