"""Field goal shooting reports by team, location and situation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.game_codes import (
    has_game_code_format,
    home_tricode,
    visitor_tricode,
)
from starplay.functions.plays import (
    UNITS_PER_FOOT,
    is_shot_attempt,
    distance_in_feet,
    is_known_id,
    is_made,
    is_on_court,
    is_shot,
    points,
    season,
)
from starplay.functions.text import empty_to_null
from starplay.operators.ordered import OrderedGroups
from starplay.schemas import GAME_SCHEDULE, PLAY_BY_PLAY, TEAMS
from starplay.sources.tables import read_table

CHART_CELL_FEET = 5

# Rollup levels, from finest to coarsest grain.
_ROLLUP_LEVELS = ("team", "division", "conference", "season")


def count_shots(plays: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``shots`` and ``made``, and the ``threes`` and ``threes_made`` subsets, per group with a shot."""
    return (
        plays.filter(is_shot())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("shots"),
            F.count_if(is_made()).alias("made"),
            F.count_if(is_shot_attempt("3pt")).alias("threes"),
            F.count_if(is_shot_attempt("3pt") & is_made()).alias("threes_made"),
        )
    )


def _ratio_of_sums(numerator: str | Column, denominator: str | Column) -> Column:
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def roll_up_shooting(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate team shooting totals with subtotals by division, conference and season."""
    hierarchy_cols = ["conference_name", "division_name"]
    unknown = F.lit("unknown")
    filled_cols = (
        F.coalesce(empty_to_null(F.col(name)), unknown).alias(name)
        for name in hierarchy_cols
    )
    team_hierarchy = teams.groupBy("team_id").agg(
        F.min(F.struct(*filled_cols)).alias("place")
    )
    totals = (
        count_shots(
            plays.filter(is_known_id("team_id")), season().alias("season"), "team_id"
        )
        .join(team_hierarchy.select("team_id", "place.*"), "team_id", "left")
        .fillna("unknown", hierarchy_cols)
    )
    keys = ["season", *hierarchy_cols, "team_id"]
    rollup = totals.rollup(*keys).agg(
        F.get(F.lit(list(_ROLLUP_LEVELS)), F.bit_count(F.grouping_id())).alias(
            "level_name"
        ),
        F.sum("shots").alias("shots"),
        F.sum("made").alias("made"),
        _ratio_of_sums("made", "shots").alias("made_pct"),
        _ratio_of_sums("threes", "shots").alias("three_share"),
    )
    return rollup.dropna(subset="level_name").select(
        "level_name", *keys, "shots", "made", "made_pct", "three_share"
    )


def build_shot_charts(plays: DataFrame, cell_feet: int = CHART_CELL_FEET) -> DataFrame:
    """Aggregate shooting by player and court grid cell, with each cell's overall percentage."""
    cell_size = cell_feet * UNITS_PER_FOOT
    cells = count_shots(
        plays.filter(is_on_court() & is_known_id("player_id")),
        "player_id",
        F.floor(F.col("locx") / cell_size).cast("int").alias("cell_x"),
        F.floor(F.col("locy") / cell_size).cast("int").alias("cell_y"),
    )
    # The court has a fixed number of cells, which bounds the broadcast and each player's window.
    cell_averages = cells.groupBy("cell_x", "cell_y").agg(
        _ratio_of_sums("made", "shots").alias("overall_pct")
    )
    player_shots = F.sum("shots").over(Window.partitionBy("player_id"))
    return cells.join(F.broadcast(cell_averages), ["cell_x", "cell_y"]).select(
        "player_id",
        "cell_x",
        "cell_y",
        "shots",
        "made",
        (F.col("made") / F.col("shots")).alias("made_pct"),
        "overall_pct",
        (F.col("shots") / player_shots).alias("shot_share"),
    )


def compute_shot_value_by_distance(plays: DataFrame) -> DataFrame:
    """Compute field goal percentage and points per shot by season and one-foot distance bucket."""
    feet = F.floor(distance_in_feet()).cast("int").alias("feet")
    shots_by_distance = plays.filter(is_shot() & is_on_court()).groupBy(
        season().alias("season"), feet
    )
    return shots_by_distance.agg(
        F.count("*").alias("shots"),
        F.avg(is_made().cast("int")).alias("made_pct"),
        F.avg(points()).alias("points_per_shot"),
    )


def split_home_away(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's home and away shooting splits from its tricode's position in the game code."""
    game_code = F.col("game_code")
    home = home_tricode(game_code)
    away = F.nullif(visitor_tricode(game_code), home_tricode(game_code))
    sides = F.explode(F.create_map(F.lit("home"), home, F.lit("away"), away))
    # Pre-aggregate both candidate sides so that a team with many plays does not skew the join.
    candidates = plays.filter(has_game_code_format(game_code)).select(
        "*", sides.alias("side", "tricode")
    )
    totals = count_shots(
        candidates, season().alias("season"), "team_id", "side", "tricode"
    )
    tricodes = teams.groupBy("team_id").agg(F.min("tricode").alias("tricode"))

    def side_value(side: str, col_name: str) -> Column:
        return F.when(F.col("side") == side, F.col(col_name)).otherwise(0)

    return (
        totals.join(tricodes, ["team_id", "tricode"])
        .groupBy("season", "team_id")
        .agg(
            F.sum(side_value("home", "shots")).alias("home_shots"),
            F.sum(side_value("away", "shots")).alias("away_shots"),
            _ratio_of_sums(
                side_value("home", "made"), side_value("home", "shots")
            ).alias("home_pct"),
            _ratio_of_sums(
                side_value("away", "made"), side_value("away", "shots")
            ).alias("away_pct"),
        )
    )


def aggregate_shooting_by_arena(plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate shooting by venue. A game listed at several venues uses the one that sorts first."""
    venue_cols = ["arena", "city", "state"]
    venues = (
        schedule.filter(F.col("arena") != "")
        .fillna("", venue_cols)
        .groupBy("game_code")
        .agg(F.min(F.struct(*venue_cols)).alias("venue"))
        .select("game_code", "venue.*")
    )
    return (
        count_shots(plays, "game_code")
        .join(venues, "game_code")
        .groupBy(*venue_cols)
        .agg(
            F.count("*").alias("games"),
            F.sum("shots").alias("shots"),
            _ratio_of_sums("made", "shots").alias("made_pct"),
            _ratio_of_sums("threes_made", "threes").alias("pct_3pt"),
        )
    )


def find_streaks(plays: DataFrame) -> DataFrame:
    """Find the longest make and miss streaks for each player and team, across games and seasons."""
    subject_keys = ["subject_kind", "subject_id"]
    order_cols = ["game_date", "game_code", "pk_id"]
    shots = plays.filter(is_shot()).select(
        *order_cols,
        is_made().alias("made"),
        F.col("player_id").alias("player"),
        F.col("team_id").alias("team"),
    )
    shots = shots.unpivot([*order_cols, "made"], ["player", "team"], *subject_keys)
    shots = shots.filter(is_known_id("subject_id"))
    made = F.col("made")
    running_counts = OrderedGroups.split(shots, subject_keys, order_cols).running_sums(
        makes=made.cast("int"), misses=(~made).cast("int")
    )
    # Gaps and islands: the opposite outcome's running count is constant within a streak, so it is the ID.
    streak_no = (
        F.when(made, F.col("misses")).otherwise(F.col("makes")).alias("streak_no")
    )
    streaks = running_counts.rows.groupBy(*subject_keys, "made", streak_no).agg(
        F.count("*").alias("length"),
        F.min_by("pk_id", F.col("makes") + F.col("misses")).alias("first_pk_id"),
    )
    length = F.col("length")
    longest_made_streak = F.max(
        F.when(made, F.struct(length, -F.col("streak_no"), "first_pk_id"))
    )
    return streaks.groupBy(*subject_keys).agg(
        F.sum(length).alias("shots"),
        F.max(F.when(made, length).otherwise(0)).alias("longest_made"),
        F.max(F.when(made, 0).otherwise(length)).alias("longest_missed"),
        longest_made_streak["first_pk_id"].alias("made_from_pk_id"),
    )


def shooting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shooting totals by team, division, conference and season in one table.

    ``level_name`` identifies each row's rollup level. Teams with no conference or division are
    grouped under ``unknown``, so that every level sums to the same total.
    """
    return roll_up_shooting(
        read_table(spark, data_dir, PLAY_BY_PLAY), read_table(spark, data_dir, TEAMS)
    )


def player_shot_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heat map data for each player: shot volume and accuracy per five-foot grid cell."""
    return build_shot_charts(read_table(spark, data_dir, PLAY_BY_PLAY))


def shot_value_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report points per shot by distance, as a baseline for the distance leaderboards."""
    return compute_shot_value_by_distance(read_table(spark, data_dir, PLAY_BY_PLAY))


def home_away_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report home and away shooting splits by season and team.

    Shots are excluded if the game code does not contain the team's tricode.
    """
    return split_home_away(
        read_table(spark, data_dir, PLAY_BY_PLAY), read_table(spark, data_dir, TEAMS)
    )


def arena_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shooting percentages at each venue for both teams combined."""
    return aggregate_shooting_by_arena(
        read_table(spark, data_dir, PLAY_BY_PLAY),
        read_table(spark, data_dir, GAME_SCHEDULE),
    )


def shooting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's and team's longest streaks of consecutive makes and misses.

    ``made_from_pk_id`` is the first shot of the longest make streak; ties go to the earliest streak.
    """
    return find_streaks(read_table(spark, data_dir, PLAY_BY_PLAY))
