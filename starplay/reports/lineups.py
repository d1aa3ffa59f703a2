"""Lineup and on/off reports. The feed lists substitutions but no starters, so lineups are inferred.

Substitutions between periods are not recorded. Within a period, any player who appears without
having been substituted in is treated as a starter for that period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import MADE_SHOT_EVENT, SUBSTITUTION_EVENT, is_known_id
from starplay.operators.joins import look_up
from starplay.reports.timeline import (
    GAME_MINUTES,
    PERIOD_KEYS,
    OPPOSING_SIDES,
    build_game_events,
    period_window,
)
from starplay.schemas import PBP_DOCS
from starplay.session import checkpoint
from starplay.sources.tables import read_bodies

LINEUP_SIZE = 5

_TOTAL_COLUMNS = ("seconds", "points_a", "points_b")


def _explode_player_mentions(events: DataFrame) -> DataFrame:
    """Explode each play into one row with a null ``player`` and one row per player mentioned.

    A mentioned player's ``role`` is ``enters``, ``leaves`` or ``plays``.
    """
    is_substitution = F.col("event_type") == SUBSTITUTION_EVENT
    is_made_shot = F.col("event_type") == MADE_SHOT_EVENT
    roles = {
        "player_id": F.when(is_substitution, "leaves").otherwise("plays"),
        "other_player_id": F.when(is_substitution, "enters").when(
            is_made_shot, "plays"
        ),
    }

    def build_struct(player: Column, role: Column) -> Column:
        return F.struct(player.alias("player"), role.alias("role"))

    def build_mention(id_col: str) -> Column:
        has_known_ids = (
            is_known_id("team_id") & is_known_id(id_col) & (F.col(id_col) != "")
        )
        return F.when(
            has_known_ids & roles[id_col].isNotNull(),
            build_struct(F.col(id_col), roles[id_col]),
        )

    play_struct = build_struct(F.lit(None).cast("string"), F.lit("none"))
    mentions = events.select(
        "*", F.inline(F.array(play_struct, *map(build_mention, roles)))
    )
    return mentions.dropna(subset="role")


def _expand_mentions_to_stints(mentions: DataFrame) -> DataFrame:
    """Expand each mention to one row per stint in which it implies the player was on court."""
    player_window = Window.partitionBy(*PERIOD_KEYS, "team_id", "player").orderBy(
        "play_no", F.desc("role")
    )
    stint_no = F.col("spell_no")
    role = F.col("role")
    next_role = F.lead("role").over(player_window)
    is_first_mention = F.col("player").isNotNull() & (
        F.row_number().over(player_window) == 1
    )
    start_stint = (
        F.when(role == "enters", stint_no + 1)
        .when(is_first_mention, 0)
        .otherwise(stint_no)
    )
    end_stint = (
        F.when(
            F.col("player").isNull() | (role == "leaves") | (next_role == "enters"),
            stint_no,
        )
        .when(next_role.isNull(), F.col("last_spell_no"))
        .otherwise(F.lead(stint_no).over(player_window))
    )
    stint_ranges = mentions.withColumns({"since": start_stint, "until": end_stint})
    stint_numbers = F.sequence("since", F.greatest("since", "until"))
    return stint_ranges.withColumn("spell_no", F.explode(stint_numbers))


def _lineup(side: str) -> Column:
    """Collect a side's sorted player IDs for a stint, or null unless there are exactly five."""
    players = F.collect_set(
        F.when(F.col("team_id") == F.col(f"team_{side}"), F.col("player"))
    )
    return F.when(F.size(players) == LINEUP_SIZE, F.sort_array(players)).alias(
        f"lineup_{side}"
    )


def find_spells(fetches: DataFrame) -> DataFrame:
    """Return the ``seconds``, teams, lineups and points of each stint (spell) between substitutions."""
    ends_stint = F.col("event_type") == SUBSTITUTION_EVENT
    preceding_window = period_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = period_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    events = build_game_events(fetches).withColumns(
        {
            "spell_no": F.count_if(ends_stint).over(preceding_window),
            "last_spell_no": F.count_if(ends_stint).over(full_window),
        }
    )
    totals = (
        F.sum(F.when(F.col("player").isNull(), F.col(name))).alias(name)
        for name in _TOTAL_COLUMNS
    )
    stints = (
        _expand_mentions_to_stints(_explode_player_mentions(events))
        .groupBy(*PERIOD_KEYS, "spell_no", "team_a", "team_b")
        .agg(*totals, *map(_lineup, OPPOSING_SIDES))
    )
    # Drop the empty stints created by multiple substitutions during the same stoppage.
    has_points = (F.col("points_a") != 0) | (F.col("points_b") != 0)
    return stints.filter((F.col("seconds") > 0) | has_points)


def aggregate_lineups(stints: DataFrame) -> DataFrame:
    """Aggregate minutes and points by season, team and lineup.

    Stints whose lineup cannot be inferred are grouped under a null lineup, so that a team's rows
    always add up to its totals.
    """
    side_structs = (
        F.struct(
            F.col(f"team_{side}").alias("team_id"),
            F.col(f"lineup_{side}").alias("lineup"),
            F.col(f"points_{side}").alias("scored"),
            F.col(f"points_{opponent}").alias("allowed"),
        )
        for side, opponent in OPPOSING_SIDES.items()
    )
    minutes = F.sum("seconds") / 60
    margin = F.sum("scored") - F.sum("allowed")
    return (
        stints.select("season", "seconds", F.inline(F.array(*side_structs)))
        .groupBy("season", "team_id", "lineup")
        .agg(
            F.count("*").alias("spells"),
            minutes.alias("minutes"),
            F.sum("scored").alias("points_for"),
            F.sum("allowed").alias("points_against"),
            margin.alias("plus_minus"),
            F.try_divide(GAME_MINUTES * margin, minutes).alias("plus_minus_per_48"),
        )
    )


def compare_on_off(lineups: DataFrame) -> DataFrame:
    """Compute on-court and off-court team margin per 48 minutes by season, team and player.

    Only known lineups are included. Games that the player missed count as time off court.
    """
    team_keys = ["season", "team_id"]
    known_lineups = checkpoint(lineups.dropna(subset="lineup"))
    team_totals = known_lineups.groupBy(*team_keys).agg(
        F.sum("minutes").alias("team_minutes"), F.sum("plus_minus").alias("team_margin")
    )
    player_totals = known_lineups.withColumn("player_id", F.explode("lineup")).groupBy(
        *team_keys, "player_id"
    )
    player_totals = player_totals.agg(
        F.sum("minutes").alias("minutes_on"), F.sum("plus_minus").alias("margin")
    )
    # Durations are whole seconds, so rounding to the second only removes floating-point error.
    minutes_off = F.round(60 * (F.col("team_minutes") - F.col("minutes_on"))) / 60
    on_per_48 = GAME_MINUTES * F.try_divide("margin", "minutes_on")
    off_per_48 = GAME_MINUTES * F.try_divide(
        F.col("team_margin") - F.col("margin"), minutes_off
    )
    return look_up(player_totals, team_totals, team_keys).select(
        *team_keys,
        "player_id",
        "minutes_on",
        minutes_off.alias("minutes_off"),
        on_per_48.alias("on_per_48"),
        off_per_48.alias("off_per_48"),
        (on_per_48 - off_per_48).alias("swing_per_48"),
    )


def lineup_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report minutes played and plus-minus for each five-player lineup by season."""
    return aggregate_lineups(find_spells(read_bodies(spark, data_dir, PBP_DOCS)))


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's minutes and the team's margin with that player on and off the court."""
    return compare_on_off(lineup_plus_minus(spark, data_dir))
