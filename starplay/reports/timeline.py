"""Game event timelines, with the clock, score and substitution data found only in raw documents.

Each game is read from a single document, so a per-game window never spans more than one input row,
and all such windows reuse the shuffle that selected that document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starplay.functions import plays as play
from starplay.functions.text import first_matching_reason
from starplay.operators.flatten import flatten_path
from starplay.sources.documents import get_latest_fetches_with_plays, get_play_keys

PERIOD_KEYS = ["season", "game_id", "period_no"]
OPPOSING_SIDES = {"a": "b", "b": "a"}
GAME_MINUTES = 48

_EVENT_COLUMNS = [
    "event_no",
    "clock",
    "description",
    "event_type",
    "player_id",
    "other_player_id",
    "team_id",
    "home_score",
    "visitor_score",
]


def period_window() -> WindowSpec:
    return Window.partitionBy(*PERIOD_KEYS).orderBy("play_no")


def _event_type() -> Column:
    """Return the feed's event code, or infer it from the description if missing or malformed."""
    inference_rules = {
        play.MADE_SHOT_EVENT: play.is_made(),
        play.MISSED_SHOT_EVENT: play.is_shot(),
        play.FREE_THROW_EVENT: play.is_shot_attempt("free_throw"),
        play.TURNOVER_EVENT: play.description_contains("Turnover"),
        play.SUBSTITUTION_EVENT: play.description_contains("Substitution"),
    }
    return F.when(play.has_valid_event_code(), F.col("event_type")).otherwise(
        first_matching_reason(inference_rules)
    )


def _with_sides(events: DataFrame) -> DataFrame:
    """Add ``team_a`` and ``team_b``, dropping games that do not have exactly two teams."""
    game_window = Window.partitionBy("season", "game_id")
    teams = F.collect_set(F.when(play.is_known_id("team_id"), F.col("team_id"))).over(
        game_window
    )
    valid_events = events.withColumn("teams", F.sort_array(teams)).filter(
        F.size("teams") == 2
    )
    return valid_events.withColumns(
        {"team_a": F.get("teams", 0), "team_b": F.get("teams", 1)}
    )


def _with_points(events: DataFrame) -> DataFrame:
    """Add each side's points per play from the score delta, falling back to the description."""
    home_delta = F.col("home_gain")
    visitor_delta = F.col("visitor_gain")
    side_votes = {"a": home_delta - visitor_delta, "b": visitor_delta - home_delta}
    # The feed does not identify the home team, so infer it from whose plays increase the home score.
    votes = F.coalesce(
        *(
            F.when(F.col("team_id") == F.col(f"team_{s}"), side_votes[s])
            for s in OPPOSING_SIDES
        )
    )
    with_votes = events.withColumn(
        "vote", F.sum(votes).over(Window.partitionBy("season", "game_id"))
    )
    is_home = {"a": F.col("vote") > 0, "b": F.col("vote") < 0}

    def compute_points(side: str) -> Column:
        score_delta = F.when(is_home[side], home_delta).when(
            is_home[OPPOSING_SIDES[side]], visitor_delta
        )
        parsed_points = F.when(
            F.col("team_id") == F.col(f"team_{side}"), play.points()
        ).otherwise(0)
        return F.coalesce(score_delta, parsed_points)

    return with_votes.withColumns(
        {f"points_{side}": compute_points(side) for side in OPPOSING_SIDES}
    )


def build_game_events(fetches: DataFrame) -> DataFrame:
    """Return one row per play in each game's latest document, removing consecutive duplicates.

    Each row has the play's fields, the two teams, ``points_a``, ``points_b`` and the ``seconds``
    elapsed since the previous play.
    """
    keys = get_play_keys(_EVENT_COLUMNS)
    documents = get_latest_fetches_with_plays(fetches, keys)
    plays = flatten_path(
        documents, ["periods", "pla"], keys, PERIOD_KEYS[:2], ["period_no", "play_no"]
    )
    play_struct = F.struct(*keys)
    plays = plays.withColumn(
        "is_echo", play_struct.eqNullSafe(F.lag(play_struct).over(period_window()))
    )
    plays = plays.filter(~F.col("is_echo")).withColumn(
        "clock", play.parse_clock_seconds(F.col("clock"))
    )

    def compute_delta(score_col: str) -> Column:
        return F.col(score_col).cast("bigint") - F.lag(score_col).over(period_window())

    previous_clock = F.min("clock").over(
        period_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    events = plays.withColumns(
        {
            "event_type": _event_type(),
            "seconds": F.greatest(previous_clock - F.col("clock"), F.lit(0)),
            "home_gain": compute_delta("home_score"),
            "visitor_gain": compute_delta("visitor_score"),
        }
    )
    return _with_points(_with_sides(events)).drop("is_echo", "teams", "vote")
