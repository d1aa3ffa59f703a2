"""Consistency audits within individual plays and across consecutive plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import (
    JUMP_SHOT,
    MADE_SHOT_EVENT,
    MISSED_SHOT_EVENT,
    is_shot_attempt,
    distance_in_feet,
    is_made,
    is_on_court,
    is_shot,
    parse_clock_seconds,
)
from starplay.functions.text import first_matching_reason
from starplay.operators.flatten import flatten_path
from starplay.schemas import GAME_KEYS, PBP_DOCS, PLAY_BY_PLAY
from starplay.sources.documents import get_latest_fetches_with_plays, get_play_keys
from starplay.sources.tables import read_bodies, read_table

# Three-point line distance (corners, top of the arc) and the tolerance for recorded shot locations.
THREE_POINT_FEET = (22.0, 23.75)
LOCATION_ERROR_FEET = 1.0


def find_conflicting_shots(plays: DataFrame) -> DataFrame:
    """Return each shot's first ``conflict`` between event type, description and location."""
    event_type = F.col("event_type")
    is_shot_event = event_type.isin(MADE_SHOT_EVENT, MISSED_SHOT_EVENT).eqNullSafe(True)
    has_shot_description = is_shot().eqNullSafe(True)
    has_case_mismatch = F.col("description").rlike(
        f"(?i){JUMP_SHOT}"
    ) & ~is_shot_attempt("2pt")
    too_close_for_3pt = distance_in_feet() < THREE_POINT_FEET[0] - LOCATION_ERROR_FEET
    too_far_for_2pt = distance_in_feet() > THREE_POINT_FEET[1] + LOCATION_ERROR_FEET
    conflict_conditions = {
        "wording": ~has_shot_description | has_case_mismatch,
        "code": ~is_shot_event,
        "outcome": is_made() != (event_type == MADE_SHOT_EVENT),
        "location": ~is_on_court().eqNullSafe(True),
        "range": F.when(is_shot_attempt("3pt"), too_close_for_3pt).otherwise(
            too_far_for_2pt
        ),
    }
    shots = plays.filter(is_shot_event | has_shot_description).withColumn(
        "conflict", first_matching_reason(conflict_conditions)
    )
    return shots.dropna(subset="conflict").select(
        "pk_id", *GAME_KEYS, "conflict", "event_type", "locx", "locy", "description"
    )


def find_sequence_errors(fetches: DataFrame) -> DataFrame:
    """Count play sequence errors by type for each game that has at least one."""
    keys = get_play_keys(["event_no", "clock", "home_score", "visitor_score"])
    document_keys = ["game_id", "doc_id"]
    plays = flatten_path(
        get_latest_fetches_with_plays(fetches, keys),
        ["periods", "pla"],
        keys,
        document_keys,
        ["period", "play_no"],
    )

    def diff_from_previous(value: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy("game_id", *partition_cols).orderBy(
            "period", "play_no"
        )
        previous = F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return value.cast("bigint") - previous

    home_delta, visitor_delta = (
        F.zeroifnull(diff_from_previous(F.col(f"{side}_score")))
        for side in ("home", "visitor")
    )
    error_conditions = {
        "number_repeats": diff_from_previous(F.col("event_no")) <= 0,
        "clock_reversals": diff_from_previous(
            parse_clock_seconds(F.col("clock")), "period"
        )
        > 0,
        "score_drops": (home_delta < 0) | (visitor_delta < 0),
        "score_leaps": F.greatest(home_delta, visitor_delta, home_delta + visitor_delta)
        > 3,
    }
    error_counts = (F.count_if(name).alias(name) for name in error_conditions)
    games = (
        plays.withColumns(error_conditions)
        .groupBy(*document_keys)
        .agg(F.count("*").alias("plays"), *error_counts)
    )
    return games.filter(F.greatest(*error_conditions) > 0)


def shot_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shots that reports may miscount because event type, description or location disagree.

    ``conflict`` is one of: wording (the description does not match the reports' patterns), code
    (described as a shot without a shot event type), outcome (made/missed mismatch), location
    (missing or off the court) or range (on the wrong side of the three-point line).
    """
    return find_conflicting_shots(read_table(spark, data_dir, PLAY_BY_PLAY))


def play_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose latest document has missing, duplicate or out-of-order plays.

    Flags an event number that does not increase, a clock that runs backwards, and a score that
    decreases or increases by more than three points in one play. Each value is compared with the
    game's previous non-null value; only the clock comparison resets each period.
    """
    return find_sequence_errors(read_bodies(spark, data_dir, PBP_DOCS))
