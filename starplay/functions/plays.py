"""Column expressions for play attributes: shot type, outcome, location, player and time.

The functions use the fact table's column names. Phrase matching is case-sensitive, and a null
description never matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starplay.functions.text import is_full_match

# Phrases used in the feed's play descriptions.
JUMP_SHOT = "Jump shot"
THREE_POINTER = "3pt Shot"
FREE_THROW = "Free Throw"
MADE = "Made"
MISSED = "Missed"

# The phrase that identifies each shot type. Two-point shooting is measured by jump shots.
SHOT_TYPES = {"2pt": JUMP_SHOT, "3pt": THREE_POINTER, "free_throw": FREE_THROW}

# The feed's event codes.
MADE_SHOT_EVENT = "1"
MISSED_SHOT_EVENT = "2"
FREE_THROW_EVENT = "3"
REBOUND_EVENT = "4"
TURNOVER_EVENT = "5"
FOUL_EVENT = "6"
SUBSTITUTION_EVENT = "8"
LAST_EVENT_CODE = 20

# The feed's placeholder id for a play with no player or no team.
UNKNOWN_ID = "0"

# Coordinates are tenths of a foot from the rim.
UNITS_PER_FOOT = 10
COURT_X = (-250, 250)
COURT_Y = (-50, 890)

FIRST_MONTH_OF_SEASON = 9


def description_contains(phrase: str) -> Column:
    return F.col("description").contains(phrase)


def is_made() -> Column:
    """Return whether the play is a made field goal of any type."""
    return description_contains(f": {MADE}")


def is_shot() -> Column:
    """Return whether the play is a field-goal attempt of any type."""
    return is_made() | description_contains(f": {MISSED}")


def is_shot_attempt(shot_type: str) -> Column:
    """Return whether the play is an attempt of ``shot_type``, a key of ``SHOT_TYPES``."""
    return description_contains(SHOT_TYPES[shot_type])


def is_shot_made(shot_type: str) -> Column:
    """Return whether a shot of this type was made. Free throws count unless marked as missed."""
    if SHOT_TYPES[shot_type] == FREE_THROW:
        return description_contains(FREE_THROW) & ~description_contains(MISSED)
    return description_contains(f"{SHOT_TYPES[shot_type]}: {MADE}")


def points() -> Column:
    """Return the points scored on the play: 3, 2, 1 or 0."""
    field_goal_points = F.when(is_shot_made("3pt"), 3).when(is_made(), 2)
    return field_goal_points.when(is_shot_made("free_throw"), 1).otherwise(0)


def has_valid_event_code() -> Column:
    """Return whether ``event_type`` exactly matches a feed event code; false if it is null."""
    codes = [str(code) for code in range(LAST_EVENT_CODE + 1)]
    return F.col("event_type").isNotNull() & F.col("event_type").isin(codes)


def is_known_id(id_column: str) -> Column:
    """Return whether a player or team id is not ``UNKNOWN_ID``. As a filter, also drops nulls."""
    return F.col(id_column) != UNKNOWN_ID


def is_on_court() -> Column:
    return F.col("locx").between(*COURT_X) & F.col("locy").between(*COURT_Y)


def squared_distance() -> Column:
    """Return the squared distance from the rim; exact on the court and overflow-safe off it."""
    x = F.col("locx").cast("double")
    y = F.col("locy").cast("double")
    return x * x + y * y


def distance_in_feet() -> Column:
    return F.sqrt(squared_distance()) / UNITS_PER_FOOT


def season() -> Column:
    """Return the start year of the season containing ``game_date``."""
    return F.year("game_date") - (F.month("game_date") < FIRST_MONTH_OF_SEASON).cast(
        "int"
    )


def month_start() -> Column:
    return F.trunc("game_date", "month")


def parse_clock_seconds(clock: Column) -> Column:
    """Parse an mm:ss period clock into seconds, returning null for any other format."""
    seconds = 60 * clock.substr(1, 2).try_cast("int") + clock.substr(4, 2).try_cast(
        "int"
    )
    return F.when(is_full_match(clock, "[0-9]{2}:[0-5][0-9]"), seconds)


def full_name() -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat("first_name", F.lit(" "), "last_name")
