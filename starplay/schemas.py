"""Table definitions for fetched documents, CSV objects, staging and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """Name, schema and physical layout of a stored table.

    ``key`` is the primary key, checked by the data tests but not enforced. ``partition`` is the
    partition column, and ``order`` is the sort order within each file. Rows are repartitioned before
    a write unless ``few_partitions`` is set, in which case each task writes to only a few partitions.
    The ``searched`` columns get Bloom filters, so that lookups can skip non-matching row groups.
    The ``listed`` column is indexed in a small table that maps each value to the location of its rows.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    partition: str | None = None
    order: tuple[str, ...] = ()
    few_partitions: bool = False
    searched: tuple[str, ...] = ()
    listed: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _define_fetch_table(name: str, *resource_cols: str) -> Table:
    """Define a table with one row per request; ``resource_cols`` identify the resource in a season."""
    request = {
        "doc_id": "bigint",
        "league": "string",
        "season": "int",
    } | _string_columns(*resource_cols)
    response = {"fetched_at": "timestamp_ntz", "body": "string"}
    return Table(
        name, request | response, key="doc_id", partition="season", few_partitions=True
    )


SCHEDULE_DOCS = _define_fetch_table("schedule_docs")
PBP_DOCS = _define_fetch_table("pbp_docs", "game_id")
ROSTER_DOCS = _define_fetch_table("roster_docs", "kind")
CSV_OBJECTS = Table(
    "csv_objects",
    {"object_key": "string", "written_at": "timestamp_ntz", "body": "string"},
    key="object_key",
)

_PLAY_CODES = {
    "event_type": "string",
    "locx": "int",
    "locy": "int",
    "make_type": "string",
    "player_id": "string",
    "team_id": "string",
}
_GAME_COLUMNS = {"game_code": "string", "game_date": "date"}

# Play attributes, excluding the game keys.
PLAY_COLUMNS = _string_columns("description") | _PLAY_CODES

# Composite key that uniquely identifies a loaded game.
GAME_KEYS = list(_GAME_COLUMNS)

PLAY_BY_PLAY = Table(
    "play_by_play",
    {"pk_id": "bigint"} | _GAME_COLUMNS | PLAY_COLUMNS,
    key="pk_id",
    partition="game_date",
    order=("game_code", "pk_id"),
    searched=("player_id",),
    listed="game_code",
)
GAME_SCHEDULE = Table(
    "game_schedule",
    _GAME_COLUMNS | _string_columns("arena", "city", "state"),
    key="game_code",
    order=("game_date", "game_code"),
)
PLAYERS = Table(
    "players",
    _string_columns(
        "first_name",
        "last_name",
        "player_id",
        "team_id",
        "jersey",
        "isactive",
        "position",
        "height_feet",
        "height_inches",
        "weight_pound",
        "date_of_birth",
        "college_name",
        "country",
        "draft_team_id",
        "draft_pick_num",
        "draft_round",
        "draft_season_year",
    ),
    key="player_id",
    order=("player_id",),
)
TEAMS = Table(
    "teams",
    {"team_id": "string", "isnbafranchise": "boolean"}
    | _string_columns(
        "city", "full_name", "tricode", "nickname", "conference_name", "division_name"
    ),
    key="team_id",
    order=("team_id",),
)

STAGING_PBP = Table(
    "staging_pbp", _string_columns("description", "game_code") | _PLAY_CODES
)
STAGING_SCHEDULE = Table(
    "staging_schedule", {"game_id": "string", **GAME_SCHEDULE.columns}
)
STAGING_PLAYERS = Table("staging_players", PLAYERS.columns)
STAGING_TEAMS = Table("staging_teams", TEAMS.columns)

TRICODE_LENGTH = 3

# Maps each dimension table to its source staging table.
DIMENSIONS = {
    GAME_SCHEDULE: STAGING_SCHEDULE,
    PLAYERS: STAGING_PLAYERS,
    TEAMS: STAGING_TEAMS,
}
DOCUMENT_TABLES = (SCHEDULE_DOCS, PBP_DOCS, ROSTER_DOCS)
STAR_TABLES = (PLAY_BY_PLAY, *DIMENSIONS)
STAGING_TABLES = (STAGING_PBP, *DIMENSIONS.values())
