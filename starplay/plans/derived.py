"""Derived tables that precompute fact table joins: denormalized plays and name-to-player links."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import (
    is_shot_attempt,
    is_shot_made,
    full_name,
    is_known_id,
    is_made,
    is_shot,
)
from starplay.functions.text import first_matching_reason
from starplay.operators.joins import look_up
from starplay.schemas import (
    GAME_KEYS,
    GAME_SCHEDULE,
    PLAY_BY_PLAY,
    PLAYERS,
    STAR_TABLES,
    TEAMS,
    Table,
)
from starplay.session import checkpoint
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse

FLAT_PLAYS = replace(
    PLAY_BY_PLAY,
    name="flat_plays",
    columns={
        **PLAY_BY_PLAY.columns,
        **dict.fromkeys(["arena", "player_name", "position", "college_name"], "string"),
        "team_name": "string",
        "isnbafranchise": "boolean",
        "conference_name": "string",
        "shot_kind": "string",
        "made": "boolean",
    },
    listed=None,
)

# Patterns that extract a secondary player's name from a play description, by role.
_PLAYER_NAME_PATTERNS = {
    "assist": r"(?s)Assist: (.*?) \(",
    "block": r"(?s)Block: (.*?) \(",
    "substitute": r"(?s)replaced by (.*)",
}


def _join_dimension(
    plays: DataFrame, dimension: DataFrame, table: Table, *attributes: Column | str
) -> DataFrame:
    """Left join dimension attributes, deduplicating by taking the maximum row per key."""
    deduplicated = dimension.groupBy(table.key).agg(
        F.max(F.struct(*table.columns)).alias("row")
    )
    lookup = deduplicated.select("row.*").select(table.key, *attributes)
    return look_up(plays, checkpoint(lookup), table.key, "left")


def flatten_star(
    plays: DataFrame, schedule: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one row per play with its game, player and team attributes and its shot outcome."""
    player_columns = full_name().alias("player_name"), "position", "college_name"
    team_columns = (
        F.col("full_name").alias("team_name"),
        "isnbafranchise",
        "conference_name",
    )
    plays = _join_dimension(plays, schedule, GAME_SCHEDULE, "arena")
    plays = _join_dimension(plays, players, PLAYERS, *player_columns)
    plays = _join_dimension(plays, teams, TEAMS, *team_columns)
    kinds = {"3pt": "3pt", "jump": "2pt", "free_throw": "free_throw"}
    kind = first_matching_reason(
        {name: is_shot_attempt(shot_type) for name, shot_type in kinds.items()}
        | {"other": is_shot()}
    )
    made = F.when(kind == "free_throw", is_shot_made("free_throw")).when(
        kind.isNotNull(), is_made()
    )
    return plays.withColumns({"shot_kind": kind, "made": made})


def link_names(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Count the players in the game matching each mentioned name, and link it if exactly one does.

    Passers and substitutes are matched within the play's team, and blockers within any other team.
    """
    names = (
        F.struct(
            F.lit(role).alias("role"),
            F.trim(F.regexp_extract("description", pattern, 1)).alias("named_as"),
        )
        for role, pattern in _PLAYER_NAME_PATTERNS.items()
    )
    mentions = plays.select(
        "pk_id", *GAME_KEYS, "team_id", "player_id", F.inline(F.array(*names))
    )
    mentions = checkpoint(mentions.filter(F.col("named_as") != ""))

    participants = plays.filter(is_known_id("player_id") & is_known_id("team_id"))
    participants = participants.select(*GAME_KEYS, "player_id", "team_id").distinct()
    last_names = players.select(
        "player_id", F.col("last_name").alias("named_as")
    ).distinct()
    # Aggregate to one row per game and name so the join cannot duplicate mentions.
    join_keys = [*GAME_KEYS, "named_as"]
    candidates = look_up(participants, last_names, "player_id").groupBy(*join_keys)
    candidates = candidates.agg(
        F.collect_list(F.struct("player_id", "team_id")).alias("bearers")
    )

    def is_candidate(player: Column) -> Column:
        on_expected_team = (player.team_id == F.col("team_id")) != (
            F.col("role") == "block"
        )
        is_other_player = ~player.player_id.eqNullSafe(F.col("player_id"))
        return is_known_id("team_id") & on_expected_team & is_other_player

    ids = F.array_distinct(F.filter("bearers", is_candidate).player_id)
    linked = look_up(mentions, checkpoint(candidates), join_keys, "left").withColumn(
        "ids", ids
    )
    return linked.select(
        "pk_id",
        "role",
        "named_as",
        F.zeroifnull(F.array_size("ids")).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("ids")[0]).alias("linked_player_id"),
    )


def flat_play_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``flat_plays``, a denormalized table that reporting tools can query without joins.

    Missing or duplicate dimension rows never drop or duplicate a play. Like the fact table, it is
    partitioned by day.
    """
    warehouse = Warehouse.at(spark, out_dir)
    star_tables = (read_table(spark, data_dir, table) for table in STAR_TABLES)
    warehouse.overwrite(FLAT_PLAYS, flatten_star(*star_tables))
    return warehouse.read(FLAT_PLAYS)


def link_named_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the last names of passers, blockers and substitutes in plays to player ids.

    The links are saved to ``named_players``. Unmatched and ambiguous names stay unlinked.
    """
    plays, players = (
        read_table(spark, data_dir, table) for table in (PLAY_BY_PLAY, PLAYERS)
    )
    return Warehouse.at(spark, out_dir).save(
        "named_players", link_names(plays, players)
    )
