"""Detect changes between fetches to recover the history that a full refresh overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.text import empty_to_null, first_matching_reason
from starplay.operators.flatten import flatten_path
from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups, collapse_runs
from starplay.schemas import PBP_DOCS, ROSTER_DOCS, SCHEDULE_DOCS
from starplay.sources.documents import (
    FETCH_ORDER,
    PLAYER_KEYS,
    SCHEDULE_KEYS,
    has_plays,
    parse_games,
    parse_rosters,
    parse_schedules,
    build_play_schema,
)
from starplay.sources.tables import read_bodies, read_table
from starplay.sources.warehouse import Warehouse


def _pair_consecutive_fetches(
    fetches: DataFrame, valid_fetches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Pair each valid fetch with the previous one that has the same ``group_keys``, as two rows.

    Both rows have ``later_id`` and ``earlier_id``; ``is_later`` indicates which fetch a row holds.
    Only ids are sorted, and bodies are joined on their unique id, which avoids skew from hot keys.
    """
    ids = valid_fetches.select(*group_keys, *FETCH_ORDER)
    ordered = OrderedGroups.split(ids, group_keys, FETCH_ORDER).previous(
        "earlier_id", F.col("doc_id")
    )
    paired_ids = ordered.rows.dropna(subset="earlier_id").select(
        F.col("doc_id").alias("later_id"),
        "earlier_id",
        F.explode(F.array("doc_id", "earlier_id")).alias("doc_id"),
    )
    is_later = F.col("doc_id") == F.col("later_id")
    return look_up(fetches, paired_ids, "doc_id").withColumn("is_later", is_later)


def compare_schedules(fetches: DataFrame) -> DataFrame:
    """Return one row per game that changed between consecutive valid schedule fetches."""
    valid_fetches = parse_schedules(fetches).filter(F.col("fault").isNull())
    paired_docs = parse_schedules(
        _pair_consecutive_fetches(fetches, valid_fetches, ["league", "season"])
    )
    entries = flatten_path(
        paired_docs,
        ["entries"],
        SCHEDULE_KEYS,
        keep=["later_id", "is_later"],
        positions=["entry_no"],
    )
    values = (empty_to_null(F.col(name)).alias(name) for name in SCHEDULE_KEYS)
    entry = F.struct("entry_no", *values)
    games = (
        entries.filter(F.col("game_id") != "")
        .groupBy(F.col("later_id").alias("doc_id"), "game_id")
        .agg(
            F.max(F.when(~F.col("is_later"), entry)).alias("old"),
            F.max(F.when(F.col("is_later"), entry)).alias("new"),
        )
    )

    def has_changed(*fields: str) -> Column:
        old, new = (
            F.struct(*(f"{version}.{field}" for field in fields))
            for version in ("old", "new")
        )
        return old != new

    change_conditions = {
        "added": F.col("old").isNull(),
        "removed": F.col("new").isNull(),
        "rescheduled": has_changed("game_code", "game_date"),
        "relocated": has_changed("arena", "city", "state"),
    }
    return games.select(
        "doc_id",
        "game_id",
        first_matching_reason(change_conditions).alias("change_kind"),
        F.col("old.game_date").alias("old_date"),
        F.col("new.game_date").alias("new_date"),
        F.col("old.arena").alias("old_arena"),
        F.col("new.arena").alias("new_arena"),
    ).dropna(subset="change_kind")


def compare_plays(fetches: DataFrame) -> DataFrame:
    """Count unchanged, added and removed plays with a multiset diff of consecutive documents."""
    valid_fetches = parse_games(fetches, build_play_schema([])).filter(has_plays())
    paired_docs = parse_games(
        _pair_consecutive_fetches(fetches, valid_fetches, ["game_id"])
    )
    pair_keys = ["later_id", "game_id", "earlier_id"]
    counts = (
        paired_docs.select(*pair_keys, "is_later", F.inline("plays"))
        .groupBy(*pair_keys, *build_play_schema().names)
        .agg(
            F.count_if("is_later").alias("now"),
            F.count_if(~F.col("is_later")).alias("before"),
        )
    )
    matched_count = F.least("now", "before")
    changes = counts.groupBy(*pair_keys).agg(
        F.sum(matched_count).alias("unchanged"),
        F.sum(F.col("now") - matched_count).alias("added"),
        F.sum(F.col("before") - matched_count).alias("removed"),
    )
    return changes.withColumnsRenamed(
        {"later_id": "doc_id", "earlier_id": "previous_doc_id"}
    )


def build_player_team_history(fetches: DataFrame) -> DataFrame:
    """Return one row per period in which consecutive rosters list a player on the same team."""
    keys = {name: PLAYER_KEYS[name] for name in ("player_id", "team_id")}
    rosters = parse_rosters(fetches, "players", keys.values())
    snapshots = (
        flatten_path(rosters, ["entries"], keys, keep=["fetched_at"])
        .filter(F.col("player_id") != "")
        .groupBy("player_id", "fetched_at")
        .agg(F.max(empty_to_null(F.col("team_id"))).alias("team_id"))
    )
    return collapse_runs(snapshots, ["player_id"], ["fetched_at"], "team_id").select(
        "player_id",
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        "team_id",
        F.col("length").alias("sightings"),
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each valid schedule differs from the league's previous one.

    Returns one row per later document and game that was added, removed, rescheduled or relocated.
    If a document has duplicate entries for a game, the last one is used.
    """
    return compare_schedules(read_table(spark, data_dir, SCHEDULE_DOCS))


def play_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed plays in each refetch.

    A removed play means that the official scorer corrected the game, so any loaded copy is stale.
    Only the loaded fields are compared, and play order is ignored.
    """
    return compare_plays(read_bodies(spark, data_dir, PBP_DOCS))


def player_team_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store each player's team history (SCD Type 2) from the rosters.

    The players table holds only the current state. ``valid_to`` is null for the current period, and
    being absent from a roster does not close a period.
    """
    history = build_player_team_history(read_table(spark, data_dir, ROSTER_DOCS))
    return Warehouse.at(spark, out_dir).save("player_team_history", history)
