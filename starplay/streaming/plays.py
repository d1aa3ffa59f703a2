"""Streaming jobs over incoming plays. Reuse the same ``out_dir`` to resume from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_shot_attempt, is_shot_made, is_known_id, season
from starplay.operators.joins import look_up
from starplay.operators.ranking import top_n_per_group
from starplay.plans.incremental import get_game_dates
from starplay.plans.load import date_plays
from starplay.reports.leaders import DEFAULT_TOP_N
from starplay.schemas import PLAY_BY_PLAY, STAGING_PBP, STAGING_SCHEDULE, Table
from starplay.session import checkpoint, run_concurrently
from starplay.sources.tables import read_table, stream_table
from starplay.sources.warehouse import Warehouse
from starplay.streaming.runs import run_available_now, get_checkpoint_dir

UNDATED_ARRIVALS = Table(
    "undated_arrivals",
    {**STAGING_PBP.columns, "batch_id": "bigint"},
    partition="batch_id",
)
SHOOTING_LEADERS = Table(
    "shooting_leaders",
    {
        "season": "int",
        "shot_kind": "string",
        "place": "int",
        "player_id": "string",
        "attempts": "bigint",
        "made": "bigint",
    },
)

_LEADERBOARD_KEYS = ["season", "shot_kind"]


def load_batch(
    warehouse: Warehouse, staged_plays: DataFrame, game_dates: DataFrame, batch_id: int
) -> None:
    """Idempotently append a micro-batch to the fact table and quarantine its undated plays."""
    commit_marker = f"{get_checkpoint_dir('fact_load')}/appended/{batch_id}"
    quarantine_path = f"{warehouse.path(UNDATED_ARRIVALS)}/batch_id={batch_id}"

    def append_if_uncommitted() -> None:
        if not warehouse.is_marked(commit_marker):
            warehouse.append_keyed(
                PLAY_BY_PLAY, date_plays(staged_plays, game_dates), commit_marker
            )

    undated_plays = look_up(staged_plays, game_dates, "game_code", "left_anti")
    run_concurrently(
        warehouse.spark,
        append_if_uncommitted,
        lambda: undated_plays.write.parquet(quarantine_path, mode="overwrite"),
    )


def aggregate_shots(plays: DataFrame) -> DataFrame:
    """Count attempted and made shots per season, shot kind and player."""
    shot_flags = (
        F.struct(
            F.lit(kind).alias("shot_kind"),
            is_shot_attempt(kind).alias("is_attempt"),
            is_shot_made(kind).alias("is_made"),
        )
        for kind in ("3pt", "2pt")
    )
    shots = plays.filter(is_known_id("player_id")).select(
        "*", F.inline(F.array(*shot_flags))
    )
    grouped_attempts = shots.filter("is_attempt").groupBy(
        season().alias("season"), "shot_kind", "player_id"
    )
    return grouped_attempts.agg(
        F.count("*").alias("attempts"), F.count_if("is_made").alias("made")
    )


def update_leaderboard(warehouse: Warehouse, updated_totals: DataFrame) -> None:
    """Merge updated player totals into the leaderboard.

    Totals never decrease, so only current leaders and updated players need to be ranked.
    """
    existing = warehouse.read_for_update(SHOOTING_LEADERS).drop("place")
    candidates = existing.unionByName(checkpoint(updated_totals)).groupBy(
        *_LEADERBOARD_KEYS, "player_id"
    )
    totals = candidates.agg(
        F.max("attempts").alias("attempts"), F.max("made").alias("made")
    )
    order_by = [F.desc("made"), F.desc("attempts"), "player_id"]
    warehouse.rewrite(
        SHOOTING_LEADERS,
        top_n_per_group(totals, _LEADERBOARD_KEYS, order_by, DEFAULT_TOP_N),
    )


def stream_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each newly staged play into the fact table exactly once, with its game's latest date.

    Plays from games without a date are written to ``undated_arrivals``.
    """
    warehouse = Warehouse.at(spark, out_dir)
    game_dates = checkpoint(
        get_game_dates(read_table(spark, data_dir, STAGING_SCHEDULE))
    )
    writer = stream_table(spark, data_dir, STAGING_PBP).writeStream.foreachBatch(
        lambda batch_df, batch_id: load_batch(warehouse, batch_df, game_dates, batch_id)
    )
    run_available_now(warehouse, fact_load=writer)
    return warehouse.read_for_update(PLAY_BY_PLAY)


def stream_shooting_leaders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a per-season leaderboard table of made three-pointers and jump shots."""
    warehouse = Warehouse.at(spark, out_dir)
    totals = aggregate_shots(stream_table(spark, data_dir, PLAY_BY_PLAY))
    base_writer = totals.writeStream.outputMode("update")
    writer = base_writer.foreachBatch(
        lambda batch_df, _: update_leaderboard(warehouse, batch_df)
    )
    run_available_now(warehouse, shooting_leaders=writer)
    return warehouse.read_for_update(SHOOTING_LEADERS)
