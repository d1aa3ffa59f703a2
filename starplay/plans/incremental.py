"""Incremental loads: append or replace games and upsert dimensions, preserving all other data.

Every job is idempotent: rerunning it, even after a failure, never loses or duplicates rows. A table
missing from the warehouse is first copied from the data directory, which is never modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.text import first_matching_reason
from starplay.operators.combine import upsert
from starplay.operators.joins import look_up, filter_by_key_range
from starplay.plans.load import date_plays, set_aside_keyless
from starplay.schemas import (
    DIMENSIONS,
    GAME_KEYS,
    GAME_SCHEDULE,
    PLAY_BY_PLAY,
    PLAYERS,
    STAGING_PBP,
    STAGING_SCHEDULE,
    TEAMS,
    Table,
)
from starplay.session import checkpoint, run_concurrently
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse

# Lookback window for each scheduled append, in days before the run date.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 30}


def get_game_dates(schedule: DataFrame) -> DataFrame:
    """Return the latest date for each game code, ignoring null codes and dates."""
    dated = schedule.dropna(subset=GAME_KEYS)
    return dated.groupBy("game_code").agg(F.max("game_date").alias("game_date"))


def get_staged_games(staged: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the ``get_game_dates`` rows for games that have staged plays."""
    return get_game_dates(schedule).join(
        staged.select("game_code").distinct(), "game_code"
    )


def _quarantine_undated_plays(
    warehouse: Warehouse, staged: DataFrame, games: DataFrame
) -> None:
    warehouse.set_aside(
        "undated_plays", look_up(staged, games, "game_code", "left_anti")
    )


def _get_loaded_game_codes(warehouse: Warehouse, games: DataFrame) -> DataFrame:
    # Game codes are prefixed with the date, so the batch's key range prunes most loaded games.
    loaded = filter_by_key_range(warehouse.contents(PLAY_BY_PLAY), games, "game_code")
    return loaded.select("game_code").distinct()


def in_period(period: str, run_date: date | str) -> Column:
    """Check whether ``game_date`` falls in the day, week or month preceding ``run_date``."""
    if period not in PERIOD_DAYS:
        raise ValueError(
            f"The period must be one of {', '.join(PERIOD_DAYS)}, not {period!r}."
        )
    return F.datediff(F.lit(run_date).cast("date"), "game_date").between(
        1, PERIOD_DAYS[period]
    )


def append_games(warehouse: Warehouse, staged: DataFrame, games: DataFrame) -> int:
    """Append plays for ``games`` not yet in the fact table; return the starting surrogate key."""
    new_games = checkpoint(
        games.join(_get_loaded_game_codes(warehouse, games), "game_code", "left_anti")
    )
    return warehouse.append_keyed(PLAY_BY_PLAY, date_plays(staged, new_games))


def append_staged_games(
    warehouse: Warehouse, staged: DataFrame, schedule: DataFrame
) -> int:
    """Append all new games, ignoring staged corrections to games that are already loaded."""
    games = get_game_dates(schedule)
    first_key, _ = run_concurrently(
        warehouse.spark,
        lambda: append_games(warehouse, staged, games),
        lambda: _quarantine_undated_plays(warehouse, staged, games),
    )
    return first_key


def append_period(
    warehouse: Warehouse,
    staged: DataFrame,
    schedule: DataFrame,
    run_date: date | str,
    period: str,
) -> int:
    """Append new games from the day, week or month preceding ``run_date``."""
    return append_games(
        warehouse, staged, get_game_dates(schedule).filter(in_period(period, run_date))
    )


def upsert_staged_games(
    warehouse: Warehouse, staged: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Insert or replace the plays of each staged game; return those games with their ``origin``.

    Only the partitions for these games' previous and current dates are rewritten.
    """
    loaded = _get_loaded_game_codes(warehouse, staged).withColumn(
        "origin", F.lit("replaced")
    )
    games = get_staged_games(staged, schedule).join(loaded, "game_code", "left")
    games = checkpoint(games.fillna({"origin": "new"}))
    plays = date_plays(staged, games)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_by(PLAY_BY_PLAY, plays, games, "game_code"),
        lambda: _quarantine_undated_plays(warehouse, staged, games),
    )
    return games


def upsert_dimension(
    warehouse: Warehouse, table: Table, staged: DataFrame
) -> DataFrame:
    """Upsert staged rows into a dimension by key; return the merged rows with their ``outcome``."""
    merged = checkpoint(upsert(warehouse.read_for_update(table), staged, table.key))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.rewrite(table, merged),
        lambda: set_aside_keyless(warehouse, table, staged),
    )
    return merged


def _prepare_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Warehouse, DataFrame, DataFrame]:
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.start_from(data_dir, [PLAY_BY_PLAY])
    staged = read_table(spark, data_dir, STAGING_PBP)
    return warehouse, staged, read_table(spark, data_dir, STAGING_SCHEDULE)


def append_new_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Append new games and return the fact table, with ``old_pk_id`` set on pre-existing rows.

    The append runs ``runs`` times to simulate scheduler retries; only the first run adds rows.
    """
    warehouse, staged, schedule = _prepare_incremental_load(spark, data_dir, out_dir)
    first_keys = [append_staged_games(warehouse, staged, schedule) for _ in range(runs)]
    old_key = F.when(F.col("pk_id") < first_keys[0], F.col("pk_id"))
    return warehouse.read(PLAY_BY_PLAY).select(old_key.alias("old_pk_id"), "*")


def append_period_games(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: str | None = None,
    period: str | None = None,
) -> DataFrame:
    """Append games from the last day, week or month, and return each with the run that loaded it.

    If ``period`` is omitted, all three periods run in sequence. ``run_date`` defaults to the day
    after the latest staged game.
    """
    warehouse, staged, schedule = _prepare_incremental_load(spark, data_dir, out_dir)
    if run_date is None:
        day_after = F.date_add(F.max("game_date"), 1).cast("string")
        run_date = get_staged_games(staged, schedule).agg(day_after).first()[0]
    first_keys = {
        name: append_period(warehouse, staged, schedule, run_date, name)
        for name in ([period] if period else PERIOD_DAYS)
    }
    loaded_by = first_matching_reason(
        {name: F.col("pk_id") >= key for name, key in reversed(first_keys.items())}
    )
    appended = warehouse.read(PLAY_BY_PLAY).filter(
        F.col("pk_id") >= min(first_keys.values())
    )
    return appended.groupBy(*GAME_KEYS, loaded_by.alias("loaded_by")).agg(
        F.count("*").alias("plays")
    )


def replace_redelivered_games(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged games and return the fact table, marking each row kept, replaced or new."""
    warehouse, staged, schedule = _prepare_incremental_load(spark, data_dir, out_dir)
    origins = upsert_staged_games(warehouse, staged, schedule)
    plays = look_up(warehouse.read(PLAY_BY_PLAY), origins, GAME_KEYS, "left")
    return plays.select(
        *PLAY_BY_PLAY.columns, F.coalesce("origin", F.lit("kept")).alias("origin")
    )


def _upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.start_from(data_dir, [table])
    return upsert_dimension(
        warehouse, table, read_table(spark, data_dir, DIMENSIONS[table])
    )


def upsert_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged players into the player dimension, leaving one row per id.

    A staged row replaces the entire existing row. ``outcome`` gives the result for each player.
    """
    return _upsert(spark, data_dir, out_dir, PLAYERS)


def upsert_teams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staged teams into the team dimension, leaving one row per id.

    Teams missing from staging are retained because historical plays still reference them.
    """
    return _upsert(spark, data_dir, out_dir, TEAMS)


def upsert_schedule(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged schedule into the schedule dimension, leaving one row per game code."""
    return _upsert(spark, data_dir, out_dir, GAME_SCHEDULE)
