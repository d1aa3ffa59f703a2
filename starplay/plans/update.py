"""Incrementally load fetched documents directly into the star schema between full refreshes.

The warehouse tracks which fetch each game was loaded from. A game is reloaded when a newer finished
fetch has different plays, or when it is rescheduled. In-progress games are deferred to a later run.
Only seasons with new documents are read, and only candidate play documents are parsed.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.game_codes import code_date
from starplay.functions.text import parse_date
from starplay.operators.combine import union_all
from starplay.operators.flatten import flatten_path
from starplay.operators.joins import look_up, prefilter_by_keys, filter_by_key_range
from starplay.operators.ranking import top_n_per_group
from starplay.plans.extract import (
    GAME_EXTRACTS,
    PLAYER_DATASET,
    SCHEDULE_DATASET,
    TEAM_DATASET,
)
from starplay.plans.incremental import (
    PERIOD_DAYS,
    get_game_dates,
    in_period,
    upsert_dimension,
)
from starplay.schemas import (
    DOCUMENT_TABLES,
    GAME_KEYS,
    GAME_SCHEDULE,
    PBP_DOCS,
    PLAY_BY_PLAY,
    PLAYERS,
    ROSTER_DOCS,
    SCHEDULE_DOCS,
    TEAMS,
    Table,
)
from starplay.session import checkpoint, run_concurrently
from starplay.sources import files
from starplay.sources.documents import (
    FETCH_ORDER,
    SCHEDULE_KEYS,
    is_finished,
    get_latest_valid_fetches,
    parse_games,
    get_play_keys,
)
from starplay.sources.tables import create_empty_df, read_table, spread, table_path
from starplay.sources.warehouse import ARRIVAL, Warehouse

# The latest finished fetch of each loaded game, and a hash of its plays.
LOADED_DOCUMENTS = Table(
    "loaded_documents",
    {
        "game_code": "string",
        "game_id": "string",
        "fetched_at": "timestamp_ntz",
        "doc_id": "bigint",
        "digest": "bigint",
    },
    key="game_code",
    order=("game_code",),
)

_SCHEDULE_ENTRY_KEYS = ["game_id", "game_code"]


def _get_checkpoint_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_journal/update.documents_seen"


def _fetch_version() -> Column:
    return F.struct(*FETCH_ORDER)


def _with_plays_hash(games: DataFrame) -> DataFrame:
    return games.withColumn("digest", F.xxhash64(F.to_json("plays")))


def start_from_extract(warehouse: Warehouse) -> None:
    """Initialize incremental state from a refresh. The next update reloads its unfinished games."""
    extracts = warehouse.spark.read.parquet(table_path(warehouse.root, GAME_EXTRACTS))
    files.write_text(warehouse.spark, _get_checkpoint_path(warehouse))
    warehouse.overwrite(
        LOADED_DOCUMENTS, _with_plays_hash(extracts.filter(is_finished()))
    )


def _read_fetches_since_season(
    spark: SparkSession, folder: str, table: Table, first: int | None
) -> DataFrame:
    """Read the fetches from season ``first`` onward, or no rows if ``first`` is None."""
    return read_table(spark, folder, table).filter(F.col("season") >= first)


def _count_documents(spark: SparkSession, folder: str, first: int) -> dict[str, int]:
    """Count fetches per season without reading any data columns. The tables are append-only."""
    season_dfs = (
        _read_fetches_since_season(spark, folder, table, first).select("season")
        for table in DOCUMENT_TABLES
    )
    return {
        str(season): n
        for season, n in union_all(season_dfs).groupBy("season").count().collect()
    }


def find_superseded_codes(
    schedules: DataFrame, current_schedule: DataFrame
) -> DataFrame:
    """Return the game codes in the parsed ``schedules`` that newer codes have replaced."""
    keys = {name: SCHEDULE_KEYS[name] for name in _SCHEDULE_ENTRY_KEYS}
    historical_codes = (
        flatten_path(schedules, ["entries"], keys).replace("", None).dropna().distinct()
    )
    current_codes = current_schedule.select(*_SCHEDULE_ENTRY_KEYS).dropna()
    return historical_codes.join(current_codes, "game_id", "left_semi").join(
        current_codes, "game_code", "left_anti"
    )


def _get_candidate_games(
    warehouse: Warehouse, schedule: DataFrame, games: DataFrame
) -> DataFrame:
    """Return each schedule entry of ``games`` with its date and the fetch ``loaded`` under it."""
    stored_games = filter_by_key_range(
        warehouse.contents(PLAY_BY_PLAY), games, "game_code"
    )
    stored_games = stored_games.groupBy("game_code").agg(
        F.max("game_date").alias("stored_date")
    )
    fetches = warehouse.read_for_update(LOADED_DOCUMENTS).groupBy("game_code")
    fetches = fetches.agg(
        F.max(F.struct(_fetch_version().alias("fetch"), "digest")).alias("loaded")
    )
    # A loaded game keeps its stored date if the scheduled date does not match its game code.
    date_override = F.when(
        F.col("game_date") != code_date(F.col("game_code")), F.col("stored_date")
    )
    return (
        schedule.select(*_SCHEDULE_ENTRY_KEYS)
        .distinct()
        .join(games, "game_code")
        .join(stored_games, "game_code", "left")
        .join(fetches, "game_code", "left")
        .withColumn("game_date", F.coalesce(date_override, "game_date"))
        .select(
            "game_id",
            *GAME_KEYS,
            F.expr("if(game_date = stored_date, loaded, null) AS loaded"),
        )
    )


def find_newer_finished_games(
    candidates: DataFrame, superseded: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return each candidate's latest finished document, if it is newer than the ``loaded`` one."""
    is_newer = F.col("loaded").isNull() | (_fetch_version() > F.col("loaded.fetch"))
    candidate_fetches = look_up(
        fetches.select("game_id", *FETCH_ORDER), candidates, "game_id"
    )
    new_fetches = checkpoint(
        candidate_fetches.filter(is_newer).select("doc_id", *GAME_KEYS, "loaded")
    )
    new_fetches = new_fetches.withColumnRenamed("game_code", "scheduled_code")
    parsed = parse_games(prefilter_by_keys(fetches, new_fetches, "doc_id")).filter(
        is_finished()
    )
    finished = checkpoint(
        parsed.select(*_SCHEDULE_ENTRY_KEYS, *FETCH_ORDER, "plays", "fault")
    )
    finished = look_up(finished, new_fetches, "doc_id")
    flagged = look_up(
        finished,
        superseded.withColumn("has_moved", F.lit(True)),
        _SCHEDULE_ENTRY_KEYS,
        "left",
    )
    matched = flagged.filter(
        (F.col("game_code") == F.col("scheduled_code")) | F.col("has_moved")
    )
    latest = get_latest_valid_fetches(
        matched.withColumn("game_code", F.col("scheduled_code")), "game_code"
    )
    return _with_plays_hash(
        latest.select("game_id", *GAME_KEYS, *FETCH_ORDER, "plays", "loaded")
    )


def _remove_games(warehouse: Warehouse, table: Table, game_codes: DataFrame) -> None:
    warehouse.replace_by(
        table, create_empty_df(warehouse.spark, table), game_codes, "game_code"
    )


def _load_changed_games(
    warehouse: Warehouse, games: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Load and return the games whose plays changed. Safe to retry after a failure at any step."""
    changed = games.filter(~F.col("digest").eqNullSafe(F.col("loaded.digest")))
    old_codes = superseded.join(changed, "game_id", "left_semi").select("game_code")
    _remove_games(
        warehouse,
        PLAY_BY_PLAY,
        checkpoint(changed.select("game_code").union(old_codes)),
    )
    # Convert empty strings to null to match the CSV load of a full refresh.
    plays = flatten_path(
        changed, ["plays"], get_play_keys(), GAME_KEYS, [ARRIVAL]
    ).replace("", None)
    warehouse.append_keyed(PLAY_BY_PLAY, plays)
    fetches = games.select(*LOADED_DOCUMENTS.columns)
    warehouse.replace_by(LOADED_DOCUMENTS, fetches, fetches, "game_code")
    return changed


def _upsert_latest_records(
    warehouse: Warehouse, table: Table, listed: DataFrame
) -> None:
    latest_first = [F.desc("season"), F.struct(*table.columns).desc()]
    latest_rows = top_n_per_group(
        listed.dropna(subset=table.key), [table.key], latest_first, 1
    )
    null_key_rows = listed.filter(F.col(table.key).isNull())
    staged = latest_rows.drop("place").unionByName(null_key_rows)
    upsert_dimension(warehouse, table, staged.select(*table.columns))


def _sync_schedule(
    warehouse: Warehouse, schedule: DataFrame, superseded: DataFrame
) -> None:
    _upsert_latest_records(warehouse, GAME_SCHEDULE, schedule)
    _remove_games(warehouse, GAME_SCHEDULE, superseded)


def update_from_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str | None = None,
    run_date: date | str | None = None,
) -> DataFrame:
    """Load and return newly finished, corrected and rescheduled games, and upsert the dimensions.

    With ``period``, only games in the day, week or month before ``run_date`` (default: today) are
    loaded. Each player and team uses its row from the latest season. A rescheduled game keeps only
    its new code in both the fact table and the schedule.
    """
    warehouse = Warehouse.at(spark, out_dir)
    run_date = str(run_date or date.today())
    period_filter, min_season = F.lit(True), 0
    if period:
        period_filter = in_period(period, run_date)
        # A season is identified by its start year and ends in the following year.
        min_season = (
            date.fromisoformat(run_date) - timedelta(PERIOD_DAYS[period])
        ).year - 1
    counts = _count_documents(spark, data_dir, min_season)
    previous_counts = json.loads(
        files.read_text(spark, _get_checkpoint_path(warehouse)) or "{}"
    )
    changed_seasons = [
        int(season)
        for season, count in counts.items()
        if previous_counts.get(season) != count
    ]
    read_fetches = partial(
        _read_fetches_since_season,
        spark,
        data_dir,
        first=min(changed_seasons, default=None),
    )

    schedules = SCHEDULE_DATASET.parse(read_fetches(SCHEDULE_DOCS))
    schedule = SCHEDULE_DATASET.rows(schedules).withColumn(
        "game_date", parse_date(F.col("game_date"))
    )
    schedule = checkpoint(schedule)
    superseded = checkpoint(find_superseded_codes(schedules, schedule))

    def update_fact() -> DataFrame:
        candidates = _get_candidate_games(
            warehouse, schedule, get_game_dates(schedule).filter(period_filter)
        )
        documents = spread(read_fetches(PBP_DOCS), "doc_id")
        games = checkpoint(
            find_newer_finished_games(checkpoint(candidates), superseded, documents)
        )
        return _load_changed_games(warehouse, games, superseded)

    games, *_ = run_concurrently(
        spark,
        update_fact,
        partial(_sync_schedule, warehouse, schedule, superseded),
        *(
            partial(
                _upsert_latest_records,
                warehouse,
                table,
                dataset.rows(dataset.parse(read_fetches(ROSTER_DOCS))),
            )
            for table, dataset in {PLAYERS: PLAYER_DATASET, TEAMS: TEAM_DATASET}.items()
        ),
    )
    if not period:
        files.write_text(spark, _get_checkpoint_path(warehouse), json.dumps(counts))
    return games.select(*GAME_KEYS, F.size("plays").cast("bigint").alias("plays"))
