"""Extract fetched JSON documents to flat CSV files or typed Parquet.

Each URL is fetched repeatedly and any fetch may fail, so each extract uses the latest valid
document and records the unusable ones. A rerun overwrites the previous output.

Output is partitioned by season. Partitioning by league or game is opt-in, because millions of
small files would slow down every reader.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.text import replace_blank, capitalize_boolean
from starplay.operators.flatten import flatten_path
from starplay.operators.ranking import top_n_per_group
from starplay.schemas import (
    PBP_DOCS,
    PLAY_COLUMNS,
    ROSTER_DOCS,
    SCHEDULE_DOCS,
    STAGING_PBP,
    STAGING_PLAYERS,
    STAGING_SCHEDULE,
    STAGING_TEAMS,
    Table,
)
from starplay.session import checkpoint, run_concurrently
from starplay.sources import documents
from starplay.sources.csv_files import FOLDERS, write_csv
from starplay.sources.tables import read_bodies, read_table
from starplay.sources.warehouse import Warehouse

LEAGUE_SEASON = ["league", "season"]

GAME_EXTRACTS = "game_extracts"

DOCUMENT_PLAYS = Table(
    "document_plays",
    {
        "game_id": "string",
        "season": "int",
        "doc_id": "bigint",
        "period_no": "int",
        "play_no": "int",
        "is_partial": "boolean",
        "game_code": "string",
        **PLAY_COLUMNS,
    },
    partition="season",
    order=("game_id", "period_no", "play_no"),
    few_partitions=True,
)


@dataclass(frozen=True)
class SeasonDataset:
    """A dataset published per league and season: the schedule, players or teams."""

    source: Table
    target: Table
    keys: dict[str, str]
    parse: Callable[[DataFrame], DataFrame]
    clean: Callable[[DataFrame], DataFrame] = lambda df: df

    def rows(self, parsed: DataFrame) -> DataFrame:
        """Flatten the latest valid document per league and season; empty strings become null."""
        latest = documents.get_latest_valid_fetches(parsed, *LEAGUE_SEASON)
        entries = flatten_path(latest, ["entries"], self.keys, keep=LEAGUE_SEASON)
        return self.clean(entries).replace("", None, list(self.keys))


def _format_players_for_csv(players: DataFrame) -> DataFrame:
    formatted = players.withColumns(
        {name: replace_blank(F.col(name)) for name in documents.PLAYER_KEYS}
    )
    return formatted.withColumn("isactive", capitalize_boolean(F.col("isactive")))


SCHEDULE_DATASET = SeasonDataset(
    SCHEDULE_DOCS, STAGING_SCHEDULE, documents.SCHEDULE_KEYS, documents.parse_schedules
)
PLAYER_DATASET = SeasonDataset(
    ROSTER_DOCS,
    STAGING_PLAYERS,
    documents.PLAYER_KEYS,
    lambda fetches: documents.parse_rosters(
        fetches, "players", documents.PLAYER_KEYS.values()
    ),
    _format_players_for_csv,
)
TEAM_DATASET = SeasonDataset(
    ROSTER_DOCS,
    STAGING_TEAMS,
    documents.TEAM_KEYS,
    lambda fetches: documents.parse_rosters(
        fetches, "teams", documents.TEAM_KEYS.values()
    ),
)


def get_csv_dir(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/csv/{FOLDERS[table]}"


def write_list(
    warehouse: Warehouse,
    listing: SeasonDataset,
    fetches: DataFrame,
    file_per_league: bool = False,
) -> DataFrame:
    """Write a season dataset as CSV and return its rows; invalid fetches go to a separate table."""
    parsed = listing.parse(fetches)
    invalid = parsed.filter(F.col("fault").isNotNull()).select(
        "doc_id", *LEAGUE_SEASON, "fetched_at", F.col("fault").alias("reason")
    )

    def write_rows() -> DataFrame:
        entries = checkpoint(listing.rows(parsed))
        partition_columns = ["season", "league"] if file_per_league else ["season"]
        output = entries.select(*listing.target.columns, *partition_columns)
        write_csv(output, get_csv_dir(warehouse, listing.target), partition_columns)
        return entries

    error_table = f"unreadable_{FOLDERS[listing.target].lower()}_docs"
    written, _ = run_concurrently(
        warehouse.spark, write_rows, lambda: warehouse.save(error_table, invalid)
    )
    return written


def get_scheduled_games(schedule_fetches: DataFrame) -> DataFrame:
    """Return league, season, id and unvalidated date for current schedule entries with an id."""
    entries = SCHEDULE_DATASET.rows(SCHEDULE_DATASET.parse(schedule_fetches))
    return entries.dropna(subset="game_id").select(
        *LEAGUE_SEASON, "game_id", "game_date"
    )


def select_game_documents(
    schedule_fetches: DataFrame, play_fetches: DataFrame
) -> DataFrame:
    """Return one row per scheduled game with its document and typed ``plays``, or ``skip_reason``.

    Each body is parsed once, before the shuffle. Each task emits only its top fetch per game.
    """
    doc_columns = ["game_id", "season", *documents.FETCH_ORDER, "game_code"]
    plays = F.when(F.col("fault").isNull(), F.col("plays")).alias("plays")
    parsed = documents.parse_games(play_fetches).select(*doc_columns, "fault", plays)
    sort_order = [
        F.col("fault").isNotNull(),
        *(F.desc(name) for name in documents.FETCH_ORDER),
    ]
    best_fetches = top_n_per_group(parsed, ["game_id"], sort_order, 1)
    games = get_scheduled_games(schedule_fetches).select("game_id").distinct()
    skip_reason = F.when(F.col("doc_id").isNull(), "never_fetched").otherwise(
        F.col("fault")
    )
    game_documents = games.join(best_fetches, "game_id", "left")
    return game_documents.select(
        *doc_columns, skip_reason.alias("skip_reason"), "plays"
    )


def write_plays(
    warehouse: Warehouse,
    schedule_fetches: DataFrame,
    play_fetches: DataFrame,
    file_per_game: bool = False,
) -> DataFrame:
    """Write the plays of every scheduled game as CSV, and return them with their ``game_id``.

    Each game is written to a single file, in play order. The ``game_extracts`` table lists every
    scheduled game with its source document and plays, or the reason it was skipped.
    """
    games = warehouse.save(
        GAME_EXTRACTS, select_game_documents(schedule_fetches, play_fetches)
    )
    game_columns = ["season", "game_id", "game_code"]
    plays = flatten_path(
        games, ["plays"], documents.get_play_keys(), game_columns, ["play_no"]
    )
    plays = plays.replace("", None, list(PLAY_COLUMNS))
    partition_columns = ["season", "game_id"] if file_per_game else ["season"]
    sorted_plays = plays.sortWithinPartitions("season", "game_id", "play_no")
    output = sorted_plays.select(*STAGING_PBP.columns, *partition_columns)
    write_csv(output, get_csv_dir(warehouse, STAGING_PBP), partition_columns)
    return plays.select("game_id", *STAGING_PBP.columns)


def extract_schedule(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_per_league: bool = False,
) -> DataFrame:
    """Write the games of every league's current schedule as CSV, and return them.

    Duplicate entries are kept and dates remain raw strings; validation is left to the load step.
    """
    fetches = read_table(spark, data_dir, SCHEDULE_DOCS)
    return write_list(
        Warehouse.at(spark, out_dir), SCHEDULE_DATASET, fetches, file_per_league
    )


def extract_players(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_per_league: bool = False,
) -> DataFrame:
    """Write every league's current player list as CSV, and return it.

    The nested draft object is flattened into four columns. Blank strings are written as the literal
    "null" to distinguish them from values missing from the feed.
    """
    fetches = read_table(spark, data_dir, ROSTER_DOCS)
    return write_list(
        Warehouse.at(spark, out_dir), PLAYER_DATASET, fetches, file_per_league
    )


def extract_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_per_league: bool = False,
) -> DataFrame:
    """Write every league's current team list as CSV, including guest teams, and return it."""
    fetches = read_table(spark, data_dir, ROSTER_DOCS)
    return write_list(
        Warehouse.at(spark, out_dir), TEAM_DATASET, fetches, file_per_league
    )


def extract_plays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_per_game: bool = False,
) -> DataFrame:
    """Write the plays of all scheduled games as CSV, and return them.

    A game with no valid document is skipped entirely without failing the job.
    """
    return write_plays(
        Warehouse.at(spark, out_dir),
        read_table(spark, data_dir, SCHEDULE_DOCS),
        read_bodies(spark, data_dir, PBP_DOCS),
        file_per_game,
    )


def documents_to_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the plays of all fetched games to typed Parquet, partitioned by season; return them.

    Unlike the CSV extract, this needs no schedule, records each play's position, and keeps the
    valid periods of a partial document. Unusable fetches go to ``quarantined_play_docs``.
    """
    warehouse = Warehouse.at(spark, out_dir)
    fetches = read_bodies(spark, data_dir, PBP_DOCS)
    usable = documents.parse_games(fetches).filter(
        documents.lenient_document_error().isNull()
    )
    plays = flatten_path(
        documents.get_latest_fetches(usable, "game_id"),
        ["periods", "pla"],
        documents.get_play_keys(),
        keep=["game_id", "season", "doc_id", "is_partial", "game_code"],
        positions=["period_no", "play_no"],
    )
    parsed = documents.parse_games(fetches, documents.build_play_schema([]))
    validated = parsed.select(
        *PBP_DOCS.columns, documents.lenient_document_error().alias("reason")
    )
    run_concurrently(
        spark,
        lambda: warehouse.overwrite(DOCUMENT_PLAYS, plays),
        lambda: warehouse.save(
            "quarantined_play_docs", validated.dropna(subset="reason")
        ),
    )
    return warehouse.read(DOCUMENT_PLAYS)
