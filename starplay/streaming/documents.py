"""Streaming jobs over incoming play-by-play documents.

No watermark is set: late fetches are always processed, so results do not depend on arrival order
or batch size. Reuse the same ``out_dir`` to resume from the previous run's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.flatten import flatten_path
from starplay.operators.joins import filter_by_keys
from starplay.schemas import PBP_DOCS, PLAY_COLUMNS, Table
from starplay.session import checkpoint
from starplay.sources.documents import (
    has_plays,
    is_finished,
    lenient_document_error,
    get_latest_fetches,
    parse_games,
    extract_play_columns,
    get_play_keys,
    build_play_schema,
)
from starplay.sources.tables import spread, stream_table
from starplay.sources.warehouse import Warehouse
from starplay.streaming.runs import build_append_writer, run_available_now

INGESTED_PLAYS = Table(
    "ingested_plays",
    {"doc_id": "bigint", "game_id": "string", "play_no": "int", "game_code": "string"}
    | PLAY_COLUMNS,
)
REJECTED_FETCHES = Table("rejected_fetches", {**PBP_DOCS.columns, "reason": "string"})
PLAY_TICKER = Table(
    "play_ticker", {"game_id": "string", "event_no": "int"} | PLAY_COLUMNS
)
SCOREBOARD = Table(
    "scoreboard",
    {
        "game_id": "string",
        "doc_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "plays": "bigint",
        "period_no": "int",
        "clock": "string",
        "home_score": "int",
        "visitor_score": "int",
        "finished": "boolean",
        "fetch_date": "date",
    },
    key="game_id",
    partition="fetch_date",
    order=("game_id",),
)
FEED_HEALTH = Table(
    "feed_health",
    {"fetch_date": "date"}
    | dict.fromkeys(
        ["fetches", "no_body", "invalid_json", "no_plays", "with_plays", "plays"],
        "bigint",
    ),
    key="fetch_date",
)


def extract_valid_plays(fetches: DataFrame) -> DataFrame:
    """Return numbered plays from every document with a game code and plays, including refetches."""
    valid_docs = parse_games(fetches).filter(lenient_document_error().isNull())
    doc_columns = ["doc_id", "game_id", "game_code"]
    return flatten_path(
        valid_docs, ["plays"], get_play_keys(), doc_columns, ["play_no"]
    )


def rejected_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches that fail validation, with the rejection ``reason``."""
    validated = parse_games(fetches, build_play_schema([])).withColumn(
        "reason", lenient_document_error()
    )
    return validated.dropna(subset="reason")


def deduplicate_play_versions(fetches: DataFrame) -> DataFrame:
    """Return one row per version of each play, however far apart the duplicates arrive."""
    keys = get_play_keys(["event_no", *PLAY_COLUMNS])
    plays = flatten_path(
        parse_games(fetches, build_play_schema(keys)), ["plays"], keys, ["game_id"]
    )
    # Deduplicate on a 32-byte digest so the state store does not hold each version's full text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*plays.columns)), 256))
    return plays.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")


def build_scoreboard_rows(fetches: DataFrame) -> DataFrame:
    """Build a scoreboard row from the last play of each document that has plays."""
    score_columns = ["clock", "home_score", "visitor_score"]
    games = parse_games(
        fetches, build_play_schema(["description", *score_columns])
    ).filter(has_plays())
    nonempty_periods = F.filter("periods", lambda period: F.size(period["pla"]) > 0)
    return games.select(
        "game_id",
        "doc_id",
        "fetched_at",
        F.size("plays").cast("bigint").alias("plays"),
        F.element_at(nonempty_periods, -1)["p"].alias("period_no"),
        *extract_play_columns(F.element_at("plays", -1), score_columns),
        is_finished().alias("finished"),
        F.to_date("fetched_at").alias("fetch_date"),
    )


def update_scoreboard(warehouse: Warehouse, fetches: DataFrame) -> None:
    """Upsert the latest row for each game, rewriting only the affected date partitions."""
    incoming = checkpoint(
        get_latest_fetches(build_scoreboard_rows(spread(fetches, "doc_id")), "game_id")
    )
    existing = filter_by_keys(
        warehouse.read_for_update(SCOREBOARD), incoming, "game_id"
    )
    latest = get_latest_fetches(incoming.unionByName(existing), "game_id")
    updates = checkpoint(latest.join(existing, ["game_id", "doc_id"], "left_anti"))
    warehouse.replace_by(SCOREBOARD, updates, updates, "game_id")


def count_fetches(fetches: DataFrame) -> DataFrame:
    """Return daily fetch counts by outcome, along with the total number of plays."""
    parsed = parse_games(fetches, build_play_schema([]))
    has_body = F.col("body").isNotNull()
    is_json = F.col("is_json")
    return parsed.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("fetches"),
        F.count_if(~has_body).alias("no_body"),
        F.count_if(has_body & ~is_json).alias("invalid_json"),
        F.count_if(is_json & ~has_plays()).alias("no_plays"),
        F.count_if(has_plays()).alias("with_plays"),
        F.sum(F.size("plays")).alias("plays"),
    )


def stream_play_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append plays from new documents exactly once, and quarantine invalid fetches."""
    warehouse = Warehouse.at(spark, out_dir)
    fetches = stream_table(spark, data_dir, PBP_DOCS)
    run_available_now(
        warehouse,
        play_ingest=build_append_writer(
            warehouse, INGESTED_PLAYS, extract_valid_plays(fetches)
        ),
        play_quarantine=build_append_writer(
            warehouse, REJECTED_FETCHES, rejected_fetches(fetches)
        ),
    )
    return warehouse.read(INGESTED_PLAYS)


def stream_play_ticker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a play when it is first seen, and again only if it is corrected.

    Every fetch is a full snapshot of the game, so the stream keeps state for all emitted versions.
    """
    warehouse = Warehouse.at(spark, out_dir)
    versions = deduplicate_play_versions(stream_table(spark, data_dir, PBP_DOCS))
    run_available_now(
        warehouse, play_ticker=build_append_writer(warehouse, PLAY_TICKER, versions)
    )
    return warehouse.read(PLAY_TICKER)


def stream_scoreboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest row per game; a late-arriving fetch never overwrites a newer one."""
    warehouse = Warehouse.at(spark, out_dir)
    base_writer = stream_table(spark, data_dir, PBP_DOCS).writeStream
    writer = base_writer.foreachBatch(
        lambda batch_df, _: update_scoreboard(warehouse, batch_df)
    )
    run_available_now(warehouse, scoreboard=writer)
    return warehouse.read_for_update(SCOREBOARD).drop("fetch_date")


def stream_feed_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of failed, malformed, empty and non-empty fetches."""
    warehouse = Warehouse.at(spark, out_dir)

    def upsert_daily_counts(batch_df: DataFrame, _: int) -> None:
        # The aggregation emits running totals, not increments, so replaying a batch is idempotent.
        daily_counts = checkpoint(batch_df)
        warehouse.replace_by(FEED_HEALTH, daily_counts, daily_counts, "fetch_date")

    counts = count_fetches(stream_table(spark, data_dir, PBP_DOCS))
    run_available_now(
        warehouse,
        feed_health=counts.writeStream.outputMode("update").foreachBatch(
            upsert_daily_counts
        ),
    )
    return warehouse.read_for_update(FEED_HEALTH)
