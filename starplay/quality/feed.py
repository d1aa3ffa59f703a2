"""Data quality checks for the play feed: invalid fetches, missing or late games, schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from starplay.functions.text import parse_date
from starplay.operators.joins import look_up
from starplay.plans.extract import LEAGUE_SEASON, get_scheduled_games
from starplay.schemas import PBP_DOCS, SCHEDULE_DOCS
from starplay.session import checkpoint
from starplay.sources.documents import (
    has_plays,
    is_finished,
    parse_games,
    get_play_keys,
    build_play_schema,
)
from starplay.sources.tables import read_bodies, read_table
from starplay.sources.warehouse import Warehouse

REQUIRED_PLAY_KEYS = list(get_play_keys().values())

# The hour (UTC) at which the daily load expects the previous day's games.
DAILY_LOAD_HOUR = 7


def find_invalid_documents(fetches: DataFrame) -> DataFrame:
    """Return invalid fetches with a failure ``reason`` and a per-game ``has_good_copy`` flag."""
    is_invalid = F.col("reason").isNotNull()
    parsed = parse_games(fetches, build_play_schema([])).withColumnRenamed(
        "fault", "reason"
    )
    parsed = parsed.withColumn("body", F.when(is_invalid, F.col("body")))
    parsed = checkpoint(parsed.select(*fetches.columns, "reason"))
    valid_games = parsed.filter(~is_invalid).select("game_id").distinct()
    valid_games = valid_games.withColumn("has_good_copy", F.lit(True))
    invalid_fetches = look_up(parsed.filter(is_invalid), valid_games, "game_id", "left")
    return invalid_fetches.fillna({"has_good_copy": False})


def find_incomplete_games(
    schedule_fetches: DataFrame, play_fetches: DataFrame
) -> DataFrame:
    """Return scheduled games for which no fetch contains the final play."""
    fetch_stats = (
        parse_games(play_fetches, build_play_schema(["description"]))
        .groupBy("game_id")
        .agg(
            F.count("*").alias("fetches"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.bool_or(has_plays()).alias("begun"),
            F.bool_or(is_finished()).alias("complete"),
        )
    )
    status = (
        F.when(F.col("fetches").isNull(), "never_fetched")
        .when(F.col("begun"), "unfinished")
        .otherwise("no_plays")
    )
    scheduled_games = get_scheduled_games(schedule_fetches).drop("game_date").distinct()
    games = scheduled_games.join(fetch_stats, "game_id", "left")
    return games.filter(~F.col("complete").eqNullSafe(True)).select(
        "league",
        "season",
        "game_id",
        status.alias("status"),
        F.coalesce("fetches", F.lit(0)).alias("fetches"),
        "last_fetched_at",
    )


def measure_delays(
    schedule_fetches: DataFrame,
    play_fetches: DataFrame,
    load_hour: int = DAILY_LOAD_HOUR,
) -> DataFrame:
    """Aggregate feed latency per league and season, excluding games without a date.

    Latency is measured from the start of the game date to the first complete fetch.
    """
    games = (
        get_scheduled_games(schedule_fetches)
        .groupBy(*LEAGUE_SEASON, "game_id")
        .agg(
            F.max(parse_date(F.col("game_date")))
            .cast("timestamp_ntz")
            .alias("day_start")
        )
        .dropna(subset="day_start")
    )
    completion_times = (
        parse_games(play_fetches, build_play_schema(["description"]))
        .filter(is_finished())
        .groupBy("game_id")
        .agg(F.min("fetched_at").alias("complete_at"))
    )
    delay_hours = F.timestamp_diff("MICROSECOND", "day_start", "complete_at") / 3.6e9
    by_league_season = games.join(completion_times, "game_id", "left").groupBy(
        *LEAGUE_SEASON
    )
    return by_league_season.agg(
        F.count("*").alias("games"),
        F.count("complete_at").alias("complete"),
        F.count_if(delay_hours <= 24 + load_hour).alias("in_time"),
        F.avg(delay_hours).alias("mean_hours"),
        F.max(delay_hours).alias("max_hours"),
    )


def count_play_fields(fetches: DataFrame) -> DataFrame:
    """Count the plays in which each JSON key is populated, null or absent, per season."""
    plays = parse_games(fetches, MapType(StringType(), StringType())).select(
        "season", F.explode(F.array_compact("plays")).alias("play")
    )
    non_null_fields = F.map_filter("play", lambda _, value: value.isNotNull())
    # There are only a few distinct key sets, so aggregate by key set before exploding the keys.
    key_set_counts = checkpoint(
        plays.groupBy(
            "season",
            F.map_keys("play").alias("keys"),
            F.map_keys(non_null_fields).alias("filled"),
        ).count()
    )
    field_names = F.explode(F.array_union("keys", F.lit(REQUIRED_PLAY_KEYS))).alias(
        "field_name"
    )

    def count_plays(keys_column: str) -> Column:
        has_field = F.array_contains(keys_column, F.col("field_name"))
        return F.sum(F.when(has_field, F.col("count")).otherwise(0))

    field_counts = (
        key_set_counts.select("*", field_names)
        .groupBy("season", "field_name")
        .agg(
            count_plays("keys").alias("with_key"),
            count_plays("filled").alias("with_value"),
        )
    )
    # Report every field for every season. The collected list is small: one season per year.
    season_counts = key_set_counts.groupBy("season").agg(F.sum("count").alias("plays"))
    season_list = season_counts.agg(
        F.collect_list(F.struct("season", "plays"))
    ).scalar()
    fields = (
        key_set_counts.select(field_names).distinct().withColumn("seasons", season_list)
    )
    field_seasons = fields.select("field_name", F.inline("seasons"))
    return (
        field_seasons.join(field_counts, ["season", "field_name"], "left")
        .fillna(0, ["with_key", "with_value"])
        .select(
            "season",
            "field_name",
            "plays",
            "with_value",
            (F.col("with_key") - F.col("with_value")).alias("with_null"),
            (F.col("plays") - F.col("with_key")).alias("without_key"),
            F.col("field_name").isin(REQUIRED_PLAY_KEYS).alias("needed"),
        )
    )


def skipped_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the play fetches that the extract rejects, with their body and failure reason.

    ``has_good_copy`` distinguishes harmless failures from those that prevent a game from loading.
    """
    invalid_fetches = find_invalid_documents(read_bodies(spark, data_dir, PBP_DOCS))
    saved = Warehouse.at(spark, out_dir).save("skipped_documents", invalid_fetches)
    return saved.select("doc_id", "game_id", "reason", "has_good_copy")


def games_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled games that the downloader needs to refetch.

    A game is complete once any fetch contains its final play. Incomplete games have a ``status``
    of never_fetched, no_plays or unfinished.
    """
    return find_incomplete_games(
        read_table(spark, data_dir, SCHEDULE_DOCS),
        read_bodies(spark, data_dir, PBP_DOCS),
    )


def feed_delays(
    spark: SparkSession, data_dir: str, load_hour: int = DAILY_LOAD_HOUR
) -> DataFrame:
    """Report feed latency and how many games are complete in time for the next morning's load.

    Latency is in hours, from the start of the game date to the first fetch with the final play.
    """
    schedules = read_table(spark, data_dir, SCHEDULE_DOCS)
    return measure_delays(schedules, read_bodies(spark, data_dir, PBP_DOCS), load_hour)


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each JSON key of a play is populated, null or absent, per season.

    Keys are inferred from the data, so schema drift shows up here before it leaves a downstream
    column empty. ``needed`` flags the keys that the loads read.
    """
    return count_play_fields(read_bodies(spark, data_dir, PBP_DOCS))
