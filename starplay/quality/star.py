"""Data quality checks for the star schema, whose key constraints are declared but not enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.game_codes import code_date, home_tricode, visitor_tricode
from starplay.functions.plays import (
    MISSED,
    UNKNOWN_ID,
    full_name,
    is_known_id,
    is_made,
    points,
    description_contains,
)
from starplay.functions.text import NULL_LITERAL, extract_integer, first_matching_reason
from starplay.operators.combine import union_all
from starplay.operators.joins import look_up, filter_by_keys
from starplay.schemas import (
    DIMENSIONS,
    GAME_KEYS,
    GAME_SCHEDULE,
    PLAY_BY_PLAY,
    PLAYERS,
    TEAMS,
)
from starplay.session import checkpoint
from starplay.sources.tables import read_table

# Foreign key relationships as (child table, parent table) pairs.
FOREIGN_KEYS = (
    (PLAY_BY_PLAY, GAME_SCHEDULE),
    (PLAY_BY_PLAY, PLAYERS),
    (PLAY_BY_PLAY, TEAMS),
    (PLAYERS, TEAMS),
)

MISSING_CODE_LABEL = "(none)"

# Scoring play descriptions have a prefix like "[ORV 12-10]", with the scoring team's total first.
_REPORTED_SCORE_PATTERN = r"\A\[[A-Z]{3} ([0-9]{1,3})-[0-9]{1,3}\]"


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their total and distinct row counts.

    One distinct row means exact duplicates; more than one means conflicting records.
    """
    version_counts = df.dropna(subset=key).groupBy(*df.columns).count()
    key_counts = version_counts.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` values missing from ``parent_df``, deduplicating keys before the anti join."""
    key_counts = child_df.dropna(subset=key).groupBy(key).count()
    return key_counts.join(parent_df.select(key).distinct(), key, "left_anti").select(
        F.col(key).alias("missing_value"),
        F.col("count").alias("row_count"),
        F.col(key).isin(UNKNOWN_ID, NULL_LITERAL).alias("is_placeholder"),
    )


def audit_game_codes(schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """Parse each schedule row's game code and validate its date and team tricodes."""
    code = F.col("game_code")
    is_well_formed = F.col("code_date").isNotNull()
    games = schedule.select(*GAME_KEYS, code_date(code).alias("code_date")).withColumns(
        {
            "visitor_tricode": F.when(is_well_formed, visitor_tricode(code)),
            "home_tricode": F.when(is_well_formed, home_tricode(code)),
        }
    )
    # Valid tricodes are three uppercase letters, which limits the broadcast to 17,576 rows.
    tricodes = (
        teams.filter(F.col("tricode").rlike(r"\A[A-Z]{3}\z"))
        .select("tricode")
        .distinct()
    )
    joined = games
    for side in ("visitor", "home"):
        lookup = tricodes.select(
            F.col("tricode").alias(f"{side}_tricode"), F.lit(True).alias(side)
        )
        joined = joined.join(F.broadcast(lookup), f"{side}_tricode", "left")
    status = first_matching_reason(
        {
            "malformed": ~is_well_formed,
            "no_date": F.col("game_date").isNull(),
            "date_differs": F.col("game_date") != F.col("code_date"),
            "unknown_team": F.col("visitor").isNull() | F.col("home").isNull(),
            "ok": F.lit(True),
        }
    )
    return joined.select(*games.columns, status.alias("status"))


def reconcile_scores(plays: DataFrame) -> DataFrame:
    """Compare summed points with the highest score in the play descriptions, per game and team."""
    reported_score = extract_integer(
        F.col("description"), _REPORTED_SCORE_PATTERN
    ).cast("bigint")
    team_scores = (
        plays.filter(is_known_id("team_id"))
        .groupBy(*GAME_KEYS, "team_id")
        .agg(
            F.sum(points()).alias("counted_points"),
            F.max(reported_score).alias("announced_points"),
        )
    )
    return team_scores.withColumn(
        "difference", F.col("counted_points") - F.col("announced_points")
    )


def catalog_event_codes(plays: DataFrame) -> DataFrame:
    """Return the frequency, outcomes and first description for each event and make type pair."""
    codes = [
        F.coalesce(name, F.lit(MISSING_CODE_LABEL)).alias(name)
        for name in ("event_type", "make_type")
    ]
    # Aggregating the example's key, not its text, keeps this a hash aggregation instead of a sort.
    code_stats = checkpoint(
        plays.groupBy(*codes).agg(
            F.count("*").alias("plays"),
            F.count_if(is_made()).alias("made"),
            F.count_if(description_contains(MISSED)).alias("missed"),
            F.min(F.when(F.col("description") != "", F.col("pk_id"))).alias("pk_id"),
        )
    )
    event_counts = code_stats.groupBy("event_type").agg(
        F.sum("plays").alias("event_plays")
    )
    examples = filter_by_keys(plays.select("pk_id", "description"), code_stats, "pk_id")
    return (
        code_stats.join(event_counts, "event_type")
        .join(examples, "pk_id", "left")
        .select(
            "event_type",
            "make_type",
            "plays",
            "made",
            "missed",
            (F.col("plays") / F.col("event_plays")).alias("event_share"),
            F.col("description").alias("example"),
        )
    )


def find_duplicate_player_names(players: DataFrame, plays: DataFrame) -> DataFrame:
    """Return player IDs that share a full name, with their play count and last game date."""
    player_names = (
        players.select(full_name().alias("full_name"), "player_id").dropna().distinct()
    )
    name_counts = player_names.groupBy("full_name").agg(
        F.count("*").alias("ids_sharing")
    )
    activity = plays.groupBy("player_id").agg(
        F.count("*").alias("plays"), F.max("game_date").alias("last_game_date")
    )
    return (
        look_up(player_names, name_counts.filter(F.col("ids_sharing") > 1), "full_name")
        .join(activity, "player_id", "left")
        .fillna({"plays": 0})
        .select("full_name", "player_id", "ids_sharing", "plays", "last_game_date")
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys and their distinct row counts to diagnose a failed data test.

    Keys with one distinct row are safe to deduplicate; the rest need conflict resolution.
    """
    return union_all(
        find_duplicates(read_table(spark, data_dir, table), table.key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in DIMENSIONS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values in plays and players that have no dimension match, with row counts.

    ``is_placeholder`` flags the feed's sentinel IDs, which do not indicate data loss.
    """
    return union_all(
        find_orphans(
            read_table(spark, data_dir, child),
            read_table(spark, data_dir, parent),
            parent.key,
        ).select(F.lit(f"{child.name}.{parent.key}").alias("source_column"), "*")
        for child, parent in FOREIGN_KEYS
    )


def game_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each schedule row's game code against its game date and the teams dimension.

    Reports derive home and away teams from the code, so are unreliable where ``status`` is not ok.
    """
    return audit_game_codes(
        read_table(spark, data_dir, GAME_SCHEDULE), read_table(spark, data_dir, TEAMS)
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's summed points per game with the score reported in play descriptions.

    A positive ``difference`` suggests duplicate plays; a negative one, missing or malformed plays.
    """
    return reconcile_scores(read_table(spark, data_dir, PLAY_BY_PLAY))


def event_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the feed's undocumented codes from the plays that use them.

    Returns one row per event and make type, with its share of the event type and first description.
    """
    return catalog_event_codes(read_table(spark, data_dir, PLAY_BY_PLAY))


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the player IDs that share a full name, with their activity.

    The dashboard aggregates same-name players together; this shows which ``player_id`` to query.
    """
    return find_duplicate_player_names(
        read_table(spark, data_dir, PLAYERS), read_table(spark, data_dir, PLAY_BY_PLAY)
    )
