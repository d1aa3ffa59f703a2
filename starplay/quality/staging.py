"""Data quality checks to run on the staging tables before loading the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import LAST_EVENT_CODE
from starplay.functions.text import NULL_LITERAL, first_matching_reason, is_blank
from starplay.operators.combine import union_all
from starplay.schemas import (
    STAGING_TABLES,
    STAGING_PBP,
    STAGING_PLAYERS,
    STAGING_SCHEDULE,
    STAGING_TEAMS,
    TRICODE_LENGTH,
    Table,
)
from starplay.sources.tables import read_table

# The default width of a text column in common SQL warehouses.
MAX_DESCRIPTION_BYTES = 256


def get_staging_rules() -> dict[Table, dict[str, Column]]:
    """Return each table's data dictionary rules, mapping rule name to violation condition."""
    event_codes = [str(code) for code in range(1, LAST_EVENT_CODE + 1)]
    return {
        STAGING_PBP: {
            "play_code_null": F.col("game_code").isNull(),
            "play_event_type": ~F.col("event_type").isin(event_codes),
            "play_description_length": F.octet_length("description")
            > MAX_DESCRIPTION_BYTES,
        },
        STAGING_SCHEDULE: {
            "schedule_code_null": F.col("game_code").isNull(),
            "schedule_date_null": F.col("game_date").isNull(),
        },
        STAGING_PLAYERS: {
            "player_id_null": F.col("player_id").isNull()
            | (F.col("player_id") == NULL_LITERAL),
        },
        STAGING_TEAMS: {
            "team_id_null": F.col("team_id").isNull(),
            "team_tricode": F.length("tricode") != TRICODE_LENGTH,
        },
    }


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count rule violations in a single pass, returning one row per rule."""
    rule_results = [
        F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_violation).alias("violations"),
        )
        for rule_name, is_violation in rules.items()
    ]
    violation_counts = df.agg(F.array(*rule_results).alias("results")).select(
        F.inline("results")
    )
    return violation_counts.withColumn("passed", F.col("violations") == 0)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return missing and distinct value counts and maximum length per column, cast to string."""
    string_df = df.select(*(F.col(column).cast("string") for column in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value")
    # Zero-count placeholder rows ensure that an empty table still gets a profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(placeholders, True)
    )
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy(
        F.lit(table_name).alias("table_name"), "column_name"
    ).agg(
        F.sum("count").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count_where(is_blank(value)).alias("blank_count"),
        count_where(value == NULL_LITERAL).alias("null_word_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def reconcile_load(staged_plays: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute each game's expected fact row count from input counts, without the row-level join."""
    play_counts = staged_plays.groupBy("game_code").agg(
        F.count("*").alias("staged_plays")
    )
    schedule_counts = schedule.groupBy("game_code").agg(
        F.count("*").alias("schedule_rows"), F.count("game_date").alias("dated_rows")
    )
    games = (
        play_counts.join(schedule_counts, "game_code", "full")
        .dropna(subset="game_code")
        .fillna(0)
    )
    expected_rows = F.col("staged_plays") * F.col("dated_rows")
    status = first_matching_reason(
        {
            "no_plays": F.col("staged_plays") == 0,
            "unscheduled": F.col("schedule_rows") == 0,
            "undated": expected_rows == 0,
            "multiplied": expected_rows > F.col("staged_plays"),
            "ok": F.lit(True),
        }
    )
    return games.withColumns({"fact_rows": expected_rows, "status": status}).drop(
        "dated_rows"
    )


def staging_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each data dictionary rule.

    Returns one row per rule, including passing rules, so counts can be tracked across batches.
    """
    return union_all(
        count_violations(read_table(spark, data_dir, table), rules)
        for table, rules in get_staging_rules().items()
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column for missing values, distinct count and maximum length.

    Nulls, blanks and the string "null" are counted separately, as reports treat them differently.
    """
    return union_all(
        profile_columns(table.name, read_table(spark, data_dir, table))
        for table in STAGING_TABLES
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged play counts with the expected fact row count for each game code.

    ``status`` is ok or the reason for the mismatch: no_plays, unscheduled, undated or
    multiplied.
    """
    return reconcile_load(
        read_table(spark, data_dir, STAGING_PBP),
        read_table(spark, data_dir, STAGING_SCHEDULE),
    )
