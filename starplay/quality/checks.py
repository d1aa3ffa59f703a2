"""Pass/fail data quality tests that run after a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.combine import union_all
from starplay.schemas import GAME_SCHEDULE, PLAY_BY_PLAY, PLAYERS, TEAMS, Table
from starplay.sources.tables import read_table

# The fact table's row count must exceed this threshold.
MIN_PLAYS = 10

TEST_REPORT = Table(
    "test_report",
    {
        "test_no": "int",
        "table_name": "string",
        "observed": "bigint",
        "passed": "boolean",
        "reached": "boolean",
    },
)


class DataTestError(RuntimeError):
    """Raised when a loaded table fails a data test."""


def count_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row: ``row_count``, ``null_keys`` (rows), ``repeated_keys`` (non-null values)."""
    key_count = F.col("count")
    is_null = F.col(key).isNull()
    violations = (
        df.groupBy(key)
        .count()
        .agg(
            F.sum(key_count).alias("row_count"),
            F.sum(F.when(is_null, key_count)).alias("null_keys"),
            F.count_if(~is_null & (key_count > 1)).alias("repeated_keys"),
        )
    )
    return violations.fillna(0)


def run_data_tests(
    plays: DataFrame,
    schedule: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    min_plays: int = MIN_PLAYS,
) -> DataFrame:
    """Run all four tests. ``reached`` flags those that a fail-fast run would execute."""

    def build_result(
        test_no: int, table: Table, observed: Column, passed: Column
    ) -> Column:
        return F.struct(
            F.lit(test_no).alias("test_no"),
            F.lit(table.name).alias("table_name"),
            observed.alias("observed"),
            passed.alias("passed"),
        ).alias("test")

    duplicate_count = F.col("repeated_keys")
    row_count = F.count("*")
    dimensions = {PLAYERS: players, TEAMS: teams, GAME_SCHEDULE: schedule}
    results = [
        count_key_violations(df, table.key).select(
            build_result(test_no, table, duplicate_count, duplicate_count == 0)
        )
        for test_no, (table, df) in enumerate(dimensions.items(), 1)
    ]
    results.append(
        plays.agg(
            build_result(
                len(results) + 1, PLAY_BY_PLAY, row_count, row_count > min_plays
            )
        )
    )
    summary = union_all(results).agg(
        F.sort_array(F.collect_list("test")).alias("tests"),
        F.min(F.when(~F.col("test.passed"), F.col("test.test_no"))).alias("stop"),
    )
    reached = F.coalesce(F.col("test_no") <= F.col("stop"), F.lit(True))
    return (
        summary.select(F.inline("tests"), "stop")
        .withColumn("reached", reached)
        .drop("stop")
    )


def get_first_failure_message(report: DataFrame) -> str | None:
    """Return a message describing the report's first failed test, or None if all passed."""
    failure = report.filter(~F.col("passed")).orderBy("test_no").first()
    if failure is None:
        return None
    template = (
        "only {} rows"
        if failure.table_name == PLAY_BY_PLAY.name
        else "{} repeated keys"
    )
    return f"Test {failure.test_no} failed: {failure.table_name} has {template.format(failure.observed)}."


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``DataTestError`` for the first failed test of a report."""
    if failure := get_first_failure_message(report):
        raise DataTestError(failure)


def data_tests(
    spark: SparkSession, data_dir: str, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Validate that a loaded star schema has unique dimension keys and a populated fact table.

    Returns one row per test. ``observed`` is the number of duplicate non-null keys or, for the fact
    table, the row count, which must exceed ``min_plays``.
    """
    tables = (PLAY_BY_PLAY, GAME_SCHEDULE, PLAYERS, TEAMS)
    return run_data_tests(
        *(read_table(spark, data_dir, table) for table in tables), min_plays
    )
