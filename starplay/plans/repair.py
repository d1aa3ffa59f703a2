"""Deduplicate games that were loaded more than once.

Identical plays can legitimately occur within a game, so they cannot simply be dropped. However, in
a game loaded k times, each play's count is a multiple of k, so k is taken as the GCD of the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.operators.joins import look_up
from starplay.operators.ordered import OrderedGroups
from starplay.schemas import GAME_KEYS, PLAY_BY_PLAY, PLAY_COLUMNS, Table
from starplay.session import checkpoint
from starplay.sources.warehouse import (
    Warehouse,
    filter_partitions,
    get_partition_values,
)

REMOVED_PLAYS = Table("removed_plays", PLAY_BY_PLAY.columns)

# Euclid's algorithm needs at most this many steps for 64-bit numbers.
_EUCLID_STEPS = 92

_SCREENING_BUCKETS = 12


def greatest_common_divisor(numbers: Column) -> Column:
    """Return the greatest common divisor of an array of positive bigints."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    def pairwise_gcd(divisor: Column, number: Column) -> Column:
        steps = F.array_repeat(F.lit(0), _EUCLID_STEPS)
        gcd = F.aggregate(steps, F.array(number, divisor), euclid_step)[0]
        return F.when(number % divisor == 0, divisor).otherwise(gcd)

    return F.aggregate(numbers, F.array_min(numbers), pairwise_gcd)


def _compute_duplication_factor(
    group_counts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    # Counts that sum to n have fewer than sqrt(2n) distinct values, so the set stays small.
    return group_counts.groupBy(*GAME_KEYS).agg(
        greatest_common_divisor(F.collect_set("count")).alias("copies"),
        F.sum("count").alias("rows_before"),
        *extra_aggs,
    )


def screen_games_for_duplicates(plays: DataFrame) -> DataFrame:
    """Return ``rows_before``, ``last_pk_id`` and ``copies`` for each game.

    ``copies`` is a multiple of the load count, which divides the size of any union of groups of
    identical plays. Counting a few hash buckets per game therefore rules out nearly all games that
    were loaded only once, without shuffling their plays.
    """
    bucket = F.pmod(F.xxhash64(*PLAY_COLUMNS), F.lit(_SCREENING_BUCKETS))
    bucket_counts = plays.groupBy(*GAME_KEYS, bucket).agg(
        F.count("*").alias("count"), F.max("pk_id").alias("pk_id")
    )
    return _compute_duplication_factor(
        bucket_counts, F.max("pk_id").alias("last_pk_id")
    )


def find_surplus(plays: DataFrame) -> DataFrame:
    """Return the rows added by repeated loads, treating the lowest keys as the originals."""
    play_structs = plays.select(
        "pk_id", *GAME_KEYS, F.struct(*PLAY_COLUMNS).alias("play")
    )
    ordered = OrderedGroups.split(play_structs, [*GAME_KEYS, "play"], ["pk_id"])
    numbered = checkpoint(ordered.running_sums(copy_no=F.lit(1)).size("count").rows)
    load_counts = checkpoint(
        _compute_duplication_factor(numbered.filter(F.col("copy_no") == 1))
    )
    is_duplicate = F.col("copy_no") > F.expr("count div copies")
    return (
        look_up(numbered, load_counts, GAME_KEYS)
        .filter(is_duplicate)
        .select("pk_id", *GAME_KEYS, "play.*")
    )


def _build_repair_report(
    stats_before: DataFrame, repaired: DataFrame, rewritten_dates: list[str]
) -> DataFrame:
    """Report per-game row counts, rescanning only ``rewritten_dates`` as the rest are unchanged."""
    stats_after = filter_partitions(PLAY_BY_PLAY, repaired, rewritten_dates).groupBy(
        *GAME_KEYS
    )
    stats_after = stats_after.agg(
        F.count("*").alias("rows_after"), F.max("pk_id").alias("last_pk_id")
    )
    rewritten = (
        filter_partitions(PLAY_BY_PLAY, stats_before, rewritten_dates)
        .drop("last_pk_id")
        .join(stats_after, GAME_KEYS)
    )
    unchanged = stats_before.dropna(subset=GAME_KEYS).filter(
        ~F.col("game_date").cast("string").isin(rewritten_dates)
    )
    games = rewritten.unionByName(
        unchanged.withColumn("rows_after", F.col("rows_before"))
    )
    copies = F.expr("rows_before div rows_after").alias("copies")
    return games.select(*GAME_KEYS, copies, "rows_before", "rows_after", "last_pk_id")


def repair_fact(warehouse: Warehouse) -> DataFrame:
    """Move duplicate rows from the fact table to ``removed_plays`` and return a per-game report."""
    existing = warehouse.read_for_update(PLAY_BY_PLAY)
    stats_before = checkpoint(screen_games_for_duplicates(existing))
    candidate_games = stats_before.filter(F.col("copies") > 1).select(*GAME_KEYS)
    candidate_rows = filter_partitions(
        PLAY_BY_PLAY, existing, get_partition_values(PLAY_BY_PLAY, candidate_games)
    )
    duplicates = checkpoint(
        find_surplus(look_up(candidate_rows, candidate_games, GAME_KEYS, "left_semi"))
    )
    warehouse.append(
        REMOVED_PLAYS, duplicates.subtract(warehouse.read_for_update(REMOVED_PLAYS))
    )
    affected_dates = get_partition_values(PLAY_BY_PLAY, duplicates)
    affected_rows = filter_partitions(PLAY_BY_PLAY, existing, affected_dates)
    deduplicated = look_up(
        affected_rows, duplicates.select("pk_id"), "pk_id", "left_anti"
    )
    warehouse.rewrite(PLAY_BY_PLAY, deduplicated, affected_dates)
    return _build_repair_report(
        stats_before, warehouse.read(PLAY_BY_PLAY), affected_dates
    )


def remove_repeated_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate games that were loaded multiple times, preserving legitimately repeated plays."""
    warehouse = Warehouse.at(spark, out_dir)
    warehouse.start_from(data_dir, [PLAY_BY_PLAY])
    return repair_fact(warehouse)
