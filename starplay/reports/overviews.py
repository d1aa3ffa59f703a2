"""Fact table profiling: approximate counts and quantiles, frequent phrases and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import (
    distance_in_feet,
    is_known_id,
    is_made,
    is_on_court,
    is_shot,
    season,
)
from starplay.operators.ranking import top_n_per_group
from starplay.schemas import PLAY_BY_PLAY
from starplay.sources.tables import read_table

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15

# The rank error of a quantile is at most 1/1000 of the group's row count.
QUANTILE_ACCURACY = 1_000
QUARTILES = {"feet_p25": 0.25, "feet_p50": 0.5, "feet_p75": 0.75}

MIN_PHRASE_SHARE = 0.002
SHOTS_PER_TEAM = 200


def estimate_distinct_counts(plays: DataFrame) -> DataFrame:
    """Estimate distinct players and games by month, by year and overall from monthly HLL sketches."""

    def build_sketch(col_name: str, condition: Column) -> Column:
        # Hash IDs first because the sketch ignores empty strings.
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(col_name)), SKETCH_BITS)

    monthly_sketches = plays.groupBy(F.trunc("game_date", "month").alias("month")).agg(
        F.count("*").alias("plays"),
        build_sketch("player_id", is_known_id("player_id")).alias("players"),
        build_sketch("game_code", F.lit(True)).alias("games"),
    )
    span_labels = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("span", F.explode(span_labels))
        .groupBy("span")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("player_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("games")).alias("game_estimate"),
        )
    )


def _filter_team_shots(plays: DataFrame) -> DataFrame:
    return plays.filter(is_shot() & is_on_court() & is_known_id("team_id"))


def estimate_shot_distances(plays: DataFrame) -> DataFrame:
    """Estimate shot distance quartiles by season and team using mergeable quantile sketches."""
    distances = F.percentile_approx(
        distance_in_feet(), list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    quartiles = (distances[index].alias(name) for index, name in enumerate(QUARTILES))
    shots_by_team = _filter_team_shots(plays).groupBy(
        season().alias("season"), "team_id"
    )
    return shots_by_team.agg(F.count("*").alias("shots"), *quartiles)


def count_phrases(plays: DataFrame, min_share: float = MIN_PHRASE_SHARE) -> DataFrame:
    """Return exact counts of the bigrams that each make up at least ``min_share`` of all bigrams."""
    tokenized = plays.select(
        F.regexp_extract_all("description", F.lit("[A-Za-z]+"), 0).alias("words")
    )
    num_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.arrays_zip(
        F.slice("words", 1, num_bigrams), F.slice("words", 2, num_bigrams)
    )
    counts = tokenized.select(F.inline(bigrams).alias("first", "second")).groupBy(
        "first", "second"
    )
    counts = counts.agg(F.count("*").alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).scalar()
    frequent_bigrams = counts.filter(F.col("occurrences") / total >= min_share)
    return frequent_bigrams.select(
        F.concat_ws(" ", "first", "second").alias("phrase"), "occurrences"
    )


def sample_shots(
    plays: DataFrame, per_team: int = SHOTS_PER_TEAM, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample of each team's shots by taking the lowest key hashes."""
    shots = _filter_team_shots(plays).select(
        "pk_id", "team_id", "locx", "locy", is_made().alias("made")
    )
    hash_order = [F.xxhash64("pk_id", F.lit(seed)), "pk_id"]
    return top_n_per_group(shots, ["team_id"], hash_order, per_team).drop("place")


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report low-cost estimates of the distinct players and games in the fact table per time span.

    A ``span`` is a month, a year or ``all``. Play counts are exact; the other two are approximate.
    """
    return estimate_distinct_counts(read_table(spark, data_dir, PLAY_BY_PLAY))


def approx_shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate shot distance quartiles, in feet, by season and team."""
    return estimate_shot_distances(read_table(spark, data_dir, PLAY_BY_PLAY))


def frequent_play_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent case-sensitive bigrams in play descriptions.

    Other reports match fixed phrases, so use this one to detect wording changes in the feed.
    """
    return count_phrases(read_table(spark, data_dir, PLAY_BY_PLAY))


def shot_chart_sample(
    spark: SparkSession, data_dir: str, per_team: int = SHOTS_PER_TEAM, seed: int = 0
) -> DataFrame:
    """Return a fixed-size random sample of each team's shots, small enough to plot.

    The same ``seed`` selects the same shots, so published charts stay stable across runs.
    """
    return sample_shots(read_table(spark, data_dir, PLAY_BY_PLAY), per_team, seed)
