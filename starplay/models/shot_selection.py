"""Similarity search and clustering of shooters by shot location."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import is_known_id, is_on_court, is_shot, squared_distance
from starplay.operators.neighbours import find_nearest_neighbours
from starplay.reports.scoring import MIN_QUALIFYING_SHOTS
from starplay.schemas import PLAY_BY_PLAY
from starplay.session import checkpoint, run_concurrently
from starplay.sources.tables import read_table

# Lower distance bounds of the mid-range and far zones, in tenths of a foot.
MID_RANGE = 75
FAR_RANGE = 225

SHARE_COLUMNS = ["near_share", "mid_share", "far_share"]

_KMEANS_RUNS = 4


def build_shot_profiles(
    plays: DataFrame, min_shots: int = MIN_QUALIFYING_SHOTS
) -> DataFrame:
    """Return each qualifying shooter's total ``shots`` and the share taken from each zone."""
    is_mid_or_far, is_far = (
        squared_distance() >= bound**2 for bound in (MID_RANGE, FAR_RANGE)
    )
    zones = dict(zip(SHARE_COLUMNS, (~is_mid_or_far, is_mid_or_far & ~is_far, is_far)))
    shares = (
        (F.count_if(zone) / F.count("*")).alias(name) for name, zone in zones.items()
    )
    shots = plays.filter(is_shot() & is_on_court() & is_known_id("player_id"))
    profiles = shots.groupBy("player_id").agg(F.count("*").alias("shots"), *shares)
    return profiles.filter(F.col("shots") >= min_shots)


def find_similar_players(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's ``k`` nearest neighbours by Euclidean distance between shot profiles."""
    near, mid, far = map(F.col, SHARE_COLUMNS)
    # Shares sum to 1, so profiles lie in a plane. Map it into the unit square at half scale.
    points = checkpoint(profiles).select(
        F.col("player_id").alias("id"),
        ((near - far + 1) * math.sqrt(0.5) / 2).alias("x"),
        (mid * math.sqrt(1.5) / 2).alias("y"),
    )
    neighbours = find_nearest_neighbours(points, k).withColumn(
        "distance", 2 * F.col("distance")
    )
    return neighbours.withColumnsRenamed(
        {"id": "player_id", "neighbour_id": "similar_id"}
    )


def assign_archetypes(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Cluster the profiles with k-means. Archetypes are numbered from shortest to longest range."""
    profiles = checkpoint(profiles)
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    train_df = checkpoint(
        profiles.groupBy(*SHARE_COLUMNS).count().withColumn("features", features)
    )
    # Identical profiles share an archetype, and MLlib requires at least two distinct points.
    if train_df.count() < 2:
        return profiles.withColumn("archetype", F.lit(0))
    kmeans_params = {"k": k, "initSteps": k, "weightCol": "count", "tol": 1e-6}
    estimators = (KMeans(seed=seed, **kmeans_params) for seed in range(_KMEANS_RUNS))
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, train_df) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    range_scores = [far - near for near, _, far in best_model.clusterCenters()]
    cluster_order = sorted(range(len(range_scores)), key=range_scores.__getitem__)
    archetype = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    clustered = best_model.transform(profiles.withColumn("features", features))
    return clustered.select(*profiles.columns, archetype.alias("archetype"))


def similar_shooters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` players with the most similar shot profile to each qualifying shooter.

    The search is exact but avoids an all-pairs comparison.
    """
    return find_similar_players(
        build_shot_profiles(read_table(spark, data_dir, PLAY_BY_PLAY)), k
    )


def shooter_archetypes(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster qualifying shooters into archetypes, from rim finishers to long-range specialists."""
    return assign_archetypes(
        build_shot_profiles(read_table(spark, data_dir, PLAY_BY_PLAY)), k
    )
