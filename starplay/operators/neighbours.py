"""Exact 2D k-nearest-neighbour search using equi-joins on a hierarchical grid.

Each location uses the finest grid level at which its cell still holds enough points. The farthest
corner of their bounding box limits the search radius, which reaches only adjacent cells. Dense
cells are therefore searched on a finer grid, and only a few nearby outliers scan them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starplay.operators.joins import look_up
from starplay.operators.ranking import top_n_per_group
from starplay.session import checkpoint

FINEST_LEVEL = 20

# Added to each search radius to absorb floating-point error.
_EPSILON = 1e-12


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate * F.pow(2.0, "level"))


def _assign_grid_cells(points: DataFrame, levels: Column) -> DataFrame:
    exploded = points.withColumn("level", F.explode(levels))
    return exploded.withColumns(
        {"cell_x": _cell_index(F.col("x")), "cell_y": _cell_index(F.col("y"))}
    )


def _compute_search_radii(locations: DataFrame, min_points: int) -> DataFrame:
    """Compute each location's grid ``level`` and a ``radius`` enclosing ``min_points`` points."""
    cell_keys = ["level", "cell_x", "cell_y"]
    location_cells = _assign_grid_cells(
        locations, F.sequence(F.lit(0), F.lit(FINEST_LEVEL))
    )
    bounds = location_cells.groupBy(*cell_keys).agg(
        F.sum("count").alias("points"),
        *(F.min(axis).alias(f"low_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"high_{axis}") for axis in "xy"),
    )
    eligible_cells = checkpoint(
        bounds.filter((F.col("points") >= min_points) | (F.col("level") == 0))
    )
    max_offsets = (
        F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a))
        for a in "xy"
    )
    radius = F.min(F.hypot(*max_offsets)) + _EPSILON
    by_location = look_up(location_cells, eligible_cells, cell_keys).groupBy("x", "y")
    return by_location.agg(F.max("level").alias("level"), radius.alias("radius"))


def find_points_within_radius(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Pair each query's ``x`` and ``y`` with every in-radius ``neighbour_id`` and ``distance``."""
    probes = queries
    for axis in "xy":
        cell_range = (
            _cell_index(F.col(axis) + sign * F.col("radius")) for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(F.sequence(*cell_range)))
    levels_in_use = F.lit(queries.agg(F.collect_set("level")).first()[0]).cast(
        "array<int>"
    )
    candidates = _assign_grid_cells(points, levels_in_use).select(
        "level", "cell_x", "cell_y", F.struct("id", "x", "y").alias("other")
    )
    distance = F.hypot(F.col("x") - F.col("other.x"), F.col("y") - F.col("other.y"))
    # An outlier searches a coarse cell that may hold every point, so probes are the lookup side.
    return (
        look_up(candidates, probes, ["level", "cell_x", "cell_y"])
        .filter(distance <= F.col("radius"))
        .select(
            "x",
            "y",
            F.col("other.id").alias("neighbour_id"),
            distance.alias("distance"),
        )
    )


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest other points for each ``id``, with ``x`` and ``y`` in [0, 1).

    Returns ``id``, ``place``, ``neighbour_id`` and ``distance``; ties go to the smaller id.
    """
    limit = k + 1
    # Co-located points share their neighbours, and only their k + 1 smallest ids can be selected.
    candidates = checkpoint(
        top_n_per_group(points, ["x", "y"], ["id"], limit).drop("place")
    )
    queries = checkpoint(
        _compute_search_radii(candidates.groupBy("x", "y").count(), limit)
    )
    order_by = ["distance", "neighbour_id"]
    in_radius = find_points_within_radius(candidates, queries)
    nearest = checkpoint(
        top_n_per_group(in_radius, ["x", "y"], order_by, limit).drop("place")
    )
    neighbours = look_up(points, nearest, ["x", "y"]).filter(
        F.col("id") != F.col("neighbour_id")
    )
    return top_n_per_group(neighbours, ["id"], order_by, k).select(
        "id", "place", *reversed(order_by)
    )
