"""Distributed ridge regression for feature sets too large for a single machine.

MLlib keeps its coefficients in one local vector. Here they are rows of a DataFrame, and the normal
equations are solved by conjugate gradients (Hestenes and Stiefel, 1952) with a Jacobi
preconditioner. The Gram matrix is never materialized, and each iteration collects only four sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starplay.operators.joins import repeated_look_up
from starplay.session import checkpoint

# The residual may rise temporarily, so fail only after this many iterations with no new minimum.
MAX_STALLED_ITERATIONS = 50

_STATE_COLUMNS = ["diagonal", "coefficient", "residual", "direction"]

# Joins the design matrix entries to a DataFrame with one value per feature.
_CellsFn = Callable[[DataFrame], DataFrame]


class NotConvergedError(ArithmeticError):
    """Raised when the solver fails to converge to the requested tolerance."""


def _with_gram_product(
    join_design: _CellsFn, state: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``: the penalized Gram matrix times the search direction."""
    fitted = F.sum(F.col("value") * F.col("direction")).over(
        Window.partitionBy("observation")
    )
    terms = join_design(state.select("feature", "direction")).select(
        "feature", (F.col("weight") * F.col("value") * fitted).alias("product")
    )
    penalties = state.select(
        "feature", *_STATE_COLUMNS, (penalty * F.col("direction")).alias("product")
    )
    features = penalties.unionByName(terms, allowMissingColumns=True).groupBy("feature")
    return features.agg(
        *(F.sum(name).alias(name) for name in (*_STATE_COLUMNS, "product"))
    )


def _init_solver_state(design_matrix: DataFrame, penalty: float) -> DataFrame:
    features = design_matrix.groupBy("feature").agg(
        (F.sum(F.col("weight") * F.col("value") ** 2) + penalty).alias("diagonal"),
        F.lit(0.0).alias("coefficient"),
        F.sum(F.col("value") * F.col("outcome")).cast("double").alias("residual"),
    )
    return checkpoint(
        features.withColumn("direction", F.col("residual") / F.col("diagonal"))
    )


def _step(
    join_design: _CellsFn, state: DataFrame, penalty: float
) -> tuple[DataFrame, float]:
    """Return the next state and the ratio of the new to the old preconditioned squared residual."""
    diagonal, coefficient, residual, direction, product = map(
        F.col, [*_STATE_COLUMNS, "product"]
    )
    state = checkpoint(_with_gram_product(join_design, state, penalty))
    error, cross_term, product_norm_sq, curvature = state.agg(
        F.sum(residual * residual / diagonal),
        F.sum(residual * product / diagonal),
        F.sum(product * product / diagonal),
        F.sum(direction * product),
    ).first()
    if not error:
        return state, 0.0
    step_size = error / curvature
    error_ratio = (
        error - 2 * step_size * cross_term + step_size**2 * product_norm_sq
    ) / error
    next_residual = residual - step_size * product
    updates = {
        "coefficient": coefficient + step_size * direction,
        "residual": next_residual,
        "direction": next_residual / diagonal + error_ratio * direction,
    }
    return state.withColumns(updates), error_ratio


def fit_ridge(
    design_matrix: DataFrame, penalty: float, tolerance: float = 1e-4
) -> DataFrame:
    """Fit a weighted ridge regression and return the ``coefficient`` of each ``feature``.

    ``design_matrix`` has one row per non-zero entry: ``observation``, ``feature`` and ``value``,
    with the observation's ``weight`` and ``outcome`` (weight times target). Each observation must
    be sparse, and the matrix should be a stored or checkpointed table. There is no iteration limit,
    but ``NotConvergedError`` is raised if the relative residual norm stalls above ``tolerance``.
    """
    state = _init_solver_state(design_matrix, penalty)
    rel_error = 1.0
    best_rel_error = 1.0
    stalled_iterations = 0
    directions = state.select("feature", "direction")
    with repeated_look_up(
        design_matrix, directions, "feature", "observation"
    ) as join_design:
        while best_rel_error > tolerance**2:
            state, error_ratio = _step(join_design, state, penalty)
            rel_error *= error_ratio
            stalled_iterations = (
                0 if rel_error < best_rel_error else stalled_iterations + 1
            )
            best_rel_error = min(best_rel_error, rel_error)
            if stalled_iterations >= MAX_STALLED_ITERATIONS or math.isnan(rel_error):
                raise NotConvergedError(
                    f"The squared residual is stuck at {rel_error:.3g}."
                )
    return state.select("feature", "coefficient")
