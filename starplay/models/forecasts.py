"""Shot make probability and win probability models.

Both models train on games before a cutoff date and score the rest. Training examples are first
aggregated into a bounded number of bins, so fitting takes a single pass over the plays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starplay.functions.plays import (
    distance_in_feet,
    is_known_id,
    is_made,
    is_on_court,
    is_shot,
)
from starplay.operators.joins import look_up
from starplay.reports.games import compute_game_scores, unpivot_to_team_games
from starplay.reports.shooting import count_shots
from starplay.schemas import GAME_KEYS, PLAY_BY_PLAY, Table
from starplay.session import checkpoint, run_concurrently
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse

# First date of the holdout period, which is scored but not used for training.
HOLDOUT_FROM = "2016-09-01"

# Knots, in feet, of the piecewise linear curve for the log-odds of a made shot.
DISTANCE_KNOTS = (0, 4, 8, 16, 24, 32)

# Prior precision (inverse variance) of shooters' log-odds around the distance curve.
SHOOTER_PRECISION = 25.0

# Team form is the mean margin, with blowouts clipped and zero-margin games added as a prior.
BLOWOUT_MARGIN = 25
FORM_PRIOR_GAMES = 4

SHOOTER_EFFECTS = Table("shooter_effects", {"player_id": "string", "effect": "double"})


def _sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, clipping the input so the result is strictly between 0 and 1."""
    return 1 / (1 + F.exp(-F.least(F.greatest(log_odds, F.lit(-15.0)), F.lit(15.0))))


def _fit_logistic(
    counts: DataFrame, features: Column, prior_points: list[float], intercept: bool
) -> GeneralizedLinearRegressionModel:
    """Fit a binomial GLM that predicts ``log_odds`` from rows of ``x``, ``trials``, ``successes``.

    A 50/50 pseudo-observation at each of ``prior_points`` keeps the coefficients finite when the
    data is sparse or perfectly separated.
    """
    prior = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior_points)).alias("x"),
        F.lit(1).alias("trials"),
        F.lit(0.5).alias("successes"),
    )
    bins = counts.select(*prior.columns).union(prior).groupBy("x")
    bins = bins.agg(
        F.sum("trials").alias("trials"),
        (F.sum("successes") / F.sum("trials")).alias("label"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trials",
        fitIntercept=intercept,
        linkPredictionCol="log_odds",
    )
    return regression.fit(checkpoint(bins).withColumn("features", features))


def _distance_bucket() -> Column:
    return (F.floor(2 * distance_in_feet()) / 2).alias("x")


def _distance_features() -> Column:
    """Build linear spline features: the part of distance ``x`` between each pair of adjacent knots."""
    basis_columns = (
        F.least(F.greatest(F.col("x") - start, F.lit(0)), F.lit(end - start))
        for start, end in zip(DISTANCE_KNOTS, DISTANCE_KNOTS[1:])
    )
    return array_to_vector(F.array(*basis_columns))


@dataclass(frozen=True)
class ShotModel:
    """Models the log-odds of a made shot as a distance curve plus a per-shooter effect.

    The effects are a table, not coefficients, because the number of shooters grows with the data.
    """

    curve: GeneralizedLinearRegressionModel
    effects: DataFrame

    @classmethod
    def fit(cls, plays: DataFrame) -> ShotModel:
        counts = count_shots(
            plays.filter(is_on_court()), "player_id", _distance_bucket()
        )
        counts = checkpoint(
            counts.withColumnsRenamed({"shots": "trials", "made": "successes"})
        )
        curve = _fit_logistic(
            counts, _distance_features(), list(DISTANCE_KNOTS), intercept=True
        )
        predictions = curve.transform(
            counts.withColumn("features", _distance_features())
        )
        trials = F.col("trials")
        probability = F.col("prediction")
        # One Newton step from zero: residual makes / (binomial variance + prior precision).
        residual = F.sum(F.col("successes") - trials * probability)
        effect = residual / (
            F.sum(trials * probability * (1 - probability)) + SHOOTER_PRECISION
        )
        by_shooter = predictions.filter(is_known_id("player_id")).groupBy("player_id")
        return cls(curve, by_shooter.agg(effect.alias("effect")))

    def save(self, model_dir: str) -> None:
        warehouse = Warehouse.at(self.effects.sparkSession, model_dir)
        run_concurrently(
            warehouse.spark,
            lambda: self.curve.write()
            .overwrite()
            .save(f"{warehouse.root}/distance_curve"),
            lambda: warehouse.overwrite(SHOOTER_EFFECTS, self.effects),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ShotModel:
        curve = GeneralizedLinearRegressionModel.load(f"{model_dir}/distance_curve")
        return cls(curve, read_table(spark, model_dir, SHOOTER_EFFECTS))

    def score(self, plays: DataFrame) -> DataFrame:
        """Return each shot's outcome and make ``probability``. Unknown shooters have zero effect."""
        shots = plays.filter(is_shot() & is_on_court()).select(
            "pk_id", "player_id", is_made().alias("made"), _distance_bucket()
        )
        shots = look_up(shots, self.effects, "player_id", "left")
        predictions = self.curve.transform(
            shots.withColumn("features", _distance_features())
        )
        log_odds = F.col("log_odds") + F.coalesce("effect", F.lit(0.0))
        return predictions.select(
            "pk_id", "made", _sigmoid(log_odds).alias("probability")
        )


def _with_form_gap(games: DataFrame) -> DataFrame:
    """Add ``x``: team A's form minus team B's, using only games on earlier dates."""
    clipped_margin = F.least(
        F.greatest("margin", F.lit(-BLOWOUT_MARGIN)), F.lit(BLOWOUT_MARGIN)
    )
    daily_totals = unpivot_to_team_games(games).groupBy("team_id", "game_date")
    daily_totals = daily_totals.agg(
        F.count("*").alias("games"), F.sum(clipped_margin).alias("margin")
    )
    # With one row per team and day, partition size is bounded by the date range, not the game count.
    window = Window.partitionBy("team_id").orderBy("game_date")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    form = F.sum("margin").over(window) / (
        F.sum("games").over(window) + FORM_PRIOR_GAMES
    )
    team_form = daily_totals.select(
        "team_id", "game_date", F.coalesce(form, F.lit(0.0))
    )
    for side in "ab":
        join_keys = [f"team_{side}", "game_date"]
        games = games.join(team_form.toDF(*join_keys, f"form_{side}"), join_keys)
    return games.withColumn("x", F.col("form_a") - F.col("form_b"))


def forecast_games(games: DataFrame, holdout_from: str = HOLDOUT_FROM) -> DataFrame:
    """Predict team A's win probability for each decided holdout game, using only earlier dates."""
    decided_games = checkpoint(games.dropna(subset="winner_id"))
    games_with_form = checkpoint(_with_form_gap(decided_games))
    games_with_form = games_with_form.withColumn(
        "a_won", F.col("winner_id") == F.col("team_a")
    )
    is_holdout = F.col("game_date") >= F.lit(holdout_from).cast("date")
    training_set = games_with_form.filter(~is_holdout).select(
        F.round("x", 1).alias("x"),
        F.lit(1).alias("trials"),
        F.col("a_won").cast("int").alias("successes"),
    )
    features = array_to_vector(F.array("x"))
    # No intercept: the A/B assignment is arbitrary, so equal form must give a probability of 0.5.
    model = _fit_logistic(training_set, features, [BLOWOUT_MARGIN], intercept=False)
    predictions = model.transform(
        games_with_form.filter(is_holdout).withColumn("features", features)
    )
    probability = _sigmoid(F.col("log_odds")).alias("probability")
    return predictions.select(*GAME_KEYS, "team_a", "team_b", "a_won", probability)


def shot_make_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Predict the make probability of each holdout shot from its distance and shooter.

    The model is trained on shots before ``holdout_from``, saved under ``models``, and reloaded
    for scoring.
    """
    plays = read_table(spark, data_dir, PLAY_BY_PLAY)
    is_holdout = F.col("game_date") >= F.lit(holdout_from).cast("date")
    model_dir = f"{Warehouse.at(spark, out_dir).root}/models/shot_make"
    ShotModel.fit(plays.filter(~is_holdout)).save(model_dir)
    return ShotModel.load(spark, model_dir).score(plays.filter(is_holdout))


def game_winner_model(
    spark: SparkSession, data_dir: str, holdout_from: str = HOLDOUT_FROM
) -> DataFrame:
    """Predict the win probability for each holdout game from team form as of the previous day.

    The actual outcome is returned with the probability so that the forecast can be evaluated.
    """
    return forecast_games(
        compute_game_scores(read_table(spark, data_dir, PLAY_BY_PLAY)), holdout_from
    )
