"""Event type classification from play descriptions, to impute missing or invalid event codes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.functions.plays import has_valid_event_code
from starplay.models.forecasts import HOLDOUT_FROM
from starplay.schemas import PLAY_BY_PLAY
from starplay.session import checkpoint
from starplay.sources.tables import read_table
from starplay.sources.warehouse import Warehouse

# Feature hashing keeps the feature count fixed, however large the vocabulary grows.
NUM_FEATURES = 2**15

# Sentinel token added to every description, so one with no words is still a training example.
_ANY_PLAY = "*"


def _words() -> Column:
    words = F.regexp_extract_all(F.lower("description"), F.lit("[a-z]+"), 0)
    return F.array_union(words, F.lit([_ANY_PLAY]))


def fit_event_model(labelled_plays: DataFrame) -> PipelineModel | None:
    """Fit naive Bayes on the descriptions of labelled plays, or return None if there are none.

    Word counts are scaled to the same total per class, so an unseen word, such as a new name,
    favours no class. Only the sentinel token's count is unscaled, so it acts as the class prior.
    """
    class_words = labelled_plays.select("event_type", F.explode(_words()).alias("word"))
    class_words = checkpoint(class_words.groupBy("event_type", "word").count())
    class_totals = dict(
        sorted(class_words.groupBy("event_type").sum("count").collect())
    )
    if not class_totals:
        return None
    label = F.array_position(F.lit(list(class_totals)), F.col("event_type")) - 1
    scale = F.lit(
        [sum(class_totals.values()) / total for total in class_totals.values()]
    )[label]
    weight = F.col("count") * F.when(F.col("word") == _ANY_PLAY, 1).otherwise(scale)
    training_set = class_words.withColumns(
        {"label": label, "words": F.array("word"), "weight": weight}
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES
    )
    classifier = NaiveBayes(weightCol="weight", probabilityCol="", rawPredictionCol="")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=list(class_totals)
    )
    return PipelineModel(
        [hashing_tf, classifier.fit(hashing_tf.transform(training_set)), label_decoder]
    )


def predict_event_types(model: PipelineModel, plays: DataFrame) -> DataFrame:
    """Return each play's key, original event code and ``predicted_type`` from its description."""
    predictions = model.transform(plays.withColumn("words", _words()))
    return predictions.select("pk_id", "event_type", "predicted_type")


def event_type_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    holdout_from: str = HOLDOUT_FROM,
) -> DataFrame:
    """Train on pre-holdout plays with valid codes, save the model, and predict codes for the rest."""
    plays = read_table(spark, data_dir, PLAY_BY_PLAY).filter(F.col("description") != "")
    is_training = has_valid_event_code() & (
        F.col("game_date") < F.lit(holdout_from).cast("date")
    )
    model = fit_event_model(plays.filter(is_training))
    if model is None:
        null_prediction = F.lit(None).cast("string").alias("predicted_type")
        return plays.select("pk_id", "event_type", null_prediction)
    model_dir = f"{Warehouse.at(spark, out_dir).root}/models/event_type"
    model.write().overwrite().save(model_dir)
    return predict_event_types(
        PipelineModel.load(model_dir), plays.filter(~is_training)
    )
