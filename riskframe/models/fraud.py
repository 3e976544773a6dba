"""Fraud probability model for payments, trained on investigator labels."""

import math
from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expm1,
    hour,
    lit,
    tanh,
    when,
    zeroifnull,
)

from riskframe.folders import temporary_tables
from riskframe.functions.times import time_literal
from riskframe.models.features import SIGNALS, build_message_features
from riskframe.operators.feed import get_latest_transactions
from riskframe.operators.joins import lookup_join
from riskframe.operators.merchants import ASSUMED_FRAUD_RATE, deduplicate_by_name
from riskframe.session import run_concurrently
from riskframe.sinks.files import write_table


def build_model_inputs(features: DataFrame, merchants: DataFrame) -> DataFrame:
    """Build each transaction's model inputs from the ``build_message_features`` row of its latest message."""
    payments = get_latest_transactions(features, "merchant", "received_at", *SIGNALS)
    numeric_cols = [
        zeroifnull(value.cast("double")).alias(name)
        for name, value in _numeric_inputs().items()
    ]
    enriched = lookup_join(payments, deduplicate_by_name(merchants), ["merchant"])
    return enriched.select("transaction_id", "received_at", "category", *numeric_cols)


def train(training_data: DataFrame) -> PipelineModel:
    """Fit a logistic regression on ``build_model_inputs`` rows labelled with ``is_fraud``."""
    labelled = training_data.withColumns(
        {"label": col("is_fraud").cast("double"), "weight": lit(1.0)}
    )
    # Add a prior at the assumed fraud rate, with a total weight of 1, so the fit is defined if a class is missing.
    rate = float(ASSUMED_FRAUD_RATE)
    label = col("id").cast("double")
    prior = training_data.sparkSession.range(2, numPartitions=1).select(
        label.alias("label"), when(label == 1, rate).otherwise(1 - rate).alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=["category", *_numeric_inputs()],
            outputCol="features",
            numFeatures=4096,
        ),
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(
        labelled.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Predict ``fraud_probability`` for each transaction."""
    probability = vector_to_array(col("probability"))[1].alias("fraud_probability")
    return model.transform(inputs).select("transaction_id", probability)


def evaluate_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate the scores of labelled transactions, returning one row of counts, Brier score and area under ROC."""
    labelled_scores = scores.join(labels, "transaction_id").withColumn(
        "label", col("is_fraud").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(
        labelled_scores
    )
    labelled_count = count("*")
    fraud_count = count_if("is_fraud")
    return labelled_scores.agg(
        labelled_count.alias("labelled"),
        fraud_count.alias("confirmed"),
        avg(F.pow(col("fraud_probability") - col("label"), 2)).alias("brier_score"),
        when(fraud_count.between(1, labelled_count - 1), auc).alias("area_under_roc"),
    )


def run_fraud_model(
    feed: DataFrame,
    labels: DataFrame,
    merchants: DataFrame,
    target: str,
    cutoff: datetime,
    stored_model: str | None = None,
) -> DataFrame:
    """Train on messages and labels known before ``cutoff`` and score transactions received from then on.

    Writes ``model``, ``scores`` and ``quality`` under ``target``. If ``stored_model`` points to a model from an
    earlier run, training is skipped and that model is used for scoring.
    """
    spark = feed.sparkSession
    received_before, decided_before = (
        col(name) < time_literal(cutoff) for name in ("received_at", "decided_at")
    )
    with temporary_tables(spark, "fraud-model") as save:
        features = save(build_message_features(feed))

        def train_and_save() -> PipelineModel:
            training_inputs = build_model_inputs(
                features.filter(received_before), merchants
            )
            trained_model = train(
                save(
                    training_inputs.join(
                        labels.filter(decided_before), "transaction_id"
                    )
                )
            )
            trained_model.write().overwrite().save(f"{target}/model")
            return trained_model

        model, scoring_inputs = run_concurrently(
            spark,
            (
                partial(PipelineModel.load, stored_model)
                if stored_model
                else train_and_save
            ),
            partial(
                save, build_model_inputs(features, merchants).filter(~received_before)
            ),
        )
        scores = write_table(score(model, scoring_inputs), f"{target}/scores")
    write_table(
        evaluate_scores(scores, labels.filter(~decided_before)), f"{target}/quality"
    )
    return scores


def _numeric_inputs() -> dict[str, Column]:
    """Return the numeric feature expressions, scaled so that 0 means normal or unknown."""
    gap_seconds = expm1("log_pause")
    # Downweight history features for high-volume accounts: these are shared (e.g. guest accounts) and add little signal.
    history_weight = 1 / (1 + F.pow(col("daily_pace") / 20, 2))
    return {
        "size": col("log_amount") - math.log(1000),
        "surprise": history_weight * tanh(col("amount_surprise") / 2),
        "within_minutes": history_weight * exp(-gap_seconds / 120),
        "within_hours": history_weight * exp(-gap_seconds / 7200),
        "new_country": history_weight * F.pow("country_novelty", 2),
        "new_device": history_weight * F.pow("device_novelty", 2),
        "shared_account": 1 - history_weight,
        "at_night": hour("received_at") < 5,
        "banned": col("blacklisted_from") <= col("received_at"),
    }
