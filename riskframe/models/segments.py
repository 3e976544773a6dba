"""User segmentation by payment frequency and mean amount."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hypot,
    isnotnull,
    log,
)

from riskframe.operators.feed import get_latest_transactions
from riskframe.session import run_concurrently
from riskframe.sinks.files import write_table


def run_spend_segments(
    feed: DataFrame, target: str, num_segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Cluster users by the log count and log mean amount of their positive payments.

    Uses the lowest-cost of ``restarts`` k-means fits. Segments are numbered in ascending order of typical spend.
    Writes ``users`` and ``centres`` under ``target``.
    """
    spending = (
        get_latest_transactions(feed, "user_id", "amount")
        .filter(isnotnull("user_id") & (col("amount") > 0))
        .groupBy("user_id")
        .agg(
            count("*").alias("transactions"),
            (F.sum("amount") / count("*")).alias("mean_amount"),
        )
    )
    users = write_table(spending, f"{target}/users")
    x, y = log("transactions"), log("mean_amount")
    centres = _fit_best_centres(
        users.select(array_to_vector(array(x, y)).alias("features")),
        num_segments,
        restarts,
    )

    distances = array(
        *[hypot(x - centre_x, y - centre_y) for centre_x, centre_y in centres]
    )
    assigned = users.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
    summary = assigned.groupBy("segment").agg(
        count("*").alias("users"),
        avg(x).alias("log_transactions"),
        avg(y).alias("log_mean_amount"),
    )
    write_table(summary, f"{target}/centres")
    return assigned


def _fit_best_centres(
    points: DataFrame, num_segments: int, restarts: int
) -> list[list[float]]:
    if points.isEmpty():
        return [[0.0, 0.0]]
    estimators = [
        KMeans(k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=5e-3)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted((centre.tolist() for centre in best_model.clusterCenters()), key=sum)
