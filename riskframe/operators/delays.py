"""Latency metrics for external responses and labels, used to tune retries, timeouts and training cutoffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskframe.functions.times import seconds_interval, week_start
from riskframe.operators.joins import lookup_join


def successes_by_retry_count(responses: DataFrame) -> DataFrame:
    """Count URLs by endpoint and ``retries`` until first success. ``retries`` is null if a URL never succeeded."""
    keys = ["endpoint", "url"]
    successes = (
        responses.filter(col("http_status") == 200)
        .groupBy(*keys)
        .agg(F.min("response_id").alias("success"))
    )
    failed_attempt = (col("response_id") < col("success")).cast("int")
    return (
        lookup_join(responses.select(*keys, "response_id"), successes, keys)
        .groupBy(*keys)
        .agg(F.sum(failed_attempt).alias("retries"))
        .groupBy("endpoint", "retries")
        .agg(count("*").alias("urls"))
    )


def response_latency(
    feed: DataFrame,
    results: DataFrame,
    limits: Sequence[int] = (30, 60, 120, 600, 3600),
) -> DataFrame:
    """Count transactions with a response per check, in total and within each limit (seconds) of first arrival."""
    first_responses = results.groupBy("transaction_id", "check_name").agg(
        F.min("checked_at").alias("answered_at")
    )
    latency = col("answered_at") - col("arrived_at")
    counts = [
        count_if(latency <= seconds_interval(limit)).alias(f"within_{limit}s")
        for limit in limits
    ]
    joined = lookup_join(
        first_responses, _first_arrivals(feed), ["transaction_id"], "inner"
    )
    return joined.groupBy("check_name").agg(count("*").alias("answered"), *counts)


def label_maturity(
    feed: DataFrame, labels: DataFrame, limits: Sequence[int] = (1, 7, 14, 28)
) -> DataFrame:
    """Count confirmed fraud by week of first arrival, in total and within each limit (days) of arrival.

    Labels arrive late, so recent weeks understate fraud.
    """
    is_fraud = col("is_fraud")
    delay = col("decided_at") - col("arrived_at")
    counts = [
        count_if(is_fraud & (delay <= seconds_interval(86_400 * days))).alias(
            f"within_{days}d"
        )
        for days in limits
    ]
    return (
        _first_arrivals(feed)
        .join(labels, "transaction_id", "left")
        .groupBy(week_start(col("arrived_at")).alias("week_start"))
        .agg(
            count("*").alias("transactions"),
            count_if(is_fraud).alias("confirmed"),
            *counts,
        )
    )


def _first_arrivals(feed: DataFrame) -> DataFrame:
    keyed_messages = feed.dropna(subset=["transaction_id"])
    return keyed_messages.groupBy("transaction_id").agg(
        F.min("received_at").alias("arrived_at")
    )
