"""Queries backed by models fitted to the data rather than fixed rules."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.models.anomalies import anomaly_scores
from riskframe.models.calibration import run_calibration
from riskframe.models.forecast import volume_forecast
from riskframe.models.fraud import run_fraud_model
from riskframe.models.segments import run_spend_segments
from riskframe.sources.tables import read_table, read_tables


def fraud_probability_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = datetime(2025, 4, 7),
    **options
) -> DataFrame:
    """Train on labels from before ``cutoff`` and predict the fraud probability of each later transaction."""
    tables = read_tables(
        spark, data_dir, "card_transactions", "fraud_labels", "merchants"
    )
    return run_fraud_model(
        *tables, resolve_output_dir(spark, target), cutoff, **options
    )


def risk_score_calibration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Calibrate ledger risk scores to fraud probabilities."""
    entries, labels = read_tables(spark, data_dir, "ledger_entries", "fraud_labels")
    return run_calibration(entries, labels, resolve_output_dir(spark, target))


def user_spend_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Cluster users into four segments by transaction frequency and spend."""
    feed = read_table(spark, data_dir, "card_transactions")
    return run_spend_segments(feed, resolve_output_dir(spark, target), **options)


def merchant_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 21), **options
) -> DataFrame:
    """Forecast a week of daily transaction volume per registered merchant, for review capacity planning."""
    feed, merchants = read_tables(spark, data_dir, "card_transactions", "merchants")
    return volume_forecast(feed, merchants, first_day, **options)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by unsupervised anomaly score."""
    return anomaly_scores(read_table(spark, data_dir, "card_transactions"))
