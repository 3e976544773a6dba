"""Screening performance metrics and approximate statistics for the transaction feed."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.operators import delays, monitoring, sketches
from riskframe.operators.feed import get_latest_transactions
from riskframe.sinks.files import write_table
from riskframe.sources.tables import read_table, read_tables


def source_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary counts and ratios from three source tables. Fails if any table cannot be read."""
    sources = read_tables(
        spark, data_dir, "card_transactions", "check_results", "user_risk_store"
    )
    return monitoring.source_metrics(*sources)


def source_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the source metrics as report lines."""
    return monitoring.format_metric_lines(source_metrics_job(spark, data_dir))


def weekly_score_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the population stability index (PSI) of each week's scores against the first week."""
    feed = read_table(spark, data_dir, "card_transactions")
    return monitoring.compute_weekly_psi(
        get_latest_transactions(feed, "amount", "merchant", "received_at"), **options
    )


def rule_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Backtest each screening rule against the investigators' fraud labels."""
    feed, labels = read_tables(spark, data_dir, "card_transactions", "fraud_labels")
    transactions = get_latest_transactions(feed, "batch_id", "amount", "merchant")
    return monitoring.backtest_rules(transactions, labels, **options)


def score_threshold_sweep(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute alert volume and detected fraud at every possible score threshold."""
    feed, labels = read_tables(spark, data_dir, "card_transactions", "fraud_labels")
    return monitoring.compute_threshold_metrics(
        get_latest_transactions(feed, "amount", "merchant"), labels, **options
    )


def tier_audit_sample(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Draw a reproducible stratified sample of transactions for audit, oversampling higher risk tiers."""
    feed = read_table(spark, data_dir, "card_transactions")
    return monitoring.draw_audit_sample(
        get_latest_transactions(feed, "amount", "merchant"), **options
    )


def api_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count URLs by endpoint and number of retries needed, for tuning the retry limit."""
    return delays.successes_by_retry_count(read_table(spark, data_dir, "api_responses"))


def check_answer_latency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize each check service's first-response latency, for tuning its timeout."""
    return delays.response_latency(
        *read_tables(spark, data_dir, "card_transactions", "check_results"), **options
    )


def fraud_verdict_maturity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize fraud label delay by week, to show when a week's metrics become reliable."""
    return delays.label_maturity(
        *read_tables(spark, data_dir, "card_transactions", "fraud_labels"), **options
    )


def approx_active_users(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each merchant's distinct users per day and over the trailing week."""
    return sketches.estimate_active_users(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def approx_merchant_amount_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate each merchant's median and upper amount quantiles, for setting per-merchant thresholds."""
    feed = read_table(spark, data_dir, "card_transactions")
    return sketches.estimate_amount_quantiles(
        get_latest_transactions(feed, "amount", "merchant"), **options
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the merchants, users and devices with a disproportionate share of the feed."""
    feed = read_table(spark, data_dir, "card_transactions")
    return sketches.find_heavy_hitters(
        feed, ["merchant", "user_id", "device_id"], **options
    )


def approx_known_id_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of ledger IDs to ``id_filter`` and check which feed IDs are definitely absent."""
    entries, feed = read_tables(spark, data_dir, "ledger_entries", "card_transactions")
    bloom_filter = sketches.build_bloom_filter(entries, "transaction_id")
    stored_filter = write_table(
        bloom_filter, f"{resolve_output_dir(spark, target)}/id_filter"
    )
    return sketches.probe_bloom_filter(
        feed, "transaction_id", stored_filter, "maybe_booked"
    )
