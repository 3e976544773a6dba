"""Merchant risk and transaction volume queries."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.operators import merchants
from riskframe.plans.ledger import run_expected_fraud
from riskframe.sources.tables import read_table, read_tables


def merchant_expected_fraud_job(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Estimate each registered merchant's fraud count at a fixed rate, with the grand total."""
    merchants_df, entries = read_tables(spark, data_dir, "merchants", "ledger_entries")
    return run_expected_fraud(
        merchants_df, entries, resolve_output_dir(spark, target), **options
    )


def blacklist_table_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose merchant was already blacklisted when they were received."""
    return merchants.banned_merchant_hits(
        *read_tables(spark, data_dir, "card_transactions", "merchants")
    )


def merchant_risk_scorecard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each registered merchant's volume, median amount, high-risk count and confirmed fraud rate."""
    tables = read_tables(
        spark, data_dir, "card_transactions", "merchants", "fraud_labels"
    )
    return merchants.merchant_scorecard(*tables, **options)


def tier_dashboard_cube(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate transactions by day, merchant category and risk tier, including all subtotals."""
    return merchants.tier_cube(
        *read_tables(spark, data_dir, "card_transactions", "merchants"), **options
    )


def merchant_volume_spikes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find days when a merchant's transaction count far exceeds its daily average over the previous week."""
    return merchants.volume_spikes(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def merchant_fraud_rate_as_of(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each transaction with its merchant's confirmed fraud rate as of the time it was received."""
    feed, labels = read_tables(spark, data_dir, "card_transactions", "fraud_labels")
    return merchants.fraud_rate_as_of(feed, labels, **options)


def common_point_of_purchase(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the merchants, by week, where users transacted shortly before their first confirmed fraud."""
    return merchants.common_points_of_purchase(
        *read_tables(spark, data_dir, "card_transactions", "fraud_labels"), **options
    )


def merchant_name_matching(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fuzzy-match unregistered names to the closest registered merchant, since spelling variants bypass the rules."""
    return merchants.fuzzy_match_merchants(
        *read_tables(spark, data_dir, "card_transactions", "merchants"), **options
    )
