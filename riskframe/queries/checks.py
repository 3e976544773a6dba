"""Per-transaction checks based on external services, user profiles and user history."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.operators import behaviour
from riskframe.plans import checks
from riskframe.sinks.audit import audited
from riskframe.sources.tables import read_table, read_text_table


def check_outcome_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate each transaction's three external checks into reports and alerts."""
    output_dir = resolve_output_dir(spark, target)
    with audited(spark, output_dir, checks.CHECK_OUTCOMES, only_failure=True):
        results = read_table(spark, data_dir, "check_results")
    return checks.run_check_outcomes(results, output_dir)


def merge_check_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine velocity and merchant check results, which arrive separately, into a final fraud flag."""
    return checks.run_check_merge(
        read_table(spark, data_dir, "check_results"), resolve_output_dir(spark, target)
    )


def block_and_alert_job(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Block transactions that exceed the amount limit or do not match the user's home country and known devices."""
    feed = read_table(spark, data_dir, "card_transactions")
    responses = read_text_table(spark, data_dir, "api_responses")
    return checks.run_block_and_alert(
        feed, responses, resolve_output_dir(spark, target), **options
    )


def user_velocity_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each transaction's rolling ten-minute count and total for its user, and flag counts above three."""
    return behaviour.user_velocity(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def location_jump_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find transactions made in a different country within an hour of the user's previous transaction."""
    return behaviour.location_jumps(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def repeat_charge_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find likely duplicate charges: the same user, merchant and amount within a minute."""
    return behaviour.duplicate_charges(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def split_payment_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find purchases split into payments that exceed the alert threshold only in total."""
    return behaviour.split_payments(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def amount_outlier_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find transactions whose amount is a high outlier relative to the user's history."""
    return behaviour.amount_outliers(
        read_table(spark, data_dir, "card_transactions"), **options
    )


def device_burst_check(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find hourly windows in which a device was used by three or more distinct users."""
    return behaviour.device_bursts(
        read_table(spark, data_dir, "card_transactions"), **options
    )
