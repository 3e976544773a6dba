"""Streaming jobs that read the input tables as file sources. Pass ``poll_seconds`` to keep a job running."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.sources.tables import read_table, stream_table
from riskframe.streaming import devices, landing, screening, sessions, windows


def landing_file_watch_job(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Report total and high-risk record counts once per landing file.

    Reads file arrivals that are already recorded. ``landing.watch_folder`` runs the same job on a directory:
    it polls for files, records them, reports on them and then cleans them up.
    """
    files = stream_table(spark, data_dir, "landing_files")
    return landing.run_file_reports(files, resolve_output_dir(spark, target), **options)


def stream_landing_ingest_once(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Ingest landing files into one table, loading each file once even if it is redelivered.

    To ingest from a directory, pass ``landing.run_file_ingest`` to ``landing.watch_folder``.
    """
    files = stream_table(spark, data_dir, "landing_files")
    return landing.run_file_ingest(files, resolve_output_dir(spark, target), **options)


def stream_tiered_screening(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Maintain a risk tier summary for each batch of the feed."""
    feed = stream_table(spark, data_dir, "card_transactions")
    return screening.run_tiered_screening(
        feed, resolve_output_dir(spark, target), **options
    )


def stream_high_risk_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Upsert high-risk transactions into a keyed table."""
    feed = stream_table(spark, data_dir, "card_transactions")
    return screening.run_high_risk_upsert(
        feed, resolve_output_dir(spark, target), **options
    )


def stream_merchant_velocity(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Count each merchant's transactions in hourly tumbling windows and flag windows over the velocity limit."""
    feed = stream_table(spark, data_dir, "card_transactions")
    return windows.run_merchant_velocity(
        feed, resolve_output_dir(spark, target), **options
    )


def stream_user_sliding_spend(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Alert when a user's spend in a one-hour sliding window reaches the verification limit."""
    feed = stream_table(spark, data_dir, "card_transactions")
    return windows.run_sliding_spend(feed, resolve_output_dir(spark, target), **options)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Group each user's transactions into sessions."""
    feed = stream_table(spark, data_dir, "card_transactions")
    return sessions.run_user_sessions(
        feed, resolve_output_dir(spark, target), **options
    )


def stream_check_timeouts(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Classify large transactions as cleared, alerted or timed out, using a two-minute check timeout."""
    feed = stream_table(spark, data_dir, "card_transactions")
    check_results = stream_table(spark, data_dir, "check_results")
    return screening.run_check_timeouts(
        feed, check_results, resolve_output_dir(spark, target), **options
    )


def stream_blocked_user_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Alert on transactions from users marked as blocked in the user risk table."""
    feed = stream_table(spark, data_dir, "card_transactions")
    user_risk = read_table(spark, data_dir, "user_risk_store")
    return screening.run_blocked_user_alerts(
        feed, user_risk, resolve_output_dir(spark, target), **options
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Maintain hourly counts of incomplete and invalid ledger entries."""
    entries = stream_table(spark, data_dir, "ledger_entries")
    return windows.run_quality_monitor(
        entries, resolve_output_dir(spark, target), **options
    )


def stream_new_device_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Alert when a known user pays from a new device."""
    feed = stream_table(spark, data_dir, "card_transactions")
    return devices.run_new_device_alerts(
        feed, resolve_output_dir(spark, target), **options
    )
