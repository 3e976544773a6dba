"""Batch jobs that process external check results and check transactions against user profiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskframe.operators import checks
from riskframe.operators.feed import get_latest_transactions
from riskframe.operators.users import build_user_profiles
from riskframe.session import run_concurrently
from riskframe.sinks.audit import audited
from riskframe.sinks.files import write_side_table, write_table
from riskframe.sinks.tables import StoredTable
from riskframe.sources.responses import (
    parse_user_pages,
    get_unparseable_bodies,
    extract_user_records,
)

CHECK_OUTCOMES = "check_outcomes"


def run_check_outcomes(results: DataFrame, target: str) -> DataFrame:
    """Aggregate check results per payment. A check with no result fails without affecting the others.

    Writes ``outcomes``, ``reports`` (any check passed), ``alerts`` (any check failed) and an ``audit_log``
    row. The audit row is written even if the run fails.
    """
    spark = results.sparkSession
    with audited(spark, target, CHECK_OUTCOMES):
        outcomes = write_table(
            checks.roll_up_check_outcomes(results), f"{target}/outcomes"
        )
        reports = outcomes.filter("report").select("transaction_id", "passed_count")
        alerts = outcomes.filter("alert").select("transaction_id", "failed_checks")
        run_concurrently(
            spark,
            partial(write_table, reports, f"{target}/reports"),
            partial(write_table, alerts, f"{target}/alerts"),
        )
    return outcomes


def run_check_merge(results: DataFrame, target: str) -> DataFrame:
    """Combine velocity and merchant check results into one final flag.

    Writes matched results to ``flags/outcome=merged`` and unmatched velocity results to ``flags/outcome=error``.
    """
    paired = checks.pair_check_results(results)
    labelled = paired.withColumn(
        "outcome", when(col("matched"), "merged").otherwise("error")
    )
    stored = write_table(labelled.drop("matched"), f"{target}/flags", ["outcome"])
    return stored.filter(col("outcome") == "merged").drop("outcome")


def block_alert_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of blocked-transaction alerts, each with the checks that failed when it was raised."""
    return StoredTable(
        spark,
        f"{target}/alerts",
        "transaction_id STRING, user_id STRING, failed_checks ARRAY<STRING>",
    )


def run_block_and_alert(
    feed: DataFrame,
    responses: DataFrame,
    target: str,
    amount_threshold: int = checks.ALERT_THRESHOLD,
) -> DataFrame:
    """Block transactions that fail the amount, country or device check, and alert once per transaction.

    Writes ``user_pages``, ``unreadable``, ``decisions``, ``blocked`` and ``block_alert_table``.
    """
    spark = feed.sparkSession
    pages = write_table(parse_user_pages(responses), f"{target}/user_pages")
    payments = get_latest_transactions(
        feed, "user_id", "amount", "country", "device_id"
    )
    checked = checks.check_against_profiles(
        payments, build_user_profiles(extract_user_records(pages)), amount_threshold
    )
    decisions, _ = run_concurrently(
        spark,
        partial(write_table, checked, f"{target}/decisions"),
        partial(
            write_side_table, get_unparseable_bodies(pages), f"{target}/unreadable"
        ),
    )
    blocked = decisions.filter("blocked")
    alerts = block_alert_table(spark, target)
    run_concurrently(
        spark,
        partial(write_table, blocked, f"{target}/blocked"),
        partial(
            alerts.append, blocked.join(alerts.read(), "transaction_id", "left_anti")
        ),
    )
    return decisions.select(
        "transaction_id",
        "user_id",
        "amount_failed",
        "location_failed",
        "device_failed",
        "blocked",
    )
