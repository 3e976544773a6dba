"""Streaming jobs for payment screening.

Late rows must update results that were already written, which Spark's chained stateful operators cannot
do. Instead, each micro-batch recomputes the affected groups from the few Parquet pages that could contain
them. Rows are never dropped for arriving late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from riskframe.operators import checks
from riskframe.operators.constraints import SCORABLE_PAYMENT
from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import latest_per_key
from riskframe.operators.screening import (
    ALERT_THRESHOLD,
    DEFAULT_POLICY,
    ScreeningPolicy,
    screen_payments,
    summarize_by_tier,
    with_scores,
)
from riskframe.operators.users import get_blocked_users
from riskframe.session import run_concurrently
from riskframe.sinks.tables import StoredTable
from riskframe.streaming.runtime import (
    foreach_batch_writer,
    read_prior_batch_rows,
    run_streams,
    store_unseen,
)

_PAYMENT_SCHEMA = "message_id BIGINT, batch_id BIGINT, transaction_id STRING, amount INT, merchant STRING"


def ignored_delivery_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of deliveries that could not be scored, with the rejection ``reason``."""
    return StoredTable(spark, f"{target}/ignored", f"{_PAYMENT_SCHEMA}, reason STRING")


def batch_summary_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table holding the three risk tier summaries for each feed batch."""
    schema = "batch_id BIGINT, risk_tier STRING, total BIGINT, flagged BIGINT, avg_risk DECIMAL(10,2)"
    return StoredTable(spark, f"{target}/batch_summaries", schema, keys=["batch_id"])


def run_tiered_screening(
    feed: DataFrame,
    target: str,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Screen each feed batch and upsert its tier summary, even if its rows span multiple micro-batches."""
    spark = feed.sparkSession
    payments = StoredTable(
        spark, f"{target}/payments", _PAYMENT_SCHEMA, sorted_by="batch_id"
    )
    summaries = batch_summary_table(spark, target)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        valid, invalid = SCORABLE_PAYMENT.split(batch_df)
        new_rows, _ = run_concurrently(
            spark,
            partial(payments.append, valid, micro_batch_id),
            partial(
                ignored_delivery_table(spark, target).append,
                invalid.hint("rebalance"),
                micro_batch_id,
            ),
        )
        feed_batches = read_prior_batch_rows(
            payments, micro_batch_id, new_rows, ["batch_id"]
        ).unionByName(new_rows)
        latest = latest_per_key(
            feed_batches, ["transaction_id", "batch_id"], ["message_id"]
        )
        summaries.append(
            summarize_by_tier(screen_payments(latest, policy), by=["batch_id"]),
            micro_batch_id,
        )

    run_streams(
        spark,
        target,
        poll_seconds,
        {
            "screening": foreach_batch_writer(
                feed.select(*payments.schema.names), process_batch
            )
        },
    )
    return summaries.read()


def high_risk_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table holding the latest high-risk version of each transaction."""
    schema = """
        transaction_id STRING, message_id BIGINT, amount INT, merchant STRING, txn_time STRING,
        risk_score DOUBLE"""
    return StoredTable(spark, f"{target}/high_risk", schema, keys=["transaction_id"])


def run_high_risk_upsert(
    feed: DataFrame,
    target: str,
    policy: ScreeningPolicy = DEFAULT_POLICY,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Upsert high-risk payments as they arrive. Newer versions that are not high-risk are ignored.

    The state store holds the latest version of each high-risk payment, so upserts never scan the target table.
    """
    spark = feed.sparkSession
    table = high_risk_table(spark, target)
    valid, invalid = SCORABLE_PAYMENT.split(feed)
    high_risk = (
        with_scores(valid, policy).filter("is_high_risk").select(*table.schema.names)
    )

    def quarantine_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        ignored_delivery_table(spark, target).append(
            batch_df.hint("rebalance"), micro_batch_id
        )

    writers = {
        "newest": foreach_batch_writer(
            latest_per_key(high_risk, table.keys, ["message_id"]), table.append
        ),
        "ignored": foreach_batch_writer(invalid, quarantine_batch),
    }
    run_streams(spark, target, poll_seconds, writers)
    return table.read()


def decision_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table holding the current decision for each large-payment message."""
    schema = "message_id BIGINT, transaction_id STRING, answered INT, decision STRING"
    return StoredTable(spark, f"{target}/decisions", schema, keys=["message_id"])


def run_check_timeouts(
    feed: DataFrame,
    check_results: DataFrame,
    target: str,
    amount_above: int = ALERT_THRESHOLD,
    timeout_seconds: int = checks.RESPONSE_TIMEOUT_SECONDS,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Join large payments to a stream of check responses and flag those whose checks timed out.

    A payment stays ``timed_out`` until on-time responses update its decision, regardless of which stream is ahead.
    """
    spark = feed.sparkSession
    join_keys = ["transaction_id", "slot"]
    large_payments = feed.filter(
        isnotnull("transaction_id") & (col("amount") > amount_above)
    )
    large_payments = checks.with_time_slot(
        large_payments.select("message_id", "transaction_id", "received_at"),
        timeout_seconds,
    )
    payments = StoredTable(
        spark, f"{target}/payments", large_payments.schema, sorted_by="slot"
    )
    responses_by_slot = checks.aggregate_responses_by_slot(
        check_results, timeout_seconds
    )
    responses = StoredTable(
        spark, f"{target}/answers", responses_by_slot.schema, sorted_by="slot"
    )
    decisions = decision_table(spark, target)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        new_payments, new_responses = run_concurrently(
            spark,
            partial(
                payments.append, batch_df.dropna(subset=["message_id"]), micro_batch_id
            ),
            partial(
                responses.append,
                checks.aggregate_responses_by_slot(batch_df, timeout_seconds),
                micro_batch_id,
            ),
        )
        affected_keys = new_payments.select(*join_keys).union(
            new_responses.select(*join_keys)
        )
        affected_payments = read_prior_batch_rows(
            payments, micro_batch_id, affected_keys, join_keys
        ).unionByName(new_payments)
        affected_responses = read_prior_batch_rows(
            responses, micro_batch_id, affected_keys, join_keys
        ).unionByName(new_responses)
        decisions.append(
            checks.decide_within_timeout(
                affected_payments.distinct(), affected_responses, timeout_seconds
            ),
            micro_batch_id,
        )

    combined = large_payments.unionByName(
        check_results.drop("result_id"), allowMissingColumns=True
    )
    run_streams(
        spark,
        target,
        poll_seconds,
        {"decisions": foreach_batch_writer(combined, process_batch)},
    )
    return decisions.read()


def blocked_user_alert_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of alerts, one per message from a blocked user."""
    schema = "message_id BIGINT, transaction_id STRING, user_id STRING, amount INT, user_risk DECIMAL(3,2)"
    return StoredTable(spark, f"{target}/alerts", schema, sorted_by="message_id")


def run_blocked_user_alerts(
    feed: DataFrame,
    user_risk: DataFrame,
    target: str,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Emit one alert per message from a user marked as blocked in the static risk table."""
    table = blocked_user_alert_table(feed.sparkSession, target)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        store_unseen(
            table,
            lookup_join(batch_df, get_blocked_users(user_risk), ["user_id"], "inner"),
            micro_batch_id,
        )

    payments = feed.select("message_id", "transaction_id", "user_id", "amount")
    run_streams(
        feed.sparkSession,
        target,
        poll_seconds,
        {"alerts": foreach_batch_writer(payments, process_batch)},
    )
    return table.read()
