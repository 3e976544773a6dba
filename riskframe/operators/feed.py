"""Deduplicate the payment feed by message or transaction, and report delivery metrics.

The feed can deliver a message more than once, and corrections to a transaction arrive as new messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, zeroifnull

from riskframe.functions.arrays import first_matching_label
from riskframe.functions.text import prefixed_id
from riskframe.functions.times import parse_time, seconds_interval, format_time_labels
from riskframe.operators.keyed import latest_per_key
from riskframe.operators.ordered import SplitWindow

LATE_AFTER_SECONDS = 3600


def get_latest_transactions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``transaction_id``, with ``columns`` from its latest message.

    Only the required columns are read and shuffled.
    """
    required_cols = dict.fromkeys(["transaction_id", "message_id", *columns])
    keyed_messages = feed.filter(col("transaction_id").isNotNull()).select(
        *required_cols
    )
    return latest_per_key(keyed_messages, ["transaction_id"], ["message_id"]).select(
        "transaction_id", *columns
    )


def deduplicate_messages(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``message_id`` with ``columns``. Redeliveries are exact duplicates, so any can be kept."""
    return feed.select("message_id", *columns).distinct()


def with_received_day(feed: DataFrame) -> DataFrame:
    """Add ``received_day``, the date of arrival."""
    return feed.withColumn("received_day", col("received_at").cast("date"))


def with_paid_at(feed: DataFrame) -> DataFrame:
    """Add ``paid_at``, the terminal timestamp parsed from ``txn_time``, or null if it is invalid."""
    return feed.withColumn("paid_at", parse_time(col("txn_time")))


def classify_timing_issue(late_after: int = LATE_AFTER_SECONDS) -> Column:
    """Classify a row as ``no_time``, ``late`` or ``early``, or null if it is on time. Requires ``paid_at``."""
    delay = col("received_at") - col("paid_at")
    return first_matching_label(
        {
            "no_time": delay.isNull(),
            "late": delay > seconds_interval(late_after),
            "early": delay < seconds_interval(0),
        }
    )


def delivery_report(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Count deliveries, distinct messages, corrections and timing issues per arrival date."""
    feed = with_paid_at(with_received_day(feed))
    messages = feed.groupBy(
        "message_id",
        "received_day",
        col("transaction_id").isNotNull().alias("identified"),
        classify_timing_issue(late_after).alias("problem"),
    ).count()
    timing_issues = ("no_time", "late", "early")
    daily_counts = messages.groupBy("received_day").agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("messages"),
        count_if("identified").alias("identified"),
        *[count_if(col("problem") == issue).alias(issue) for issue in timing_issues],
    )
    # Every message after the first for a given transaction_id is a correction.
    new_transactions = (
        feed.dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(min_by("received_day", "message_id").alias("received_day"))
        .groupBy("received_day")
        .agg(count("*").alias("opened"))
    )
    corrections = (col("identified") - zeroifnull("opened")).alias("corrections")
    return daily_counts.join(new_transactions, "received_day", "left").select(
        "received_day", "deliveries", "messages", corrections, *timing_issues
    )


def label_messages(feed: DataFrame) -> DataFrame:
    """Label each message with its zero-padded row number within its batch and its formatted arrival time."""
    batch_window = SplitWindow.fit(feed, ["batch_id"], ["message_id"])
    numbered = batch_window.row_number(
        deduplicate_messages(feed, "batch_id", "received_at"), "place"
    )
    labels = {
        "batch_ref": prefixed_id("TXN_", col("place"), digits=3),
        **format_time_labels(col("received_at")),
    }
    return numbered.withColumns(labels).select("message_id", "batch_id", *labels)
