"""Time-window aggregations, upserted on every change so that results include open windows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, nullif
from pyspark.sql.streaming import DataStreamWriter

from riskframe.functions.numbers import sum_or_zero
from riskframe.functions.times import epoch_seconds, hour_start
from riskframe.operators.feed import (
    LATE_AFTER_SECONDS,
    classify_timing_issue,
    with_paid_at,
)
from riskframe.operators.quality import fails_check
from riskframe.operators.screening import DEFAULT_POLICY, VERIFICATION_THRESHOLD
from riskframe.schemas import TABLES
from riskframe.session import tasks_sized_for
from riskframe.sinks.tables import StoredTable
from riskframe.streaming.runtime import (
    foreach_batch_writer,
    overlaps_ranges,
    run_streams,
    store_unseen,
    compute_covering_ranges,
)

PublishCallback = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class WindowTotals:
    """Count distinct messages and sum their amounts per ``key`` and window of the ``clock`` timestamp column.

    Allowed lateness is unbounded, so a watermark could never close a window. Instead, messages are stored sorted
    by time, and each micro-batch recomputes the affected windows with parallelism scaled to their row count.
    """

    key: str
    clock: str
    length_seconds: int
    slide_seconds: int

    def writer(
        self, feed: DataFrame, target: str, publish: PublishCallback
    ) -> DataStreamWriter:
        """Build a writer that passes each micro-batch's updated window totals and ID to ``publish``."""
        timestamp = col(self.clock)
        messages = feed.select(
            "message_id",
            self.key,
            "amount",
            timestamp.alias("at"),
            epoch_seconds(timestamp).alias("second"),
        )
        message_log = StoredTable(
            feed.sparkSession, f"{target}/messages", messages.schema, sorted_by="second"
        )
        return foreach_batch_writer(
            messages, partial(self._recount, message_log, publish)
        )

    def _recount(
        self,
        message_log: StoredTable,
        publish: PublishCallback,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        new_rows = store_unseen(message_log, batch_df, batch_id)
        if batch_id == 0:
            totals = self._totals(new_rows)
            row_count = new_rows.count()
        else:
            in_range = overlaps_ranges(
                compute_covering_ranges(new_rows, "second"),
                "second",
                reach=self.length_seconds,
            )
            prior_rows = message_log.read(
                in_range, before=batch_id, matching=new_rows.select(self.key)
            )
            # A union uses the SparkSession of its left side, which must be the micro-batch's session.
            combined = new_rows.withColumn("is_new", lit(True)).unionByName(
                prior_rows, allowMissingColumns=True
            )
            totals = (
                self._totals(combined, F.max("is_new").alias("touched"))
                .filter("touched")
                .drop("touched")
            )
            row_count = (
                new_rows.count() + message_log.read(in_range, before=batch_id).count()
            )
        with tasks_sized_for(totals.sparkSession, row_count):
            publish(totals, batch_id)

    def _totals(self, messages: DataFrame, *extra_aggs: Column) -> DataFrame:
        window = F.window(
            "at", f"{self.length_seconds} seconds", f"{self.slide_seconds} seconds"
        )
        return (
            messages.groupBy(self.key, window)
            .agg(
                count("*").alias("messages"),
                sum_or_zero("amount").alias("total_amount"),
                *extra_aggs,
            )
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )


def merchant_hour_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of message totals per merchant and clock hour."""
    schema = "merchant STRING, window_start TIMESTAMP_NTZ, messages BIGINT, total_amount BIGINT, velocity_flag BOOLEAN"
    return StoredTable(
        spark, f"{target}/merchant_hours", schema, keys=["merchant", "window_start"]
    )


def late_message_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of messages excluded from hourly windows, with the ``reason``: ``late`` or ``no_time``."""
    schema = f"{TABLES['card_transactions']}, reason STRING"
    return StoredTable(spark, f"{target}/untimely", schema, sorted_by="message_id")


def run_merchant_velocity(
    feed: DataFrame,
    target: str,
    velocity_threshold: int = DEFAULT_POLICY.velocity_above,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Count messages per merchant and hour of terminal event time, flagging hours above ``velocity_threshold``.

    Lateness is based on a message's payment and receipt timestamps rather than processing time, so the result
    does not depend on arrival order.
    """
    spark = feed.sparkSession
    table = merchant_hour_table(spark, target)
    classified = with_paid_at(feed).withColumn(
        "reason", nullif(classify_timing_issue(late_after_seconds), lit("early"))
    )
    on_time = classified.filter(isnull("reason") & isnotnull("merchant"))
    rejected = classified.dropna(subset=["reason"])

    def publish(totals: DataFrame, batch_id: int) -> None:
        table.append(
            totals.withColumn("velocity_flag", col("messages") > velocity_threshold),
            batch_id,
        )

    writers = {
        "hours": WindowTotals("merchant", "paid_at", 3600, 3600).writer(
            on_time, target, publish
        ),
        "untimely": foreach_batch_writer(
            rejected, partial(store_unseen, late_message_table(spark, target))
        ),
    }
    run_streams(spark, target, poll_seconds, writers)
    return table.read()


def spend_alert_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of one-hour sliding windows in which a user's spending reached the limit."""
    schema = "user_id STRING, window_start TIMESTAMP_NTZ, messages BIGINT, total_amount BIGINT"
    return StoredTable(
        spark, f"{target}/spend_alerts", schema, keys=["user_id", "window_start"]
    )


def run_sliding_spend(
    feed: DataFrame,
    target: str,
    limit: int = VERIFICATION_THRESHOLD,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Alert when two or more of a user's payments total at least ``limit`` in a one-hour window.

    Windows slide every 15 minutes. Only positive amounts count, so an alert's total can grow but the alert is
    never retracted.
    """
    table = spend_alert_table(feed.sparkSession, target)
    spending = feed.filter(isnotnull("user_id") & (col("amount") > 0))

    def publish(totals: DataFrame, batch_id: int) -> None:
        table.append(
            totals.filter((col("messages") >= 2) & (col("total_amount") >= limit)),
            batch_id,
        )

    alert_writer = WindowTotals("user_id", "received_at", 3600, 900).writer(
        spending, target, publish
    )
    run_streams(feed.sparkSession, target, poll_seconds, {"alerts": alert_writer})
    return table.read()


def hourly_quality_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of incomplete and invalid ledger entry counts per booking hour."""
    schema = "hour_start TIMESTAMP_NTZ, row_count BIGINT, incomplete BIGINT, invalid BIGINT, passed BOOLEAN"
    return StoredTable(spark, f"{target}/hourly_quality", schema, keys=["hour_start"])


def run_quality_monitor(
    entries: DataFrame, target: str, poll_seconds: float | None = None
) -> DataFrame:
    """Keep ``hourly_quality_table`` up to date. State is one row per hour, so late entries are never dropped."""
    table = hourly_quality_table(entries.sparkSession, target)
    hourly_metrics = (
        entries.groupBy(hour_start(col("booked_at")).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(fails_check("completeness")).alias("incomplete"),
            count_if(fails_check("validity")).alias("invalid"),
        )
        .withColumn("passed", (col("incomplete") == 0) & (col("invalid") == 0))
    )
    writers = {"hours": foreach_batch_writer(hourly_metrics, table.append)}
    run_streams(entries.sparkSession, target, poll_seconds, writers, state_partitions=4)
    return table.read()
