"""Incremental sessionization of user payments, which may arrive out of order.

Spark's session windows do not emit open sessions and process each user in a single task. Here each session is
also stored as one partial aggregate per merchant. A micro-batch treats each message as a partial session and
merges it with the partials of sessions within the gap, so a long session's messages are never reread.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from riskframe.folders import temporary_tables
from riskframe.functions.numbers import sum_or_zero
from riskframe.functions.times import epoch_seconds, seconds_interval
from riskframe.operators.feed import LATE_AFTER_SECONDS, with_paid_at
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordered import SplitWindow
from riskframe.session import tasks_sized_for, temporary_settings
from riskframe.sinks.tables import StoredTable
from riskframe.streaming.runtime import (
    foreach_batch_writer,
    overlaps_ranges,
    run_streams,
    store_unseen,
    compute_covering_ranges,
)

_SESSION_KEY = ["user_id", "session_start"]
# Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so the bounds are also stored as epoch seconds.
_SPAN_SCHEMA = """
    user_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, messages BIGINT, total_amount BIGINT,
    start_second BIGINT, end_second BIGINT"""
_PARTIAL_SESSION_SCHEMA = f"{_SPAN_SCHEMA}, merchant STRING, message_id BIGINT"
# Counting rows from Parquet footers requires the DataSource V2 reader with aggregate pushdown enabled.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read the sessions written by ``run_user_sessions``, including open sessions."""
    stored = _session_table(spark, target).read()
    return stored.filter(col("messages") > 0).drop(
        "written_by", "start_second", "end_second"
    )


def run_user_sessions(
    feed: DataFrame,
    target: str,
    gap_seconds: int = 1800,
    late_after_seconds: int = LATE_AFTER_SECONDS,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Group each user's on-time messages into sessions, split by inactivity longer than ``gap_seconds``."""
    spark = feed.sparkSession
    messages = StoredTable(
        spark, f"{target}/messages", _PARTIAL_SESSION_SCHEMA, sorted_by="message_id"
    )
    partials = StoredTable(
        spark,
        f"{target}/session_parts",
        f"{_PARTIAL_SESSION_SCHEMA}, written_by BIGINT",
        sorted_by="start_second",
    )
    sessions = _session_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_spark = batch_df.sparkSession
        with temporary_settings(
            batch_spark, _AGGREGATE_PUSHDOWN_SETTINGS
        ), temporary_tables(spark, "sessions") as materialize:
            new_rows = store_unseen(messages, batch_df, batch_id, keep_copies=True)
            reopened = _load_reopened_partials(
                sessions, partials, new_rows, batch_id, gap_seconds, materialize
            )
            # A union uses the SparkSession of its left side, which must be the micro-batch's session.
            combined = new_rows.unionByName(reopened) if batch_id else new_rows
            user_window = SplitWindow.fit(
                combined, ["user_id"], ["session_start", "message_id"]
            )
            # A task holds each partial twice: once in the window sort and once in the aggregation.
            with tasks_sized_for(batch_spark, 2 * combined.count()):
                merged = _merge_partial_sessions(
                    user_window, new_rows, reopened, gap_seconds
                )
                stored = partials.append(
                    _with_epoch_seconds(merged).withColumn("written_by", lit(batch_id)),
                    batch_id,
                )
            totals = _aggregate_sessions(stored, reopened)
            sessions.append(
                _with_epoch_seconds(totals).withColumn("written_by", lit(batch_id)),
                batch_id,
            )

    is_on_time = col("received_at") - col("paid_at") <= seconds_interval(
        late_after_seconds
    )
    on_time = with_paid_at(feed).filter(isnotnull("user_id") & is_on_time)
    message_partials = on_time.select(
        "user_id",
        col("paid_at").alias("session_start"),
        col("paid_at").alias("session_end"),
        lit(1).alias("messages"),
        col("amount").alias("total_amount"),
        "merchant",
        "message_id",
    )
    run_streams(
        spark,
        target,
        poll_seconds,
        {
            "sessions": foreach_batch_writer(
                _with_epoch_seconds(message_partials), process_batch
            )
        },
    )
    return read_sessions(spark, target)


def _session_table(spark: SparkSession, target: str) -> StoredTable:
    schema = f"{_SPAN_SCHEMA}, merchant_count BIGINT, written_by BIGINT"
    return StoredTable(
        spark, f"{target}/sessions", schema, keys=_SESSION_KEY, sorted_by="start_second"
    )


def _with_epoch_seconds(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"{bound}_second": epoch_seconds(col(f"session_{bound}"))
            for bound in ("start", "end")
        }
    )


def _load_reopened_partials(
    sessions: StoredTable,
    partials: StoredTable,
    new_rows: DataFrame,
    batch_id: int,
    gap_seconds: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Load the partials of stored sessions that new messages may extend, each with its full session's bounds.

    The sessions and their partials are both reused, so each is read once and materialized.
    """
    if batch_id == 0:
        return new_rows.limit(0)
    version_key = [*_SESSION_KEY, "written_by"]
    within_gap = overlaps_ranges(
        compute_covering_ranges(new_rows, "start_second"),
        "start_second",
        "end_second",
        reach=gap_seconds,
    )
    nearby_sessions = sessions.read(
        within_gap, before=batch_id, matching=new_rows.select("user_id")
    )
    reopened = materialize(
        nearby_sessions.filter(col("messages") > 0).select(
            *version_key, "session_end", "start_second"
        )
    )
    start_filter, batch_filter = (
        overlaps_ranges(compute_covering_ranges(reopened, name), name)
        for name in ("start_second", "written_by")
    )
    candidates = partials.read(start_filter & batch_filter, before=batch_id).drop(
        "session_end"
    )
    return materialize(
        lookup_join(
            candidates,
            reopened.select(*version_key, "session_end"),
            version_key,
            "inner",
        ).drop("written_by")
    )


def _merge_partial_sessions(
    user_window: SplitWindow, new_rows: DataFrame, reopened: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge a user's partials within ``gap_seconds`` of each other into one row per session and merchant.

    ``new_rows`` is deduplicated before merging.
    """
    start = col("session_start")
    new_rows, reopened = (
        df.drop("start_second", "end_second") for df in (new_rows, reopened)
    )
    with_prior_end = user_window.preceding(
        new_rows.distinct().unionByName(reopened),
        maxima={"reached": col("session_end")},
    )
    new_session_start = when(
        isnull("reached") | (start - col("reached") > seconds_interval(gap_seconds)),
        start,
    )
    with_boundaries = user_window.settled(
        with_prior_end.withColumn("opens", new_session_start).drop("reached")
    )
    return (
        user_window.preceding(with_boundaries, maxima={"opened": col("opens")})
        .groupBy(
            "user_id", coalesce("opens", "opened").alias("session_start"), "merchant"
        )
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.sum("total_amount").alias("total_amount"),
            F.min("message_id").alias("message_id"),
        )
    )


def _aggregate_sessions(partials: DataFrame, reopened: DataFrame) -> DataFrame:
    # If a reopened session now starts earlier, its old key gets a tombstone row with zero messages.
    combined = partials.unionByName(
        reopened.select(*_SESSION_KEY, "session_end"), allowMissingColumns=True
    )
    return combined.groupBy(*_SESSION_KEY).agg(
        F.max("session_end").alias("session_end"),
        sum_or_zero("messages").alias("messages"),
        sum_or_zero("total_amount").alias("total_amount"),
        count("merchant").alias("merchant_count"),
    )
