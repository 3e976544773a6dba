"""Shared streaming utilities for running queries and reading the output of earlier micro-batches."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from riskframe.operators.joins import lookup_join
from riskframe.session import tasks_sized_for, temporary_settings
from riskframe.sinks.tables import StoredTable

# Default to the RocksDB state store so state can exceed executor memory. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_RANGES = 128

_MAX_BUCKETS = 10_000
_STREAM_START_LOCK = threading.Lock()


def run_streams(
    spark: SparkSession,
    target: str,
    poll_seconds: float | None,
    writers: Mapping[str, DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Run streaming queries, each checkpointed under its name, until all terminate or one fails."""
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    settings = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    queries = []
    try:
        # A query copies the session's settings at startup, so concurrent jobs must start one at a time.
        with _STREAM_START_LOCK, temporary_settings(spark, settings):
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=f"{target}/checkpoints/{name}"
                    )
                )
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each micro-batch's new or changed rows and ID to ``process_batch``."""
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def compute_covering_ranges(rows: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges covering an integer column's values, split at the widest gaps.

    A late row gets its own narrow range, which avoids scanning all the history between it and the other rows.
    """
    for bits in range(8, 64, 8):
        bounds = rows.groupBy(shiftright(column, bits)).agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        )
        buckets = sorted(bounds.select("low", "high").dropna().take(_MAX_BUCKETS + 1))
        if len(buckets) <= _MAX_BUCKETS:
            break
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    split_points = (
        [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(buckets)] if buckets else []
    )
    return [
        (buckets[start].low, buckets[end - 1].high)
        for start, end in pairwise(split_points)
    ]


def overlaps_ranges(
    ranges: Sequence[tuple[int, int]],
    start: str,
    end: str | None = None,
    reach: int = 0,
) -> Column:
    """Build a predicate matching values, or ``start`` to ``end`` intervals, within ``reach`` of any range."""
    predicates = [
        f"{start} <= {high + reach} AND {end or start} >= {low - reach}"
        for low, high in ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def read_prior_batch_rows(
    table: StoredTable, number: int, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows written before micro-batch ``number`` for the keys in ``batch_df``.

    The table must be sorted by one of the keys, an integer that increases over time. Only Parquet pages that
    overlap the batch's ranges of that key are read.
    """
    if number == 0:
        return table.read(before=0)
    in_range = overlaps_ranges(
        compute_covering_ranges(batch_df, table.sorted_by), table.sorted_by
    )
    return table.read(in_range, before=number, matching=batch_df.select(*keys))


def store_unseen(
    table: StoredTable, messages: DataFrame, number: int, keep_copies: bool = False
) -> DataFrame:
    """Append and return the distinct messages that are not already in the table.

    Only Parquet pages that could contain an earlier delivery are scanned. This deduplicates against the full
    history without streaming state. With ``keep_copies``, the caller must remove duplicates within the
    micro-batch; this avoids a count that would recompute the micro-batch before it is written.
    """
    seen = read_prior_batch_rows(
        table, number, messages, sorted({"message_id", table.sorted_by})
    )
    if keep_copies:
        # Deduplicate stored IDs in a separate stage, since the scan tasks may already hold all incoming IDs.
        seen_ids = seen.select("message_id").hint("rebalance").distinct()
        return table.append(
            lookup_join(messages, seen_ids, ["message_id"], "left_anti"), number
        )
    with tasks_sized_for(messages.sparkSession, messages.count()):
        return table.append(
            messages.distinct().join(seen, "message_id", "left_anti"), number
        )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], salt_by: str, salt_buckets: int = 64
) -> DataFrame:
    """Keep one row per key, from the first micro-batch containing it. Keys are retained in the state store.

    Streaming deduplication has no map-side aggregation, so keys are salted first to mitigate skew.
    """
    salted = stream.withColumn("_lane", pmod(xxhash64(salt_by), lit(salt_buckets)))
    return (
        salted.dropDuplicates([*keys, "_lane"]).dropDuplicates(list(keys)).drop("_lane")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
