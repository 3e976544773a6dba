"""Spark session configuration and a helper for running independent actions concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_TASK = "spark.riskframe.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskframe").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the session's target number of shuffle tasks."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of rows per aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Configure scans and shuffles within a block to use one task per ``ROWS_PER_TASK`` rows.

    Spark uses a fixed partition count or sizes partitions by compressed bytes, which underestimates the memory
    needed by high-cardinality aggregations. This is a no-op if the session already has enough parallelism.
    """
    cores = spark.sparkContext.defaultParallelism
    required_tasks = math.ceil(row_count / rows_per_task(spark))
    guaranteed_tasks = min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    num_partitions = str(max(required_tasks, cores))
    overrides = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(
        spark, overrides if required_tasks > guaranteed_tasks else {}
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
