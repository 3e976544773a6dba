"""Audit log with one row per job run."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from riskframe.functions.times import time_literal, utc_now

log = logging.getLogger(__name__)


@contextmanager
def audited(
    spark: SparkSession, target: str, job: str, only_failure: bool = False
) -> Iterator[None]:
    """Append the outcome of the enclosed run to ``audit_log`` under ``target``. Exceptions are re-raised.

    Use ``only_failure`` for setup steps, such as opening inputs, before a job that writes its own audit record.
    """
    path = f"{target}/audit_log"
    started_at = utc_now()

    def write_audit_record(outcome: str, error: str | None = None) -> None:
        spark.range(1, numPartitions=1).select(
            lit(job).alias("job"),
            time_literal(started_at).alias("started_at"),
            time_literal(utc_now()).alias("finished_at"),
            lit(outcome).alias("outcome"),
            lit(error).cast("string").alias("error"),
        ).write.parquet(path, mode="append")

    try:
        yield
    except Exception as exc:
        try:
            write_audit_record("failed", f"{type(exc).__name__}: {exc}")
        except Exception:
            log.exception("Could not record the failure of %s in %s", job, path)
        raise
    if not only_failure:
        write_audit_record("succeeded")
