"""Corpus table schemas and helpers for materializing and joining intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskframe.folders import temporary_tables
from riskframe.session import temporary_settings

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Save = Callable[[DataFrame], DataFrame]

STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def saved_steps(spark: SparkSession, label: str) -> Iterator[Save]:
    """Yield a function that materializes a DataFrame to shared storage until the context exits.

    Materialized results survive executor loss, so their shuffle files are cleaned up immediately. Skew join
    optimization is forced for all joins in the context.
    """
    with temporary_settings(spark, STEP_SETTINGS), temporary_tables(
        spark, label
    ) as save:
        yield save


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame with at most ``max_rows``; larger ones are shuffled."""
    return broadcast(df) if df.count() <= max_rows else df


def downsample(df: DataFrame, target_rows: int) -> DataFrame:
    """Randomly sample about ``2 * target_rows`` rows of a materialized DataFrame, or all rows if it is no larger.

    A limit alone would send ``target_rows`` rows from every partition to a single task.
    """
    return df.sample(min(1.0, 2 * target_rows / max(df.count(), 1)), seed=0)
