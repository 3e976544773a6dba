"""Process payment files from the landing zone into per-file reports or a table of records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    isnull,
    least,
    sha2,
    when,
)

from riskframe.operators.joins import lookup_join
from riskframe.operators.screening import ALERT_THRESHOLD
from riskframe.sinks.tables import StoredTable
from riskframe.sources.csv_files import (
    explode_file_records,
    parse_by_header,
    get_rejected_files,
)
from riskframe.sources.tables import ensure_min_partitions
from riskframe.sources.watched_folder import WatchedFolder
from riskframe.streaming.runtime import (
    cached,
    foreach_batch_writer,
    deduplicate_stream,
    run_streams,
)


def failed_file_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of files that failed to parse, with the failure reason and raw text."""
    schema = "file_id BIGINT, file_name STRING, reason STRING, refused_text STRING"
    return StoredTable(spark, f"{target}/failed_files", schema)


def file_report_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of reports, one per received file. Counts are null for failed files."""
    schema = "file_id BIGINT, file_name STRING, outcome STRING, total BIGINT, high_risk BIGINT"
    return StoredTable(spark, f"{target}/file_reports", schema)


def build_file_reports(
    files: DataFrame, amount_above: int = ALERT_THRESHOLD
) -> DataFrame:
    """Count each file's total records and those whose amount exceeds ``amount_above``."""
    amounts = col("records.amount")
    return parse_by_header(files, "amount DOUBLE").select(
        "file_id",
        "file_name",
        when(isnull("reason"), "processed").otherwise("failed").alias("outcome"),
        array_size(amounts).alias("total"),
        array_size(F.filter(amounts, lambda amount: amount > amount_above)).alias(
            "high_risk"
        ),
        "reason",
        "refused_text",
    )


def run_file_reports(
    files: DataFrame,
    target: str,
    amount_above: int = ALERT_THRESHOLD,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Write a report for each incoming file. Malformed files are quarantined without failing the job."""
    spark = files.sparkSession
    table = file_report_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_file_reports(ensure_min_partitions(batch_df), amount_above)
        ) as reports:
            failed_file_table(spark, target).append(
                get_rejected_files(reports).hint("rebalance"), batch_id
            )
            table.append(reports.hint("rebalance"), batch_id)

    run_streams(
        spark,
        target,
        poll_seconds,
        {"reports": foreach_batch_writer(files.drop("arrived_at"), process_batch)},
    )
    return table.read()


def read_ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the records written by ``run_file_ingest``, using the lowest ``file_id`` among duplicate files."""
    records = lookup_join(
        _record_table(spark, target).read(),
        _resent_file_table(spark, target).read(),
        ["digest"],
    )
    return records.withColumn("file_id", least("file_id", "lowest_id")).drop(
        "digest", "lowest_id"
    )


def run_file_ingest(
    files: DataFrame, target: str, poll_seconds: float | None = None
) -> DataFrame:
    """Ingest records from incoming files, loading each file once even if it is redelivered.

    Files with the same name and content are duplicates; the lowest ``file_id`` is used regardless of arrival order.
    State tracks each file by SHA-256 digest, so deduplication retains no file content and reads no stored rows.
    """
    spark = files.sparkSession
    digest = sha2(concat(sha2("csv_text", 256), "file_name"), 256)
    hashed_files = files.drop("arrived_at").withColumn("digest", digest)
    file_counts = hashed_files.groupBy("digest").agg(
        F.min("file_id").alias("lowest_id"), count("*").alias("copies")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        record_schema = (
            "transaction_id STRING, merchant STRING, timestamp STRING, amount DOUBLE"
        )
        with cached(parse_by_header(batch_df, record_schema)) as parsed:
            records = explode_file_records(parsed, "digest").withColumnRenamed(
                "timestamp", "txn_time"
            )
            _record_table(spark, target).append(records, batch_id)
            failed_file_table(spark, target).append(
                get_rejected_files(parsed).hint("rebalance"), batch_id
            )

    writers = {
        "records": foreach_batch_writer(
            deduplicate_stream(hashed_files, ["digest"], "file_id"), ingest_batch
        ),
        "resent": foreach_batch_writer(
            file_counts.filter(col("copies") > 1),
            _resent_file_table(spark, target).append,
        ),
    }
    run_streams(spark, target, poll_seconds, writers)
    return read_ingested_records(spark, target)


def watch_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    job: Callable[[DataFrame, str], DataFrame] = run_file_reports,
    poll_seconds: float = 5,
    wait_seconds: float = 120,
    keep_watching: bool = False,
) -> DataFrame:
    """Poll a folder for CSV files, run ``run_file_reports`` or ``run_file_ingest`` on them, and archive them.

    A file is moved to ``archive`` under the target only after the job has written its result; nothing is
    deleted. Returns the job's table when the folder is empty, unless ``keep_watching`` is set. Raises
    ``TimeoutError`` whenever no file arrives within ``wait_seconds``.
    """
    watcher = WatchedFolder(spark, folder, f"{target}/arrivals", f"{target}/archive")
    while True:
        watcher.wait_for_work(poll_seconds, wait_seconds)
        claim_id = watcher.claim()
        result = job(watcher.stream(), target)
        watcher.finish(claim_id)
        if not keep_watching and not watcher.has_work():
            return result


def _resent_file_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{target}/resent_files",
        "digest STRING, lowest_id BIGINT",
        keys=["digest"],
    )


def _record_table(spark: SparkSession, target: str) -> StoredTable:
    schema = """
        file_id BIGINT, record_no INT, transaction_id STRING, merchant STRING, txn_time STRING, amount DOUBLE,
        digest STRING"""
    return StoredTable(spark, f"{target}/records", schema)
