"""Batch ingestion jobs for employee files, payment files and sales order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from riskframe.operators import sales
from riskframe.operators.employees import (
    build_change_history,
    count_merge_changes,
    merge_employees,
    parse_downloads,
)
from riskframe.operators.monitoring import combine_summaries
from riskframe.operators.screening import ALERT_THRESHOLD
from riskframe.schemas import TABLES
from riskframe.session import run_concurrently
from riskframe.sinks.audit import audited
from riskframe.sinks.catalog import publish_view
from riskframe.sinks.files import write_side_table, write_table
from riskframe.sinks.tables import StoredTable
from riskframe.sources import csv_files
from riskframe.sources.http import fetch

EMPLOYEE_MERGE = "employee_merge"


def employee_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the cumulative employee table, keyed by ``serial_number``."""
    return StoredTable(
        spark, f"{target}/employees", TABLES["employees"], keys=["serial_number"]
    )


def run_employee_merge(
    files: DataFrame,
    target: str,
    seed: DataFrame | None = None,
    name: str | None = None,
) -> DataFrame:
    """Upsert employee files into ``employee_table`` in ``file_id`` order and return the table's contents.

    The first run initializes the table from ``seed``; after that, only employees present in the files are written.
    Also writes ``staging``, ``refused`` and an ``audit_log`` row. Failures are logged there and re-raised
    without losing existing rows. If ``name`` is given, the table is published as a catalog view with that name.
    """
    spark = files.sparkSession
    table = employee_table(spark, target)
    with audited(spark, target, EMPLOYEE_MERGE):
        staged, _ = run_concurrently(
            spark,
            partial(write_table, parse_downloads(files), f"{target}/staging"),
            partial(table.create_if_absent, seed),
        )
        records = csv_files.explode_file_records(staged)
        existing_records = table.read(matching=records.select("serial_number"))
        run_concurrently(
            spark,
            partial(table.append, merge_employees(existing_records, records)),
            partial(
                write_side_table,
                csv_files.get_rejected_files(staged),
                f"{target}/refused",
            ),
        )
        if name:
            publish_view(table, name)
    return table.read()


def run_employee_folder_merge(
    spark: SparkSession,
    folder: str,
    target: str,
    seed: DataFrame | None = None,
    name: str | None = None,
) -> DataFrame:
    """Run the daily load by calling ``run_employee_merge`` on the CSV files in ``folder``, in filename order."""
    with audited(spark, target, EMPLOYEE_MERGE, only_failure=True):
        files = csv_files.read_whole_files(spark, folder)
    return run_employee_merge(files, target, seed, name)


def run_employee_download_merge(
    downloads: DataFrame,
    target: str,
    seed: DataFrame | None = None,
    name: str | None = None,
    **fetch_options,
) -> DataFrame:
    """Download the employee files listed by ``file_id`` and ``url``, merge them and report changes per file.

    Writes ``downloads``, ``failed_downloads``, ``report`` and the outputs of ``run_employee_merge``. If any download
    fails, raises ``OSError`` and merges nothing, because a missing day would change how later files are interpreted.
    """
    spark = downloads.sparkSession
    with audited(spark, target, EMPLOYEE_MERGE, only_failure=True):
        responses = write_table(
            fetch(downloads.dropDuplicates(["url"]), **fetch_options),
            f"{target}/downloads",
        )
        failures = responses.filter(~col("succeeded")).select(
            "url", "attempts", "http_status"
        )
        failure = write_side_table(failures, f"{target}/failed_downloads").first()
        if failure:
            raise OSError(
                f"Could not download {failure.url}: status {failure.http_status}"
            )
        snapshot = employee_table(spark, target).create_if_absent(seed)
    file_contents = responses.select("url", coalesce("body", lit("")).alias("csv_text"))
    run_employee_merge(
        downloads.select("file_id", "url").join(file_contents, "url").drop("url"),
        target,
        name=name,
    )
    return write_table(
        count_merge_changes(snapshot, spark.read.parquet(f"{target}/staging")),
        f"{target}/report",
    )


def run_employee_history(
    files: DataFrame, employees: DataFrame, target: str
) -> DataFrame:
    """Rebuild ``history`` with every version of each employee, from the initial snapshot and all downloads."""
    staged = write_table(parse_downloads(files), f"{target}/staging")
    return write_table(
        build_change_history(employees, csv_files.explode_file_records(staged)),
        f"{target}/history",
    )


def run_employee_staging(files: DataFrame, target: str) -> DataFrame:
    """Parse employee files strictly and deduplicate records within each file. Writes ``staging`` and ``refused``."""
    return csv_files.deduplicate_file_records(
        _stage_files(csv_files.parse_by_position(files, TABLES["employees"]), target)
    )


def run_high_risk_extract(
    files: DataFrame, target: str, amount_threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Extract payments above the threshold from files with varying schemas. Writes ``staging`` and ``refused``."""
    parsed = csv_files.parse_by_header(
        files, "transaction_id STRING, merchant STRING, amount DOUBLE"
    )
    return _stage_files(parsed, target).filter(col("amount") > amount_threshold)


def run_sales_load(raw_sales: DataFrame, target: str) -> DataFrame:
    """Clean order lines and report the extracted and loaded row counts and total revenue.

    Overwrites ``lines`` and ``dropped``, so reruns are idempotent.
    """
    order_lines, _ = run_concurrently(
        raw_sales.sparkSession,
        partial(write_table, sales.clean_sales(raw_sales), f"{target}/lines"),
        partial(
            write_side_table, sales.get_rejected_sales(raw_sales), f"{target}/dropped"
        ),
    )
    return combine_summaries(
        raw_sales.agg(count("*").alias("extracted")),
        sales.compute_total_revenue(order_lines),
    )


def _stage_files(parsed: DataFrame, target: str) -> DataFrame:
    staged = write_table(parsed, f"{target}/staging")
    write_side_table(csv_files.get_rejected_files(staged), f"{target}/refused")
    return csv_files.explode_file_records(staged)
