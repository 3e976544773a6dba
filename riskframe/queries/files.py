"""Queries over ingested CSV files (employees and transactions) and raw order lines."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.folders import resolve_output_dir
from riskframe.operators.sales import clean_sales, rank_products_by_revenue
from riskframe.plans import files
from riskframe.sinks.audit import audited
from riskframe.sources.csv_files import summarize_header_layouts
from riskframe.sources.tables import read_table, read_text_table


def employee_merge_job(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Upsert the daily employee files into the employee table.

    ``files.run_employee_folder_merge`` runs the same job on a directory of CSV files.
    """
    output_dir = resolve_output_dir(spark, target)
    with audited(spark, output_dir, files.EMPLOYEE_MERGE, only_failure=True):
        employee_files = read_text_table(spark, data_dir, "employee_files")
        seed = read_table(spark, data_dir, "employees")
    return files.run_employee_merge(employee_files, output_dir, seed, **options)


def employee_change_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build each employee's version history (SCD Type 2), which the daily upserts would overwrite."""
    employee_files = read_text_table(spark, data_dir, "employee_files")
    seed = read_table(spark, data_dir, "employees")
    return files.run_employee_history(
        employee_files, seed, resolve_output_dir(spark, target)
    )


def employee_csv_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the deduplicated, typed records from each parseable employee file."""
    return files.run_employee_staging(
        read_text_table(spark, data_dir, "employee_files"),
        resolve_output_dir(spark, target),
    )


def landing_high_risk_records(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Extract high-value transactions from the landing files, regardless of column order."""
    landing_files = read_text_table(spark, data_dir, "landing_files")
    return files.run_high_risk_extract(
        landing_files, resolve_output_dir(spark, target), **options
    )


def landing_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the header layouts of the landing files. Amounts default to zero if the column is missing."""
    return summarize_header_layouts(
        read_table(spark, data_dir, "landing_files"), "amount"
    )


def sales_revenue_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and load the order lines and compute total revenue."""
    return files.run_sales_load(
        read_table(spark, data_dir, "product_sales"), resolve_output_dir(spark, target)
    )


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute each product's share of the total."""
    return rank_products_by_revenue(
        clean_sales(read_table(spark, data_dir, "product_sales"))
    )
