"""Validate employee downloads, upsert them into the employee table and build its change history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    exists,
    isnull,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from riskframe.functions.arrays import first_matching_label
from riskframe.operators.merge import upsert
from riskframe.operators.ordered import SplitWindow
from riskframe.schemas import TABLES
from riskframe.sources.csv_files import explode_file_records, parse_by_position

# Columns updated for an existing employee. The company keeps its originally inserted value.
UPDATED_COLUMNS = ("employee_markme", "description", "leave_days")


def parse_downloads(files: DataFrame) -> DataFrame:
    """Parse employee files, rejecting any with a missing serial number or conflicting records for the same one."""
    return parse_by_position(files, TABLES["employees"], refuse=_key_validation_error)


def merge_employees(employees: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records from accepted downloads into ``employees`` in ``file_id`` order."""
    return upsert(
        employees, records, ["serial_number"], UPDATED_COLUMNS, order_by=["file_id"]
    )


def count_merge_changes(employees: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count the employees that each parsed file inserts and updates when merged.

    No-op updates are included. Rejected files have null counts.
    """
    first_seen = (
        explode_file_records(parsed)
        .groupBy("serial_number")
        .agg(F.min("file_id").alias("file_id"))
    )
    insert_counts = (
        first_seen.join(employees, "serial_number", "left_anti")
        .groupBy("file_id")
        .count()
    )
    is_merged = isnull("reason")
    inserted = when(is_merged, zeroifnull("count"))
    files = parsed.select(
        "file_id",
        "reason",
        array_size(array_distinct("records.serial_number")).alias("serials"),
    )
    return files.join(insert_counts, "file_id", "left").select(
        "file_id",
        when(is_merged, "merged").otherwise("rejected").alias("outcome"),
        inserted.alias("inserted"),
        (col("serials") - inserted).alias("updated"),
    )


def build_change_history(employees: DataFrame, records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per employee version, with the files that opened and closed it.

    An existing row in ``employees`` becomes the first version and has a null ``from_file_id``.
    """
    keys = ["serial_number"]
    snapshots = records.select(
        *keys, *UPDATED_COLUMNS, "file_id", "record_no"
    ).unionByName(employees.select(*keys, *UPDATED_COLUMNS), allowMissingColumns=True)
    window = SplitWindow.fit(snapshots, keys, ["file_id", "record_no"])
    changes = window.previous(snapshots, UPDATED_COLUMNS).filter(
        ~col("previous").eqNullSafe(struct(*UPDATED_COLUMNS))
    )
    versions = window.row_number(window.settled(changes.drop("previous")), "version_no")
    version_ends = versions.select(
        *keys,
        (col("version_no") - 1).alias("version_no"),
        col("file_id").alias("to_file_id"),
    )
    return versions.join(version_ends, [*keys, "version_no"], "left").select(
        *keys,
        col("version_no").cast("int"),
        *UPDATED_COLUMNS,
        col("file_id").alias("from_file_id"),
        "to_file_id",
    )


def _key_validation_error(records: Column) -> Column:
    serials = records["serial_number"]
    # Serialize to JSON first: array_distinct deduplicates strings by hashing but compares structs pairwise.
    distinct_records = array_distinct(
        transform(records, lambda record: to_json(record))
    )
    return first_matching_label(
        {
            "missing serial_number": exists(serials, lambda serial: serial.isNull()),
            "two versions of a serial_number": size(distinct_records)
            > size(array_distinct(serials)),
        }
    )
