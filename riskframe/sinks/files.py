"""File outputs that are overwritten on every run. Rerunning a job recovers from an interrupted write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

# CSV files with quoted line breaks are not splittable on read, so cap their size.
CSV_RECORDS_PER_FILE = 1_000_000


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Overwrite a Parquet directory and return the written data. Partitions with no new rows are cleared."""
    _overwrite_writer(rows, partition_by).options(**options).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def write_side_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a small side output with ``write_table``, rebalancing to avoid one small file per input split."""
    return write_table(rows.hint("rebalance"), path)


def write_csv(
    rows: DataFrame,
    path: str,
    header: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a directory with UTF-8 CSV files that have headers and round-trip losslessly through ``read_csv``.

    Nulls are written as unquoted empty fields and empty strings as quoted ones. ``header`` sets the column
    order: listed columns missing from ``rows`` are written as null, and unlisted columns raise ``ValueError``.
    """
    if header is not None:
        unexpected_columns = [
            name for name in rows.columns if name not in (*header, *partition_by)
        ]
        if unexpected_columns:
            raise ValueError(
                f"Columns missing from the CSV header: {', '.join(unexpected_columns)}"
            )
        missing_columns = {
            name: lit(None).cast("string")
            for name in header
            if name not in rows.columns
        }
        rows = rows.withColumns(missing_columns).select(*header, *partition_by)
    _overwrite_writer(rows, partition_by).option(
        "maxRecordsPerFile", CSV_RECORDS_PER_FILE
    ).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _overwrite_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "STATIC")
    return writer.partitionBy(*partition_by) if partition_by else writer
