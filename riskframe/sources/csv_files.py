"""CSV readers and per-file parsers.

``read_csv`` reads a directory with a single schema using Spark's CSV reader and fails on the first invalid value.
The ``parse_*`` functions accept or reject each file independently: they take a DataFrame with one row per
file and its content in ``csv_text``, and replace that column with ``records``, or with a rejection ``reason``
and the ``refused_text``. Parsing and validation require no shuffle.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from riskframe.functions.arrays import first_matching_label, evaluate_once
from riskframe.functions.csv_text import (
    last_header_position,
    parse_value,
    split_fields,
    split_records,
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    check_header: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header, mapping fields to the schema by position.

    Unquoted empty fields are null and quoted ones are empty strings. ``check_header`` fails the read if header
    names differ from the schema. Disabling ``multiline`` (quoted line breaks) makes large files splittable.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=not check_header,
        multiLine=multiline,
        mode="FAILFAST",
        escape='"',
        charToEscapeQuoteEscaping='"',
        # The default nullValue, an empty string, would also turn quoted empty fields into nulls.
        nullValue=uuid.uuid4().hex,
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per non-empty ``*.csv`` file in a directory, with its name as ``file_id`` and its ``csv_text``."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.csv")
    return files_df.select(
        col("_metadata.file_name").alias("file_id"), col("value").alias("csv_text")
    )


def parse_by_position(
    files_df: DataFrame, schema: str, refuse: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Skip each file's header and parse its fields in ``schema`` order, without trimming whitespace.

    A file is rejected for malformed quoting, a record or blank line with the wrong field count, or a value of
    the wrong type. ``refuse`` is an extra check that maps a file's array of records to a rejection reason or null.
    """
    columns = StructType.fromDDL(schema)

    def parse_record(fields: Column) -> Column:
        raw_values = {
            column.name: get(fields, index) for index, column in enumerate(columns)
        }
        values = {
            column.name: parse_value(raw_values[column.name], column.dataType)
            for column in columns
        }
        errors = {"wrong number of fields": size(fields) != len(columns)}
        errors |= {
            f"bad {name}": raw_values[name].isNotNull() & values[name].isNull()
            for name in _non_string_columns(columns)
        }
        return _build_record(values, errors)

    records = _parse_data_lines(split_records(col("csv_text")), parse_record)
    return _validate_files(files_df, records, refuse)


def parse_by_header(files_df: DataFrame, schema: str) -> DataFrame:
    """Parse each file's fields by exact header name, regardless of column order.

    Blank lines and extra fields are ignored. Empty or missing strings become null. A numeric column defaults to 0
    if it is missing from the header; otherwise the file is rejected unless every record has a valid value for it.
    """
    columns = StructType.fromDDL(schema)

    def find_column_positions(header: Column) -> Column:
        return struct(
            *[last_header_position(header, name).alias(name) for name in columns.names]
        )

    def parse_record(fields: Column, positions: Column) -> Column:
        values = {}
        for column in columns:
            position = positions[column.name]
            raw_value = get(fields, position - 1)
            if isinstance(column.dataType, StringType):
                values[column.name] = when(raw_value != "", raw_value)
            else:
                values[column.name] = when(position.isNull(), 0).otherwise(
                    parse_value(raw_value, column.dataType)
                )
        return _build_record(
            values,
            {
                f"bad {name}": values[name].isNull()
                for name in _non_string_columns(columns)
            },
        )

    def parse_file(lines: Column) -> Column:
        positions = evaluate_once(split_fields(get(lines, 0)), find_column_positions)
        return evaluate_once(
            positions,
            lambda pos: _parse_data_lines(
                lines, lambda fields: parse_record(fields, pos)
            ),
        )

    return _validate_files(
        files_df,
        evaluate_once(array_remove(split_records(col("csv_text")), ""), parse_file),
    )


def explode_file_records(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode accepted files to one row per record, with ``file_id``, 1-based ``record_no`` and ``extra_columns``."""
    exploded_df = parsed_df.select("file_id", *extra_columns, posexplode("records"))
    return exploded_df.select(
        "file_id", (col("pos") + 1).alias("record_no"), "col.*", *extra_columns
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their rejection reason and raw text."""
    return parsed_df.dropna(subset=["reason"]).drop("records")


def deduplicate_file_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate records within each file, keeping the first and counting occurrences in ``copies``."""
    return (
        records_df.groupBy(
            *[name for name in records_df.columns if name != "record_no"]
        )
        .agg(
            F.min("record_no").alias("record_no"),
            count("*").cast("int").alias("copies"),
        )
        .select(*records_df.columns, "copies")
    )


def summarize_header_layouts(files_df: DataFrame, column: str) -> DataFrame:
    """Summarize each distinct header: file count, field count, position of ``column``, and first and last arrival."""
    first_line = regexp_replace(substring_index("csv_text", "\n", 1), r"\r\z", "")
    layouts_df = files_df.groupBy(first_line.alias("header")).agg(
        count("*").alias("files"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    header_names = split_fields(col("header"))
    return layouts_df.select(
        "header",
        "files",
        when(col("header") == "", 0).otherwise(size(header_names)).alias("field_count"),
        last_header_position(header_names, column).alias(f"{column}_position"),
        "first_seen",
        "last_seen",
    )


def _non_string_columns(columns: StructType) -> list[str]:
    return [
        column.name for column in columns if not isinstance(column.dataType, StringType)
    ]


def _build_record(values: dict[str, Column], errors: dict[str, Column]) -> Column:
    values_struct = struct(*[value.alias(name) for name, value in values.items()])
    return struct(
        first_matching_label(errors).alias("problem"), values_struct.alias("values")
    )


def _parse_data_lines(
    lines: Column, parse_record: Callable[[Column], Column]
) -> Column:
    data_lines = F.filter(lines, lambda _, index: index > 0)
    return transform(
        data_lines, lambda line: evaluate_once(split_fields(line), parse_record)
    )


def _validate_files(
    files_df: DataFrame,
    records: Column,
    refuse: Callable[[Column], Column] | None = None,
) -> DataFrame:
    def find_first_error(parsed: Column) -> Column:
        error_messages = transform(
            parsed,
            lambda record, index: concat(
                record["problem"], lit(" in record "), index + 1
            ),
        )
        reasons = [
            when(parsed.isNull(), "broken quoting"),
            get(array_compact(error_messages), 0),
        ]
        return coalesce(*reasons, *([refuse(parsed["values"])] if refuse else []))

    def build_result(parsed: Column, reason: Column) -> Column:
        return struct(
            reason.alias("reason"),
            when(reason.isNotNull(), col("csv_text")).alias("refused_text"),
            when(reason.isNull(), parsed["values"]).alias("records"),
        )

    result = evaluate_once(
        records,
        lambda parsed: evaluate_once(
            find_first_error(parsed), lambda reason: build_result(parsed, reason)
        ),
    )
    # Filters are not pushed through a generator, so a downstream filter cannot make Spark parse the text twice.
    return files_df.select(
        *[name for name in files_df.columns if name != "csv_text"],
        inline(array(result)),
    )
