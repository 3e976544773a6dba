"""Helpers for building small tables and for comparing results with DuckDB."""

import json
import math
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.schemas import TABLES


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. ``schema`` is DDL or an input table name; missing keys become null."""
    spark_schema = StructType.fromDDL(TABLES.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. See ``make_arrow_table`` for the accepted inputs."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def add_input_file(data_dir, table_name, rows):
    """Atomically add a Parquet part file to an input table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    )
    pq.write_table(arrow_table, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def read_parquet_rows(spark, path, *columns):
    """Read a Parquet directory and return its rows as sorted tuples."""
    return collect_sorted_rows(spark.read.parquet(path), *columns)


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.repartition(1).where(assert_true(rand() < 0, "made-up failure").isNull())


def collect_task_metrics(spark, action):
    """Run ``action`` and return per-task metrics from a dedicated event log. No other jobs may run concurrently."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_scanned_rows(spark, action):
    """Run ``action`` and return the total number of input rows read by its tasks."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def get_max_task_shuffle_rows(spark, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(actual_df, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query, ignoring row order."""
    connection = connect_duckdb(data_dir)
    expected_table = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values()))
        for table in (actual_df.toArrow(), expected_table)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or all(
            map(_values_equal, actual, expected)
        ), f"{actual} instead of {expected}"


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_equal(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
