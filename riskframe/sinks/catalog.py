"""Parquet tables registered in the Spark catalog, for results that are queried by name."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.folders import locate, new_scratch_dir
from riskframe.operators.constraints import Constraints
from riskframe.operators.merge import with_row_defaults
from riskframe.sinks.tables import StoredTable
from riskframe.sources.tables import empty_table


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. ``location`` defaults to the session's warehouse."""
    location_clause, sql_args = (
        ("LOCATION :location", {"location": location}) if location else ("", {})
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) {location_clause}",
        {"name": name, **sql_args},
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in scratch space for a run's temporary tables and return its name."""
    name = f"riskframe_{uuid.uuid4().hex}"
    ensure_database(spark, name, new_scratch_dir(spark, "database"))
    return name


def ensure_table(
    spark: SparkSession, name: str, schema: str, recreate: bool = False
) -> None:
    """Create an empty table if it does not exist. With ``recreate``, overwrite any existing table."""
    empty_df = empty_table(spark, StructType.fromDDL(schema))
    empty_df.write.saveAsTable(
        name, format="parquet", mode="overwrite" if recreate else "ignore"
    )


def truncate_and_load(
    df: DataFrame, name: str, constraints: Constraints | None = None
) -> DataFrame:
    """Overwrite a table with a batch and return the table. A constraint violation leaves it unchanged."""
    spark = df.sparkSession
    if constraints:
        constraints.require(df)
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


def append_with_defaults(
    df: DataFrame, name: str, now: datetime, constraints: Constraints | None = None
) -> DataFrame:
    """Append a batch with generated ``id`` and ``created_at`` values, and return the table."""
    spark = df.sparkSession
    existing_df = spark.table(name)
    if constraints:
        constraints.require(df, existing_df)
    with_row_defaults(df, now, existing_df).select(
        *existing_df.columns
    ).write.insertInto(name)
    return spark.table(name)


def publish_view(table: StoredTable, name: str, where: str = "true") -> DataFrame:
    """Publish an incremental table's current snapshot as the view ``name``, queryable in SQL from any session.

    The view is pinned to the committed loads, so it only advances on the next call and never exposes a partial run.
    It is backed by the external table ``<name>_loads``. The view, table and database are created if missing; no
    data is copied. ``name`` and the ``where`` predicate are interpolated into SQL without escaping.
    """
    spark, loads_table, (database, _, _) = (
        table.spark,
        f"{name}_loads",
        name.rpartition("."),
    )
    if database:
        ensure_database(spark, database)
    file_system, table_path = locate(spark, table.path)
    file_system.mkdirs(table_path)
    location = file_system.makeQualified(table_path).toString()
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {loads_table} ({table.schema.toDDL()}, first_load BIGINT, last_load BIGINT)
        USING parquet PARTITIONED BY ({", ".join(["first_load", "last_load", *table.partition_by])})
        LOCATION :location TBLPROPERTIES (folder = :location)""",
        {"location": location},
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {loads_table} (folder)").first().value
        != location
    ):
        raise ValueError(f"{name} already stands for another table")
    spark.catalog.recoverPartitions(loads_table)
    ddl_command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {name} AS SELECT * FROM ({table.current_rows_sql(loads_table)}) WHERE {where}"
    )
    return spark.table(name)


def write_bucketed(df: DataFrame, name: str, key: str, num_buckets: int) -> DataFrame:
    """Overwrite a table with one file per bucket of a unique key, so joins and aggregations on it avoid a shuffle."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(name, format="parquet", mode="overwrite")
    return df.sparkSession.table(name)
