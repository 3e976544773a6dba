"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskframe.schemas import TABLES
from riskframe.session import parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fails if the table is missing."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables."""
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, returning an empty DataFrame if it is missing."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, StructType.fromDDL(TABLES[name]))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw files or responses with enough partitions to parse it in parallel."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than there are cores.

    Spark sizes splits by compressed bytes, which underestimates the cost of parsing text.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    # A stream source must be a directory or a glob; the braces create a glob that also matches a single file.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, bytes_per_task: int = 128 << 20
) -> DataFrame:
    """Stream Parquet files regardless of age, splitting any backlog into micro-batches sized for the cluster."""
    limits = {
        "maxBytesPerTrigger": bytes_per_task * parallelism(spark),
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**limits).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )
