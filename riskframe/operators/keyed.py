"""Deduplication and top-N per key. Each task reduces its partition before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from riskframe.operators.joins import lookup_join

Order = Sequence[Column | str]


def sort_key(order_by: Order) -> Column:
    """Combine columns into a single struct that sorts ascending, nulls first."""
    columns = [
        col(column) if isinstance(column, str) else column for column in order_by
    ]
    return struct(*[column.alias(f"_{index}") for index, column in enumerate(columns)])


def nulls_last(name: str) -> list[Column]:
    """Return ascending sort expressions that order column ``name`` with nulls last."""
    return [col(name).isNull(), col(name)]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the last row in the given order."""
    return _one_per_key(df, keys, order_by, max_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return _one_per_key(df, keys, order_by, min_by)


def flag_duplicates(
    df: DataFrame, key: str, sequence_col: str, output_col: str = "is_repeat"
) -> DataFrame:
    """Flag the rows whose non-null key also occurs with a lower ``sequence_col`` value."""
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.min(sequence_col).alias("_first"), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )
    is_duplicate = coalesce(col(sequence_col) > col("_first"), lit(False))
    return (
        lookup_join(df, duplicate_keys, [key])
        .withColumn(output_col, is_duplicate)
        .drop("_first")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Keep each group's first ``limit`` rows, numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(values, sort_key(order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
