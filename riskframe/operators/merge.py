"""Upsert and insert helpers, implemented as transformations of target and source DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from riskframe.functions.times import time_literal
from riskframe.operators.keyed import Order, first_per_key, sort_key


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    order_by: Order | None = None,
) -> DataFrame:
    """Return ``target`` with the ``source`` rows upserted, as if applied sequentially in ``order_by`` order.

    New keys are inserted with all columns. Existing keys, even those just inserted, update only ``update_cols`` (all
    by default), nulls included. Target keys must be unique. Without ``order_by``, duplicate source keys raise an
    error. Requires one shuffle, preceded by map-side aggregation of each key's versions.
    """
    value_cols = [name for name in target.columns if name not in keys]
    update_cols = value_cols if update_cols is None else list(update_cols)
    insert_only_cols = [name for name in value_cols if name not in update_cols]

    versions = target.unionByName(
        source.select(*target.columns, sort_key(order_by or [lit(0)]).alias("_order")),
        allowMissingColumns=True,
    )
    # Target rows have a null ``_order``, which sorts first when wrapped in a struct.
    version_order = struct("_order")
    merged = versions.groupBy(*keys).agg(
        min_by(struct(*insert_only_cols), version_order).alias("_first"),
        max_by(struct(*update_cols), version_order).alias("_last"),
        count("_order").alias("_incoming"),
    )
    if order_by is None:
        error_message = concat(
            lit("Key occurs twice in one load: "), to_json(struct(*keys))
        )
        merged = merged.filter(
            assert_true(col("_incoming") <= 1, error_message).isNull()
        )
    return merged.select(*keys, "_first.*", "_last.*").select(*target.columns)


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the rows for an insert-only merge: the first source row for each non-null key not in ``target``."""
    deduplicated = first_per_key(source.dropna(subset=list(keys)), keys, order_by)
    return deduplicated.join(target.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )


def with_surrogate_ids(df: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Fill missing ``id`` values with unique positive ids greater than every id in ``target``.

    Ids are generated per partition, so they have gaps. They are stable once the rows are written.
    """
    max_id = (
        lit(0)
        if target is None
        else greatest(target.select(F.max("id")).scalar(), lit(0))
    )
    new_id = max_id + 1 + monotonically_increasing_id()
    return df.withColumn("id", coalesce("id", new_id) if "id" in df.columns else new_id)


def with_row_defaults(
    df: DataFrame, now: datetime, target: DataFrame | None = None
) -> DataFrame:
    """Add database-style insert defaults: a surrogate ``id`` and ``created_at``."""
    return with_surrogate_ids(df, target).withColumn("created_at", time_literal(now))
