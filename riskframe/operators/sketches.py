"""Approximate queries using small, mergeable sketches where exact results would need a large shuffle."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from riskframe.operators.feed import with_received_day

# Each Bloom filter block has eight 64-bit words for 32 ids: 16 bits per id, for about 0.1% false positives.
_BLOOM_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
_IDS_PER_BLOCK = 32
_PROBES_PER_SALT_BUCKET = 4096


def estimate_active_users(
    feed: DataFrame, days: int = 7, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct users per merchant for each day and over a trailing window of ``days`` days.

    One scan of the feed builds a HyperLogLog sketch per merchant and day, and these are merged for each
    window. The standard error is below 1% at the default precision.
    """
    daily_sketches = (
        with_received_day(feed.dropna(subset=["merchant", "user_id"])).groupBy(
            "merchant", "received_day"
        )
        # Hash first so that empty-string ids are counted; the sketch would otherwise skip them.
        .agg(hll_sketch_agg(xxhash64("user_id"), precision_bits).alias("users"))
    )
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("merchant", date_add("received_day", "age").alias("received_day"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("users"))).alias(
                "day_users"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("week_users"),
        )
        .dropna(subset=["day_users"])
    )


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate amount quantiles per merchant, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantile_columns = [
        col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        payments.dropna(subset=["amount"])
        .groupBy("merchant")
        .agg(count("*").alias("transactions"), estimates.alias("estimates"))
        .select("merchant", "transactions", *quantile_columns)
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Return each column's values whose relative frequency exceeds ``support``, with estimated row counts.

    There are no false negatives, and no value below ``support / 2`` is reported. Each task builds a
    frequent-items sketch and emits only its top-k values, so the shuffle size does not grow with cardinality.
    A task's truncation error plus the sketch error is less than ``support / 4`` of its rows.
    """
    top_k = math.ceil(6 / support)
    top_values = call_function("approx_top_k", "key_value", lit(top_k), lit(8 * top_k))
    as_strings = rows.select(
        spark_partition_id().alias("task"),
        *[col(name).cast("string") for name in columns],
    )
    return (
        as_strings.unpivot("task", list(columns), "key_kind", "key_value")
        .dropna(subset=["key_value"])
        .groupBy("task", "key_kind")
        .agg(top_values.alias("top"))
        .select("key_kind", inline("top"))
        .groupBy("key_kind", col("item").alias("key_value"))
        .agg(F.sum("count").alias("est_rows"))
        .filter(col("est_rows") > 0.75 * support * rows.select(count("*")).scalar())
    )


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a split-block Bloom filter on ``key``, with one row per block and about 2.3 bytes per value.

    Each value sets one bit in every word of one block. The filter is a DataFrame, so it is built and probed
    in parallel and never has to fit on a single machine.
    """
    (distinct_count,) = rows.agg(approx_count_distinct(key)).first()
    num_blocks = max(1, math.ceil(distinct_count / _IDS_PER_BLOCK))
    return (
        rows.dropna(subset=[key])
        .groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(
            *[bit_or(_bit_mask(key, word)).alias(word) for word in _BLOOM_WORD_COLUMNS]
        )
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(
    rows: DataFrame, key: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Return each distinct non-null key and whether the filter might contain it. There are no false negatives.

    After map-side deduplication, one shuffle by block both deduplicates the keys and co-locates them with their
    filter block. When the rows far outnumber the filter's values, blocks are replicated across salt buckets.
    """
    metadata = bloom_filter.select("blocks").first()
    num_blocks = metadata.blocks if metadata else 1
    num_salt_buckets = max(
        1, math.ceil(rows.count() / (num_blocks * _PROBES_PER_SALT_BUCKET))
    )
    salt = pmod(xxhash64(lit("lane"), key), lit(num_salt_buckets)).cast("int")
    salted_keys = rows.dropna(subset=[key]).select(
        key, _block_index(key, num_blocks).alias("block"), salt.alias("lane")
    )
    grouped_keys = salted_keys.groupBy("block", "lane").agg(
        collect_set(key).alias("values")
    )
    replicated_blocks = bloom_filter.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salt_buckets - 1)))
    )
    all_bits_set = reduce(
        and_,
        [
            col(word).bitwiseAND(_bit_mask(key, word)) != 0
            for word in _BLOOM_WORD_COLUMNS
        ],
    )
    joined = grouped_keys.join(replicated_blocks, ["block", "lane"], "left").withColumn(
        key, explode("values")
    )
    return joined.select(key, all_bits_set.eqNullSafe(True).alias(output_column))


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_mask(key: str, word: str) -> Column:
    bit_index = pmod(xxhash64(lit(word), key), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
