"""Compare split windows with brute-force results on skewed data (a third of rows share one key) with many ties."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from riskframe.operators.ordered import SplitWindow, exact_median
from riskframe.session import temporary_settings
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id INT, key STRING, tick BIGINT, value INT"


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    keys = ["hot"] * 60 + [None] * 30 + [f"cold {n}" for n in range(90)]
    ticks = [50] * 100 + list(range(100))
    return [
        (n, rng.choice(keys), rng.choice(ticks), rng.choice([None, *range(-9, 9)]))
        for n in range(1500)
    ]


@pytest.fixture(scope="module")
def groups(events):
    events_by_key = defaultdict(list)
    for event_id, key, tick, value in sorted(
        events, key=lambda event: (event[2], event[0])
    ):
        events_by_key[key].append((event_id, tick, value))
    return events_by_key


@pytest.fixture(scope="module", params=["fitted", "fitted to other rows", "unsplit"])
def window(request, spark, events):
    fit_rows = {
        "fitted": events,
        "fitted to other rows": [(n, "cold 1", n, 0) for n in range(99)],
        "unsplit": [],
    }
    split_window = SplitWindow.fit(
        make_df(spark, SCHEMA, fit_rows[request.param]), ["key"], ["tick", "id"]
    )
    assert bool(split_window.cuts) == (request.param != "unsplit")
    return split_window


def test_preceding_sum_row_number_and_lag(spark, events, groups, window):
    df = window.preceding(make_df(spark, SCHEMA, events), sums={"total": col("value")})
    df = window.previous(window.row_number(df, "place"), ["id"])
    expected = [
        (
            event_id,
            sum(value or 0 for _, _, value in group[:index]),
            index + 1,
            group[index - 1][0] if index else None,
        )
        for group in groups.values()
        for index, (event_id, _, _) in enumerate(group)
    ]
    assert collect_sorted_rows(df, "id", "total", "place", "previous.id") == sorted(
        expected
    )


def test_trailing_sums_include_both_bounds_and_all_ties(spark, events, groups, window):
    df = window.trailing(make_df(spark, SCHEMA, events), 10, {"total": col("value")})
    expected = [
        (
            event_id,
            sum(
                value or 0
                for _, other_tick, value in group
                if tick - 10 <= other_tick <= tick
            ),
        )
        for group in groups.values()
        for event_id, tick, _ in group
    ]
    assert collect_sorted_rows(df, "id", "total") == sorted(expected)


def test_exact_median(spark, events, groups):
    medians = exact_median(make_df(spark, SCHEMA, events), ["key"], "value", "median")
    expected = {
        key: statistics.median(v for _, _, v in group if v is not None)
        for key, group in groups.items()
    }
    assert dict(collect_sorted_rows(medians)) == expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_split_across_partitions(spark, keys):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        numbered_df = SplitWindow.fit(df, keys, ["id"]).row_number(df, "place")
        partition_sizes = (
            numbered_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(count_if(col("place") > 0))
        )
        assert max(size for _, size in partition_sizes.collect()) < 60_000 / 10
