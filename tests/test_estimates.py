"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, rand, when

from riskframe.operators import sketches
from riskframe.operators.feed import get_latest_transactions
from riskframe.operators.monitoring import AUDIT_SAMPLE_ONE_IN, draw_audit_sample
from riskframe.queries import monitoring
from riskframe.queries.common_sql import FEED, TRANSACTIONS
from riskframe.sinks.files import write_table
from riskframe.sources.tables import read_table
from tests.support import collect_sorted_rows, run_duckdb_query


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, tables):
    exact_rows = run_duckdb_query(
        tables,
        f"""WITH seen AS (SELECT DISTINCT merchant, received_day, user_id FROM {FEED} WHERE user_id IS NOT NULL)
            SELECT merchant, d.received_day, count(*) FILTER (s.received_day = d.received_day), count(DISTINCT user_id)
            FROM (SELECT DISTINCT merchant, received_day FROM seen) d JOIN seen s USING (merchant)
            WHERE d.received_day - s.received_day BETWEEN 0 AND 6 GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, exact in zip(
        collect_sorted_rows(monitoring.approx_active_users(spark, tables)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_quantiles(spark, tables):
    amounts_sql = f"SELECT merchant, list(amount) FROM {TRANSACTIONS} WHERE amount IS NOT NULL GROUP BY merchant"
    amounts_by_merchant = dict(run_duckdb_query(tables, amounts_sql))
    estimates = collect_sorted_rows(
        monitoring.approx_merchant_amount_quantiles(spark, tables)
    )
    assert len(estimates) == len(amounts_by_merchant)
    for merchant, count, *quantiles in estimates:
        amounts = amounts_by_merchant[merchant]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.005) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.005) * count
            )


def test_heavy_hitters(spark, tables):
    ((total,),) = run_duckdb_query(tables, "SELECT count(*) FROM card_transactions")
    unpivot_sql = "(UNPIVOT card_transactions ON merchant, user_id, device_id INTO NAME kind VALUE value)"
    count_rows = run_duckdb_query(
        tables, f"SELECT kind, value, count(*) FROM {unpivot_sql} GROUP BY ALL"
    )
    exact_counts = {(kind, value): n for kind, value, n in count_rows}
    estimated_counts = {
        (kind, value): n
        for kind, value, n in collect_sorted_rows(
            monitoring.approx_heavy_hitters(spark, tables)
        )
    }
    assert {key for key, n in exact_counts.items() if n > 0.002 * total} <= set(
        estimated_counts
    )
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.001 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    key_col = when(id_col % 490 == 0, "just over").when(
        id_col % 1100 == 1, "just under"
    )
    df = spark.range(1_000_000, numPartitions=3).select(
        key_col.otherwise(id_col.cast("string")).alias("key")
    )
    ((_, heavy_hitter, estimate),) = collect_sorted_rows(
        sketches.find_heavy_hitters(df, ["key"])
    )
    assert heavy_hitter == "just over" and estimate == pytest.approx(
        1_000_000 / 490, abs=500
    )


def test_bloom_filter_has_no_false_negatives(spark, tables):
    ledger_ids = {
        key
        for (key,) in run_duckdb_query(
            tables, "SELECT transaction_id FROM ledger_entries"
        )
    }
    probe_results = collect_sorted_rows(
        monitoring.approx_known_id_filter(spark, tables)
    )
    assert [row[:1] for row in probe_results] == run_duckdb_query(
        tables, f"SELECT transaction_id FROM {TRANSACTIONS} ORDER BY 1"
    )
    assert all(
        might_contain for key, might_contain in probe_results if key in ledger_ids
    )
    non_member_results = [
        might_contain for key, might_contain in probe_results if key not in ledger_ids
    ]
    assert sum(non_member_results) <= max(10, 0.01 * len(non_member_results))


def test_bloom_filter_is_compact_with_few_false_positives(spark, target):
    ids_df = spark.range(400_000).select("id", col("id").cast("string").alias("key"))
    bloom_filter_df = write_table(
        sketches.build_bloom_filter(ids_df.filter("id < 200000"), "key"), target
    )
    assert sum(file.stat().st_size for file in Path(target).iterdir()) < 3 * 200_000
    assert (
        200_000
        <= sketches.probe_bloom_filter(ids_df, "key", bloom_filter_df, "maybe")
        .filter("maybe")
        .count()
        < 200_500
    )


def test_audit_sample_matches_tier_rates_and_ignores_row_order(spark, tables):
    sample = collect_sorted_rows(monitoring.tier_audit_sample(spark, tables))
    for tier, size in run_duckdb_query(
        tables,
        f"SELECT tier, count(*) FROM {TRANSACTIONS} WHERE tier NOTNULL GROUP BY 1",
    ):
        weights = [row[3] for row in sample if row[1] == tier]
        expected = size / AUDIT_SAMPLE_ONE_IN[tier]
        assert set(weights) <= {AUDIT_SAMPLE_ONE_IN[tier]}
        assert abs(len(weights) - expected) <= 1 + 4 * math.sqrt(expected)
    shuffled_df = read_table(spark, tables, "card_transactions").orderBy(rand(1))
    assert (
        collect_sorted_rows(
            draw_audit_sample(
                get_latest_transactions(shuffled_df, "amount", "merchant")
            )
        )
        == sample
    )
