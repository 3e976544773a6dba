"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, when

from riskframe.operators.behaviour import split_payments
from riskframe.operators.screening import with_velocity_flag
from riskframe.queries import (
    checks,
    merchants,
    merchants_sql,
    monitoring,
    quality,
    users,
)
from riskframe.session import temporary_settings
from riskframe.sources import csv_files
from riskframe.sources.tables import read_table
from tests.support import (
    add_input_file,
    assert_matches_sql,
    get_max_task_shuffle_rows,
    collect_task_metrics,
)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        checks.user_velocity_check,
        users.suspicious_users,
        merchants.merchant_risk_scorecard,
        merchants.merchant_fraud_rate_as_of,
        monitoring.source_metrics_job,
        monitoring.weekly_score_drift,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, awkward_dir, plan, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.quality_check_results,
        quality.ledger_constraint_violations,
        quality.ledger_column_profile,
    ],
)
def test_all_rules_share_one_scan(spark, data_dir, plan, query):
    assert plan(query(spark, data_dir)).count("FileScan") == 1


def test_text_is_parsed_once_without_shuffle(spark, data_dir, plan):
    assert (
        plan(users.post_counts_by_user(spark, data_dir)).count("regexp_replace(body")
        == 1
    )
    parsed_df = csv_files.parse_by_header(
        read_table(spark, data_dir, "landing_files"), "amount DOUBLE"
    )
    records_plan = plan(csv_files.explode_file_records(parsed_df).where("amount > 0"))
    assert (
        records_plan.count("regexp_extract_all(csv_text") == 1
        and "Exchange" not in records_plan
    )


def test_probing_large_id_filter_shuffles_ids_once(spark, data_dir, plan):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        probe_plan = plan(monitoring.approx_known_id_filter(spark, data_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", probe_plan) == [
        "block",
        "block",
    ]
    assert "partial_collect_set" in probe_plan


def test_velocity_flag_uses_skew_join_for_hot_merchant(spark, plan):
    merchant = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).cast("string")
    df = spark.range(60_000, numPartitions=8).select(
        md5(F.hex("id")).alias("key"), merchant.alias("merchant")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with temporary_settings(spark, skew_join_conf):
        flagged_df = with_velocity_flag(df, batch=())
        assert len(flagged_df.collect()) == 60_000
    assert "skew=true" in plan(flagged_df)


def test_cube_limits_shuffle_rows_per_task_on_large_input(spark, tmp_path):
    def make_payment(n):
        ids = {
            "transaction_id": f"T{n if n % 5 else 0}",
            "user_id": f"U{n if n % 3 else 0}",
        }
        day = datetime(2025, 3, 3 + n % 2)
        return {
            "message_id": n,
            **ids,
            "amount": n,
            "merchant": "M",
            "received_at": day,
        }

    def assert_cube_matches_sql():
        assert_matches_sql(
            merchants.tier_dashboard_cube(spark, str(tmp_path)),
            str(tmp_path),
            merchants_sql.TIER_CUBE,
        )

    add_input_file(tmp_path, "card_transactions", map(make_payment, range(24_000)))
    add_input_file(tmp_path, "merchants", [("1", "M", "food", None)])
    with temporary_settings(spark, {"spark.riskframe.rowsPerTask": "500"}):
        conf_before = spark.conf.getAll
        assert get_max_task_shuffle_rows(spark, assert_cube_matches_sql) <= 500
        assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("frequent_users", [[], ["U0", "", None]])
def test_cube_shuffles_each_payment_twice_and_counts_users_once_across_partitions(
    spark, tmp_path, frequent_users
):
    def make_payment(n):
        user_id = frequent_users[n % 3] if frequent_users and n % 5 < 2 else f"U{n}"
        values = {
            "amount": n if n % 7 else None,
            "merchant": ["M", "", None][n % 11 % 3],
        }
        ids = {"transaction_id": f"T{n}" if n % 100 else None, "user_id": user_id}
        return {
            "message_id": n,
            **ids,
            **values,
            "received_at": datetime(2025, 3, 3 + n % 2),
        }

    def assert_cube_matches_sql():
        assert_matches_sql(
            merchants.tier_dashboard_cube(spark, str(tmp_path)),
            str(tmp_path),
            merchants_sql.TIER_CUBE,
        )

    num_payments = 60_000
    add_input_file(
        tmp_path,
        "card_transactions",
        map(make_payment, [*range(num_payments), *range(50)]),
    )
    add_input_file(
        tmp_path,
        "merchants",
        [("1", "M", "food", None), ("2", "", None, None), ("3", None, "fuel", None)],
    )
    with temporary_settings(spark, {"spark.riskframe.rowsPerTask": "10000"}):
        task_metrics = collect_task_metrics(spark, assert_cube_matches_sql)
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 2.1 * num_payments
    )
