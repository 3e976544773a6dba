"""Tests for reading incrementally updated tables from the catalog or a database. All test data is synthetic."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from riskframe.plans import files, quality, users
from tests.support import make_df, collect_sorted_rows

NOW = datetime(2025, 4, 28)
ROW_SCHEMA = "name STRING, kept INT, changed STRING"


@pytest.fixture
def name():
    return f"test_{uuid.uuid4().hex}.current"


@pytest.fixture
def plain_sql(spark, name):
    other_session = spark.newSession()
    return lambda columns: collect_sorted_rows(
        other_session.sql(f"SELECT {columns} FROM {name}")
    )


def make_transactions_df(spark, *versions):
    rows = [
        {"message_id": n, "transaction_id": key, "amount": amount}
        for n, (key, amount) in enumerate(versions)
    ]
    return make_df(spark, "card_transactions", rows)


def test_day_failing_quality_gate_on_rerun_is_removed_from_catalog_table(
    spark, target, name, plain_sql
):
    def run_gate(*entries):
        rows = [
            (n, str(n), "U", Decimal(n), None, Decimal(0), None, booked_at)
            for n, booked_at in entries
        ]
        quality.run_daily_quality_gate(
            make_df(spark, "ledger_entries", rows), target, name
        )
        return plain_sql("entry_id")

    assert run_gate((1, NOW), (2, None)) == [(1,), (2,)]
    assert run_gate((-1, NOW)) == [(2,)]
    assert run_gate((3, None)) == [(3,)]


def test_employee_and_user_risk_tables_are_registered_in_catalog(
    spark, target, name, plain_sql
):
    for leave_days in (1, 2):
        files_df = make_df(
            spark, "employee_files", [(1, NOW, f"h\n7,Co,Ann,,{leave_days}\n")]
        )
        files.run_employee_merge(files_df, f"{target}/staff", name=name)
    assert plain_sql("serial_number, leave_days") == [(7, 2)]
    responses_df = make_df(
        spark,
        "api_responses",
        [(1, "/users", "", 200, '[{"id": 1, "behavioralRisk": 0}]', NOW)],
    )
    for _ in range(2):
        users.run_user_risk_refresh(
            responses_df, f"{target}/users", NOW, name=f"{name}_users"
        )
    assert collect_sorted_rows(spark.table(f"{name}_users"), "user_id") == [
        ("API_USER_1",)
    ]
