"""Tests for the data quality gates and the quarantine job."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from riskframe.operators import quality
from riskframe.plans import quality as jobs
from riskframe.sources.tables import read_table
from tests.support import make_df, collect_sorted_rows, read_parquet_rows

VALID_TRANSACTION = {
    "user_id": "USER1",
    "amount": Decimal(10),
    "risk_score": Decimal("0.5"),
    "status": "approved",
}

LABELED_TRANSACTIONS = [
    {"transaction_id": "TXN_VALID_1"},
    {"transaction_id": "TXN_VALID_1", "status": "pending"},
    {"transaction_id": "TXN_VALID_2", "status": None},
    {"transaction_id": "TXN_INVALID_1", "amount": Decimal(-500)},
    {"transaction_id": "TXN_NULL_1", "user_id": None, "risk_score": None},
    {"transaction_id": "TXN_RANGE_1", "risk_score": Decimal("1.5"), "user_id": None},
    {"transaction_id": None},
]


def make_ledger_entries_df(spark, overrides):
    rows = [
        {"entry_id": n, "transaction_id": f"T{n}", **VALID_TRANSACTION, **override}
        for n, override in enumerate(overrides)
    ]
    return make_df(spark, "ledger_entries", rows)


def test_failed_gate_alerts_and_blocks_downstream_processing(spark, target):
    downstream_dfs = []
    summary = jobs.run_quality_gate(
        make_ledger_entries_df(spark, LABELED_TRANSACTIONS),
        target,
        on_pass=downstream_dfs.append,
    )
    assert collect_sorted_rows(summary) == [
        (5, False, False, True, 5, 4, "quality_failed")
    ]
    assert read_parquet_rows(spark, f"{target}/alert", "issue_no", "issue") == [
        (1, "Found 2 transactions with NULL user_id"),
        (2, "Found 1 transactions with NULL risk_score"),
        (3, "Found 1 transactions with negative amounts"),
        (4, "Found 1 transactions with risk_score outside 0-1 range"),
    ]
    assert read_parquet_rows(spark, f"{target}/rejected", "entry_id", "reason") == [
        (6, "not_null: transaction_id")
    ]
    assert not downstream_dfs

    summary = jobs.run_quality_gate(
        make_ledger_entries_df(spark, LABELED_TRANSACTIONS[:3]),
        target,
        on_pass=downstream_dfs.append,
    )
    assert collect_sorted_rows(summary) == [
        (2, True, True, True, 0, 0, "quality_passed")
    ]
    assert read_parquet_rows(spark, f"{target}/alert") == []
    assert [df.count() for df in downstream_dfs] == [2]


@pytest.mark.parametrize(
    ("token", "expected"),
    [("VALID", (2, "quality_failed")), ("_VALID_", (1, "quality_passed"))],
)
def test_id_token_filter_matches_substrings(spark, token, expected):
    filtered_df = quality.filter_by_id_token(
        make_ledger_entries_df(spark, LABELED_TRANSACTIONS[2:]),
        include_bad_data=False,
        token=token,
    )
    assert collect_sorted_rows(
        quality.count_rule_violations(filtered_df), "row_count", "verdict"
    ) == [expected]


def test_supports_custom_rules(spark):
    rules = [
        *quality.QUALITY_RULES,
        quality.QualityRule(
            "undated", "timeliness", "undated entries", "booked_at IS NULL"
        ),
    ]
    counts = quality.count_rule_violations(
        make_ledger_entries_df(spark, [{}]), rules=rules
    )
    assert collect_sorted_rows(quality.build_issue_report(counts, rules)) == [
        (1, "timeliness", 1, "Found 1 undated entries")
    ]


def test_rerun_overwrites_only_reprocessed_days(spark, target):
    def make_entry(day, **overrides):
        return {"booked_at": datetime(2025, 3, day, 12), **overrides}

    jobs.run_daily_quality_gate(
        make_ledger_entries_df(
            spark,
            [
                make_entry(1),
                make_entry(2),
                make_entry(2),
                make_entry(3),
                make_entry(3, amount=None),
                {},
            ],
        ),
        target,
    )
    jobs.run_daily_quality_gate(
        make_ledger_entries_df(spark, [make_entry(2, amount=None), make_entry(3)]),
        target,
    )
    assert collect_sorted_rows(
        jobs.read_published_entries(spark, target), "booked_day"
    ) == [
        (None,),
        (date(2025, 3, 1),),
        (date(2025, 3, 3),),
    ]
    assert collect_sorted_rows(jobs.read_held_entries(spark, target), "booked_day") == [
        (date(2025, 3, 2),)
    ]
    verdicts = collect_sorted_rows(
        jobs.daily_verdict_table(spark, target).read(), "booked_day", "verdict"
    )
    assert [verdict == "quality_passed" for _, verdict in verdicts] == [
        True,
        True,
        False,
        True,
    ]


def test_each_entry_is_either_clean_or_quarantined(spark, awkward_dir, target):
    raw_df = read_table(spark, awkward_dir, "ledger_entries")
    quarantined_df = jobs.run_quarantine(raw_df, target)
    clean_df = spark.read.parquet(f"{target}/entries/outcome=clean")
    assert collect_sorted_rows(
        clean_df.unionByName(quarantined_df), *raw_df.columns
    ) == collect_sorted_rows(raw_df)
    assert collect_sorted_rows(quality.count_rule_violations(clean_df), "verdict") == [
        ("quality_passed",)
    ]
