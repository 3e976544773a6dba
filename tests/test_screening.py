"""Tests for the screening rules (boundary values and known examples) and the jobs that write their results."""

import csv
from datetime import datetime
from pathlib import Path

import pytest

from riskframe.operators import screening
from riskframe.operators.screening import ScreeningPolicy
from tests.support import make_df, collect_sorted_rows

# Amounts by merchant for a batch with known scores, flags and summaries.
EXAMPLE_BATCH = {
    "Walmart": [4634],
    "Target": [8358, 361, 1124, 4547, 8316],
    "BestBuy": [6350, 1577, 7595],
    "Shell": [9639, 5489, 3757],
    "Apple": [7174, 7356, 4149, 5212],
    "Starbucks": [3074, 5072, 4908, 5612],
}


def make_batch_df(spark, *payments, batch=1):
    """Build a single-batch DataFrame from (transaction_id, amount, merchant) tuples in message order."""
    common_fields = {"batch_id": batch, "received_at": datetime(2025, 3, 3)}
    rows = [
        dict(
            common_fields,
            message_id=100 * batch + n,
            transaction_id=key,
            amount=amount,
            merchant=merchant,
        )
        for n, (key, amount, merchant) in enumerate(payments)
    ]
    return make_df(spark, "card_transactions", rows)


@pytest.fixture
def worked_batch(spark):
    return make_batch_df(
        spark,
        *[
            (f"T{a}", a, merchant)
            for merchant, amounts in EXAMPLE_BATCH.items()
            for a in amounts
        ],
    )


def test_scores_and_tiers_at_thresholds(spark):
    expected = [
        (None, "Apple", None, None, None),
        (2000, "Target", 25.0, False, "LOW"),
        (2001, "apple", 25.01, False, "MEDIUM"),
        (3000, "Apple", 40.0, False, "MEDIUM"),
        (3001, "Amazon", 3001 / 100 + 10, True, "MEDIUM"),
        (3074, "Starbucks", 35.739999999999995, False, "MEDIUM"),
        (4500, None, 50.0, True, "MEDIUM"),
        (4501, "Target", 50.01, True, "HIGH"),
    ]
    payments = make_df(
        spark, "amount INT, merchant STRING", [row[:2] for row in expected]
    )
    assert collect_sorted_rows(screening.with_scores(payments)) == expected


def test_routes_and_alerts_at_thresholds(spark):
    expected = [
        (None, None, None),
        (-1, "auto_approve", False),
        (999, "auto_approve", False),
        (1000, "manual_review", False),
        (5000, "manual_review", False),
        (5001, "manual_review", True),
        (9999, "manual_review", True),
        (10000, "enhanced_verification", True),
    ]
    payments = make_df(spark, "amount INT", [row[:1] for row in expected])
    assert (
        collect_sorted_rows(screening.with_fraud_flag(screening.with_route(payments)))
        == expected
    )


def test_velocity_is_counted_per_batch_unless_overridden(spark):
    payments = make_df(
        spark,
        "batch_id INT, merchant STRING",
        [(1, None)] * 4 + [(1, "A")] * 3 + [(2, "A")],
    )
    per_batch_df = screening.with_velocity_flag(payments).distinct()
    assert collect_sorted_rows(per_batch_df) == [
        (1, None, True),
        (1, "A", False),
        (2, "A", False),
    ]
    assert (
        collect_sorted_rows(
            screening.with_velocity_flag(payments, batch=()), "velocity_flag"
        )
        == [(True,)] * 8
    )


@pytest.mark.parametrize("changes", [{"blacklist": "Shell"}, {"medium_tier_above": 60}])
def test_invalid_policy_raises_value_error(changes):
    with pytest.raises(ValueError):
        ScreeningPolicy(**changes)
