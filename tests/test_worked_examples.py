"""Query tests on small synthetic tables with hand-computed expected results, mostly covering boundary conditions."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from riskframe.queries import (
    checks,
    files,
    merchants,
    models,
    monitoring,
    network,
    quality,
    users,
)
from tests.support import add_input_file, collect_sorted_rows

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12)
DAY = 86_400


def timestamp_at(seconds):
    return NOON + timedelta(seconds=seconds)


def make_payment(row_id, seconds=0, **overrides):
    defaults = {
        "batch_id": 1,
        "transaction_id": f"T{row_id}",
        "user_id": "U",
        "amount": 100,
        "merchant": "M",
    }
    return {
        "message_id": row_id,
        **defaults,
        "txn_time": str(timestamp_at(seconds)),
        "received_at": timestamp_at(seconds),
        **overrides,
    }


def make_ledger_entry(row_id, **overrides):
    defaults = {
        "transaction_id": f"T{row_id}",
        "user_id": "U",
        "amount": Decimal(100),
        "status": "approved",
    }
    return {"entry_id": row_id, **defaults, "booked_at": NOON, **overrides}


def make_fraud_labels(fraud_ids, legitimate_ids=(), seconds=0):
    return [
        (f"T{row_id}", row_id in fraud_ids, timestamp_at(seconds))
        for row_id in (*fraud_ids, *legitimate_ids)
    ]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(query, *columns, options=None, **tables):
        input_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            add_input_file(input_dir, name, rows)
        return collect_sorted_rows(
            query(spark, str(input_dir), **options or {}), *columns
        )

    return run_query


def test_velocity_lookback_is_600_seconds_inclusive(run):
    payments = [
        make_payment(1),
        make_payment(1),
        make_payment(2, amount=None),
        make_payment(3, 1),
        make_payment(4, 600),
        make_payment(5, 601),
        make_payment(6, 600, user_id="u"),
    ]
    columns = "transaction_id", "recent_count", "recent_amount", "velocity_flag"
    assert run(checks.user_velocity_check, *columns, card_transactions=payments) == [
        ("T1", 2, 100, False),
        ("T2", 2, 100, False),
        ("T3", 3, 200, False),
        ("T4", 4, 300, True),
        ("T5", 3, 300, False),
        ("T6", 1, 100, False),
    ]


def test_location_jump_flags_country_change_within_one_hour_inclusive(run):
    locations = [
        (0, "de"),
        (10, None),
        (3600, "FR"),
        (3601, "fr"),
        (7202, "US"),
        (7202, "JP"),
    ]
    payments = [
        make_payment(row_id, seconds, country=country)
        for row_id, (seconds, country) in enumerate(locations)
    ]
    assert run(checks.location_jump_check, card_transactions=payments) == [
        ("T2", "U", "T0", "DE", "FR", 3600),
        ("T5", "U", "T4", "US", "JP", 0),
    ]


def test_repeat_charge_window_is_one_minute_inclusive(run):
    payments = [
        make_payment(1),
        make_payment(2, 60),
        make_payment(3, 121),
        make_payment(4, 121, transaction_id="T3"),
        make_payment(5, amount=0),
        make_payment(6, amount=0),
    ]
    assert run(checks.repeat_charge_check, card_transactions=payments) == [
        ("T2", "T1", "U", "M", 100, 60)
    ]


def test_split_payment_total_must_exceed_5000(run):
    amounts = {"exact": (2500, 2500), "over": (5000, 1), "one large": (5001, 1)}
    payments = [
        make_payment(
            10 * len(merchant) + n,
            90 * n,
            merchant=merchant,
            amount=amounts[merchant][n],
        )
        for merchant in amounts
        for n in (0, 1)
    ]
    assert run(checks.split_payment_check, card_transactions=payments) == [
        ("U", "over", MONDAY, 2, 5001, 5000, 90)
    ]


def test_amount_outlier_requires_z_score_above_three(run):
    # The baseline amounts have a mean of 10 and a sample standard deviation of 2.
    baseline = [8, 8, 10, 12, 12]
    amounts_by_user = {
        "at": [*baseline, 16],
        "over": [*baseline, 17],
        "steady": [5] * 5 + [99],
        "new": [1, 2, 99],
    }
    payments = [
        make_payment(10 * len(user) + n, n, user_id=user, amount=amount)
        for user, amounts in amounts_by_user.items()
        for n, amount in enumerate(amounts)
    ]
    assert run(checks.amount_outlier_check, card_transactions=payments) == [
        ("T45", "over", 17, 5, 10.0, 3.5)
    ]


def test_device_burst_requires_three_users_in_hourly_tumbling_window(run):
    events = [("A", 0), ("A", 5), ("B", 9), ("C", 3599), ("D", 3600), ("A", 3601)]
    payments = [
        make_payment(row_id, seconds, user_id=user, device_id="D")
        for row_id, (user, seconds) in enumerate(events)
    ]
    assert run(checks.device_burst_check, card_transactions=payments) == [
        ("D", NOON, 3, 4, 400)
    ]


def test_expected_fraud_counts_distinct_transactions_of_registered_merchants(run):
    entries = [
        make_ledger_entry(n, transaction_id=txn_id, merchant_id="1")
        for n, txn_id in enumerate(["A", "A", "B", "C", None])
    ]
    entries.append(make_ledger_entry(9, merchant_id="unregistered"))
    merchant_rows = [("1", "M", None, None), ("2", "N", None, None)]
    assert run(
        merchants.merchant_expected_fraud_job,
        merchants=merchant_rows,
        ledger_entries=entries,
    ) == [
        (False, "1", 3, Decimal("0.15")),
        (False, "2", 0, 0),
        (True, None, 3, Decimal("0.15")),
    ]


def test_blacklist_includes_ban_start_and_uses_earliest_ban_for_duplicate_names(run):
    merchant_rows = [
        ("1", "M", None, timestamp_at(5)),
        ("3", "M", None, NOON),
        ("2", "M", None, NOON),
        ("0", "M", None, None),
    ]
    payments = [
        make_payment(1, -1),
        make_payment(2),
        make_payment(3, merchant="m"),
        make_payment(4, merchant="Shell"),
    ]
    hits = run(
        merchants.blacklist_table_hits,
        card_transactions=payments,
        merchants=merchant_rows,
    )
    assert hits == [("T2", "2", 100, NOON, NOON)]


def test_scorecard_uses_exact_median_and_excludes_score_of_40_from_high_risk(run):
    payments = [
        make_payment(n, amount=amount, user_id=f"U{n % 2}")
        for n, amount in enumerate([1, 2, 3500, 3501, None])
    ]
    tables = {
        "merchants": [("1", "M", None, None), ("2", "N", None, None)],
        "fraud_labels": make_fraud_labels([0], [1, 2, 3]),
    }
    assert run(
        merchants.merchant_risk_scorecard, card_transactions=payments, **tables
    ) == [
        ("1", 5, 2, 7004, 1751.0, 1, 4, 1, 0.25),
        ("2", 0, 0, 0, None, 0, 0, 0, None),
    ]


def test_cube_distinguishes_null_values_from_subtotals(run):
    payments = [
        make_payment(1, amount=4500),
        make_payment(2, amount=None, merchant="unknown"),
    ]
    cube = run(
        merchants.tier_dashboard_cube,
        card_transactions=payments,
        merchants=[("1", "M", "food", None)],
    )
    assert len(cube) == 14
    assert [row for row in cube if row[0] >= 5] == [
        (5, None, None, None, 1, 0, 1),
        (5, None, "food", None, 1, 4500, 1),
        (6, None, None, None, 1, 0, 1),
        (6, None, None, "MEDIUM", 1, 4500, 1),
        (7, None, None, None, 2, 4500, 1),
    ]


def test_volume_spike_must_exceed_three_times_prior_week_daily_average(run):
    volumes = [
        ("at", 0, 14),
        ("at", 7, 6),
        ("over", 0, 14),
        ("over", 7, 7),
        ("few", 7, 3),
        ("early", 6, 9),
    ]
    events = [(merchant, day) for merchant, day, count in volumes for _ in range(count)]
    payments = [
        make_payment(row_id, day * DAY, merchant=merchant)
        for row_id, (merchant, day) in enumerate(events)
    ]
    assert run(merchants.merchant_volume_spikes, card_transactions=payments) == [
        ("over", date(2025, 3, 10), 7, 14)
    ]


def test_as_of_fraud_rate_uses_only_labels_strictly_before_arrival(run):
    payments = [make_payment(1), make_payment(2, 10), make_payment(3, 11)]
    labels = make_fraud_labels([1, 99], [2], seconds=10)
    assert run(
        merchants.merchant_fraud_rate_as_of,
        card_transactions=payments,
        fraud_labels=labels,
    ) == [
        ("T1", "M", 0, 0, 0.05),
        ("T2", "M", 0, 0, 0.05),
        ("T3", "M", 2, 1, 0.5),
    ]


def test_common_point_of_purchase_looks_back_two_weeks_from_first_fraud(run):
    payments = [
        make_payment(1, user_id="A"),
        make_payment(2, -1, user_id="A", merchant="N"),
        make_payment(3, user_id="B"),
        make_payment(4, user_id="C"),
    ]
    other_payments = [
        make_payment(5, user_id="D", merchant="N"),
        make_payment(6, 14 * DAY, user_id="A"),
        make_payment(7, 7 * DAY, user_id="B"),
    ]
    assert run(
        merchants.common_point_of_purchase,
        card_transactions=payments + other_payments,
        fraud_labels=make_fraud_labels([6]),
    ) == [
        ("M", MONDAY, 3, 1, pytest.approx(4 / 3)),
        ("M", date(2025, 3, 10), 1, 0, None),
        ("N", MONDAY, 2, 0, 0.0),
    ]


@pytest.mark.parametrize("names_per_block", [1, 1000])
def test_unregistered_names_are_fuzzy_matched_to_nearest_merchant(run, names_per_block):
    names = ["Café", " CAFÉ ", " CAFÉ ", "cafe", "Sh😀l", "", None, "Shell station"]
    tables = {
        "card_transactions": [
            make_payment(row_id, merchant=name) for row_id, name in enumerate(names)
        ],
        "merchants": [
            ("3", "Café", None, None),
            ("20", "Cafo", None, None),
            ("4", "Shell", None, None),
        ],
    }
    assert run(
        merchants.merchant_name_matching,
        options={"names_per_block": names_per_block},
        **tables,
    ) == [
        ("", 1, "20", 4, False),
        (" CAFÉ ", 2, "3", 0, True),
        ("Shell station", 1, "4", 8, False),
        ("Sh😀l", 1, "4", 2, True),
        ("cafe", 1, "20", 1, True),
    ]


def test_empty_merchants_table_leaves_names_unmatched(run):
    matches = run(
        merchants.merchant_name_matching,
        card_transactions=[make_payment(1)],
        merchants=[],
    )
    assert matches == [("M", 1, None, None, False)]


def test_backtest_counts_unlabelled_payments_only_for_velocity(run):
    payments = [
        make_payment(1, amount=5000),
        make_payment(2, amount=4500),
        make_payment(3, amount=3500),
        make_payment(4),
        make_payment(5, merchant="Shell"),
    ]
    assert run(
        monitoring.rule_backtest,
        card_transactions=payments,
        fraud_labels=make_fraud_labels([1, 5], [2, 3]),
    ) == [
        ("blacklist", 1, 0, 1, 2, 1.0, 0.5),
        ("final_flag", 2, 2, 0, 0, 0.5, 1.0),
        ("high_risk", 1, 1, 1, 1, 0.5, 0.5),
        ("high_tier", 1, 0, 1, 2, 1.0, 0.5),
        ("over_threshold", 0, 0, 2, 2, None, 0.0),
        ("velocity", 1, 2, 1, 0, 1 / 3, 0.5),
    ]


def test_threshold_sweep_alerts_strictly_above_each_cutoff(run):
    payments = [
        make_payment(1, amount=100),
        make_payment(2, amount=600),
        make_payment(3, amount=100, merchant="Apple"),
        make_payment(4, amount=601),
    ]
    assert run(
        monitoring.score_threshold_sweep,
        card_transactions=payments,
        fraud_labels=make_fraud_labels([1, 2], [3, 4]),
    ) == [
        (Decimal("6.00"), 3, 1, 600, 1 / 3, 0.5),
        (Decimal("11.00"), 1, 0, 0, 0.0, 0.0),
        (Decimal("11.01"), 0, 0, 0, None, 0.0),
    ]


def test_drift_detects_score_crossing_bin_boundary(run):
    # The proportions of two bins, 1.5 / 6.5 and 0.5 / 6.5, swap between the weeks.
    assert run(
        monitoring.weekly_score_drift,
        card_transactions=[
            make_payment(1, amount=499),
            make_payment(2, 7 * DAY, amount=500),
        ],
    ) == [
        (MONDAY, 1, 0.0),
        (date(2025, 3, 10), 1, pytest.approx(2 * math.log(3) / 6.5)),
    ]


def test_retries_are_counted_until_first_success(run):
    attempts = [
        ("a", 200),
        ("a", 500),
        ("b", None),
        ("b", 503),
        ("b", 200),
        ("b", 200),
        ("c", 404),
    ]
    responses = [
        (row_id, "/users", url, status, "", NOON)
        for row_id, (url, status) in enumerate(attempts)
    ]
    assert run(
        monitoring.api_retry_yield, "retries", "urls", api_responses=responses
    ) == [(None, 1), (0, 1), (2, 1)]


def test_latency_is_measured_from_first_arrival_with_inclusive_upper_bounds(run):
    payments = [
        make_payment(1),
        make_payment(2),
        make_payment(3),
        make_payment(4, 50, transaction_id="T2"),
    ]
    check_rows = [
        (delay, txn_id, "amount", "pass", timestamp_at(delay))
        for txn_id, delay in [("T1", 30), ("T1", 99), ("T2", 61)]
    ]
    latency = run(
        monitoring.check_answer_latency,
        card_transactions=payments,
        check_results=check_rows,
    )
    assert latency == [("amount", 2, 1, 1, 2, 2, 2)]
    labels = make_fraud_labels([1], [3], seconds=DAY) + make_fraud_labels(
        [2], seconds=7 * DAY + 1
    )
    maturity = run(
        monitoring.fraud_verdict_maturity,
        card_transactions=payments,
        fraud_labels=labels,
    )
    assert maturity == [(MONDAY, 3, 2, 1, 1, 2, 2)]


def test_metrics_report_formats_ratios_to_two_decimal_places(run):
    tables = {
        "card_transactions": [
            make_payment(1),
            make_payment(1),
            make_payment(2),
            make_payment(3),
        ],
        "check_results": [
            (1, "T1", "amount", "fail", NOON),
            (2, "T1", "location", "fail", NOON),
        ],
        "user_risk_store": [
            {"id": n, "user_id": str(n), "activity_count": n} for n in range(3)
        ],
    }
    expected_lines = [
        "Total Transactions: 3",
        "Fraud Rate: 33.33%",
        "Active Users: 2",
        "Transactions per User: 1.50",
    ]
    assert run(monitoring.source_metrics_report, **tables) == list(
        enumerate(expected_lines, 1)
    )


def test_column_profile_excludes_nulls_from_value_statistics(run):
    entries = [
        make_ledger_entry(n, user_id=user)
        for n, user in enumerate([None, None, None, "", "😀é", "😀é"])
    ]
    profile = {
        name: stats
        for name, *stats in run(quality.ledger_column_profile, ledger_entries=entries)
    }
    assert profile["user_id"] == [3, 2, 2, 1, 2]
    assert profile["merchant_id"] == [6, 0, 0, 0, None]
    assert profile["amount"] == [0, 1, 6, None, None]


def test_risk_propagates_between_two_users_sharing_a_device(run):
    payments = [
        make_payment(n, user_id=user, device_id=device)
        for n, (user, device) in enumerate(["AX", "BX", "CY"])
    ]
    assert run(
        network.fraud_risk_propagation,
        card_transactions=payments,
        fraud_labels=make_fraud_labels([0]),
    ) == [
        ("A", True, 0.75),
        ("B", False, 0.25),
        ("C", False, 0.0),
    ]


def test_calibration_pools_scores_that_violate_monotonicity(run):
    entries = [
        make_ledger_entry(n, risk_score=Decimal(score))
        for n, score in enumerate(["0", "0.2", "0.5", "0.5", "1", "1.01"])
    ]
    assert run(
        models.risk_score_calibration,
        ledger_entries=entries,
        fraud_labels=make_fraud_labels([1, 4], [0, 2, 3, 5]),
    ) == [
        (0, 1, 0, 0.0),
        (Decimal("0.2"), 1, 1, pytest.approx(1 / 3)),
        (Decimal("0.5"), 2, 0, pytest.approx(1 / 3)),
        (1, 1, 1, 1.0),
    ]


def test_employee_history_adds_version_only_on_change(run):
    records = ["1,Other Co,Ann,,2", '1,Co,Ann,"",2', "1,Co,Ann,x,many", "1,Co,Ann,,2"]
    downloads = [
        (row_id, NOON, f"header\n{record}\n") for row_id, record in enumerate(records)
    ]
    assert run(
        files.employee_change_history,
        employee_files=downloads,
        employees=[(1, "Co", "Ann", None, 2)],
    ) == [
        (1, 1, "Ann", None, 2, None, 1),
        (1, 2, "Ann", "", 2, 1, 3),
        (1, 3, "Ann", None, 2, 3, None),
    ]


def test_products_with_equal_revenue_share_a_rank(run):
    sales = [
        ("a", 2**30, 4),
        ("b", 2**30, 5),
        ("b", 2**30, -1),
        (" ", 5, None),
        ("", 1, 1),
        ("c", None, 1),
    ]
    assert run(
        files.product_revenue_ranking, product_sales=[(1, *sale) for sale in sales]
    ) == [
        (" ", 1, 0, 0, 3, 0.0),
        ("a", 1, 4, 2**32, 1, 0.5),
        ("b", 2, 4, 2**32, 1, 0.5),
    ]


def test_layout_audit_ignores_line_endings_and_uses_last_amount_column(run):
    csv_contents = ['amount,"a,b",amount\r\n1', 'amount,"a,b",amount', "Amount\n", ""]
    file_rows = [
        (row_id, "a.csv", timestamp_at(row_id), content)
        for row_id, content in enumerate(csv_contents)
    ]
    assert run(files.landing_layout_audit, landing_files=file_rows) == [
        ("", 1, 0, None, timestamp_at(3), timestamp_at(3)),
        ("Amount", 1, 1, None, timestamp_at(2), timestamp_at(2)),
        ('amount,"a,b",amount', 2, 3, 3, timestamp_at(0), timestamp_at(1)),
    ]


def test_status_transitions_count_each_user_once_regardless_of_score(run):
    body = '[{"id": 1, "behavioralRisk": 0.1}, {"id": 1, "behavioralRisk": 0.5}, {"id": 2, "behavioralRisk": -1e9}]'
    existing_users = [
        (1, "API_USER_1", "approved"),
        (2, "API_USER_1", "blocked"),
        (3, "API_USER_3", None),
    ]
    store_rows = [dict(zip(["id", "user_id", "status"], row)) for row in existing_users]
    responses = [(1, "/users", "", 200, body, NOON)]
    assert run(
        users.user_status_transitions,
        api_responses=responses,
        user_risk_store=store_rows,
    ) == [
        ("both", "approved", "flagged", 1),
        ("new_only", None, "approved", 1),
        ("stored_only", None, None, 1),
    ]


def test_status_report_rounds_half_up_and_pads_fields(run):
    scores = [
        (1, "flagged", Decimal("0.50")),
        (2, "flagged", Decimal("0.51")),
        (3, None, None),
    ]
    store_rows = [
        {"id": n, "user_id": str(n), "status": status, "risk_score": score}
        for n, status, score in scores
    ]
    assert run(
        users.user_status_report, "is_total", "line", user_risk_store=store_rows
    ) == [
        (False, None),
        (False, "FLAGGED    | Count:   2 | Avg: 0.51 | Range: 0.50-0.51"),
        (True, "TOTAL USERS: 3 | AVERAGE RISK: 0.51"),
    ]
