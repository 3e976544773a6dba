"""Tests for the models: holdout accuracy, data leakage, and handling of edge-case or empty input."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskframe.functions.times import time_literal
from riskframe.models.anomalies import anomaly_scores
from riskframe.models.features import SIGNALS, build_message_features
from riskframe.models.forecast import volume_forecast
from riskframe.models.fraud import run_fraud_model
from riskframe.models.segments import run_spend_segments
from riskframe.queries import models
from riskframe.queries.common_sql import MESSAGES, TRANSACTIONS
from riskframe.sources.tables import read_table, read_tables
from tests.support import (
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
    read_parquet_rows,
)

CUTOFF = datetime(2025, 4, 7)


def make_message(message_id, received_at, **overrides):
    defaults = {
        "transaction_id": f"T{message_id}",
        "user_id": "U",
        "amount": 100,
        "device_id": "D",
        "country": "DE",
    }
    return {
        "message_id": message_id,
        "received_at": received_at,
        **defaults,
        **overrides,
    }


def area_under_roc(scores, labels):
    labeled_pdf = pd.DataFrame(
        [(score, labels[key]) for key, score in scores.items() if key in labels]
    )
    n_pos = labeled_pdf[1].sum()
    n_neg = (~labeled_pdf[1]).sum()
    return (labeled_pdf[0].rank()[labeled_pdf[1]].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def verdicts(data_dir):
    return dict(
        run_duckdb_query(data_dir, "SELECT transaction_id, is_fraud FROM fraud_labels")
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Run the fraud model once and return its output directory and scores."""
    target = str(tmp_path_factory.mktemp("fraud"))
    return target, dict(
        collect_sorted_rows(models.fraud_probability_model(spark, data_dir, target))
    )


def test_fraud_model_beats_amount_baseline_on_holdout(
    spark, data_dir, verdicts, trained
):
    target, scores = trained
    holdout_sql = f"SELECT transaction_id, coalesce(amount, 0) FROM {TRANSACTIONS} WHERE received_at >= '{CUTOFF}'"
    amounts = dict(run_duckdb_query(data_dir, holdout_sql))
    auc = area_under_roc(scores, verdicts)
    assert scores.keys() == amounts.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert auc >= 0.75 and auc > area_under_roc(amounts, verdicts)
    assert read_parquet_rows(spark, f"{target}/quality", "area_under_roc") == [
        (pytest.approx(auc, abs=0.01),)
    ]


def test_labels_after_cutoff_do_not_leak_into_fraud_model(
    spark, data_dir, trained, target
):
    feed, labels, merchants = read_tables(
        spark, data_dir, "card_transactions", "fraud_labels", "merchants"
    )
    flipped_labels = labels.withColumn(
        "is_fraud", col("is_fraud") != (col("decided_at") >= time_literal(CUTOFF))
    )
    assert dict(
        collect_sorted_rows(
            run_fraud_model(feed, flipped_labels, merchants, target, CUTOFF)
        )
    ) == pytest.approx(trained[1])


def test_saved_fraud_model_scores_without_labels(spark, data_dir, trained, target):
    feed, labels, merchants = read_tables(
        spark, data_dir, "card_transactions", "fraud_labels", "merchants"
    )
    scores = run_fraud_model(
        feed,
        labels.limit(0),
        merchants,
        target,
        CUTOFF,
        stored_model=f"{trained[0]}/model",
    )
    assert dict(collect_sorted_rows(scores)) == pytest.approx(trained[1])


def test_fraud_model_falls_back_to_default_rate_without_labels(
    spark, awkward_dir, target
):
    feed, labels, merchants = read_tables(
        spark, awkward_dir, "card_transactions", "fraud_labels", "merchants"
    )
    scores = run_fraud_model(feed, labels.limit(0), merchants, target, CUTOFF)
    assert collect_sorted_rows(scores.select("fraud_probability").distinct()) == [
        (pytest.approx(0.05),)
    ]


def test_features_match_hand_computed_values(spark):
    timestamps = [CUTOFF + timedelta(seconds=seconds) for seconds in (9, 10, 10)]
    rows = [
        *[make_message(1, CUTOFF)] * 2,
        make_message(2, timestamps[0], amount=400, country="de"),
        make_message(3, timestamps[1], amount=-5, country="FR", device_id=None),
        make_message(4, timestamps[2], amount=200),
        make_message(5, timestamps[2], user_id=None),
    ]
    expected = [
        (1, np.log(100), None, None, None, None, None),
        (2, np.log(400), np.log(4), np.log(10), 1 / (1 + 9 / 86_400), 0, 0),
        (3, None, None, np.log(2), 2 / (1 + 10 / 86_400), 2 / 3, None),
        (4, np.log(200), 0, 0, 3 / (1 + 10 / 86_400), 1 / 4, 1 / 4),
        (5, np.log(100), None, None, None, None, None),
    ]
    features = build_message_features(make_df(spark, "card_transactions", rows))
    assert collect_sorted_rows(features, "message_id", *SIGNALS) == [
        pytest.approx(row) for row in expected
    ]


def test_features_do_not_depend_on_later_messages(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "card_transactions")
    before_cutoff = col("received_at") < time_literal(CUTOFF)
    actual_df = build_message_features(feed).where(before_cutoff)
    expected_df = build_message_features(feed.where(before_cutoff))
    for actual, expected in zip(
        collect_sorted_rows(actual_df), collect_sorted_rows(expected_df), strict=True
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], abs=1e-9
        )


def test_injected_anomaly_ranks_first_and_row_with_nulls_is_scored(spark):
    normal_rows = [
        make_message(day, CUTOFF + timedelta(day, hours=12), amount=100 + day % 7)
        for day in range(60)
    ]
    anomaly = make_message(
        98,
        CUTOFF + timedelta(40, hours=3),
        amount=90_000,
        country="BR",
        device_id="other",
    )
    null_row = {
        "message_id": 99,
        "transaction_id": "empty",
        "received_at": CUTOFF + timedelta(hours=12),
    }
    scores = anomaly_scores(
        make_df(spark, "card_transactions", [*normal_rows, anomaly, anomaly, null_row])
    )
    ranked = collect_sorted_rows(scores, "anomaly_rank", "transaction_id")
    assert (ranked[0], ranked[-1]) == ((1, "T98"), (62, "empty"))


def test_anomaly_scores_are_ranked_and_predict_fraud(spark, data_dir, verdicts):
    ranked_df = models.transaction_anomaly_scores(spark, data_dir)
    ranks, keys, scores = zip(
        *collect_sorted_rows(
            ranked_df, "anomaly_rank", "transaction_id", "anomaly_score"
        )
    )
    assert sorted(zip(keys)) == run_duckdb_query(
        data_dir, f"SELECT transaction_id FROM {TRANSACTIONS} ORDER BY 1"
    )
    assert list(ranks) == list(range(1, len(ranks) + 1)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert area_under_roc(dict(zip(keys, scores)), verdicts) > 0.7


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_segments_are_compact(request, spark, target, tables):
    users = models.user_spend_segments(
        spark, request.getfixturevalue(tables), target
    ).toPandas()
    points = np.log(users[["transactions", "mean_amount"]].to_numpy())
    labels = users["segment"].to_numpy()
    centroids = np.array(
        read_parquet_rows(
            spark, f"{target}/centres", "segment", "log_transactions", "log_mean_amount"
        )
    )[:, 1:]
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        sq_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([5, 5, 5], [0, 0, 0]), ([1, 1000, 1000, 1001, 10**9], [0, 1, 1, 2, 3])],
)
def test_assigns_segments_with_few_distinct_points(spark, target, amounts, segments):
    rows = [
        {"message_id": n, "transaction_id": str(n), "user_id": str(n), "amount": a}
        for n, a in enumerate(amounts)
    ]
    segments_df = run_spend_segments(make_df(spark, "card_transactions", rows), target)
    assert [
        segment for _, segment in collect_sorted_rows(segments_df, "user_id", "segment")
    ] == segments


def test_forecast_captures_weekly_seasonality_and_trend_and_ignores_outlier(spark):
    monday = datetime(2025, 3, 3)

    def get_volume(day):
        return (20 + day // 7) * [2, 2, 2, 2, 3, 4, 0][day % 7]

    days = [day for day in range(35) for _ in range(get_volume(day))]
    payments = (
        [("Steady", day) for day in days]
        + [(None, day) for day in days]
        + [("Steady", 10)] * 2000
    )
    rows = [
        make_message(n, monday + timedelta(day), merchant=name)
        for n, (name, day) in enumerate(payments)
    ]
    merchants = make_df(
        spark, "merchants", [("M1", "Steady", None, None), ("M2", "New", None, None)]
    )
    feed = make_df(spark, "card_transactions", rows + rows[:500])
    forecast = collect_sorted_rows(
        volume_forecast(feed, merchants, date(2025, 4, 7), additive=True)
    )
    assert [row[2] for row in forecast] == pytest.approx(
        [get_volume(day) for day in range(35, 42)] + [0] * 7, rel=0.06
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data_dir):
    volume_sql = f"SELECT merchant_id, received_day, count(*) FROM {MESSAGES} JOIN merchants USING (merchant) GROUP BY ALL"
    volumes = {
        (merchant, day.toordinal()): n
        for merchant, day, n in run_duckdb_query(data_dir, volume_sql)
    }
    forecast = collect_sorted_rows(models.merchant_volume_forecast(spark, data_dir))
    actuals, lagged_actuals = (
        np.array(
            [
                volumes.get((merchant, day.toordinal() - lag_days), 0)
                for merchant, day, _, _ in forecast
            ]
        )
        for lag_days in (0, 7)
    )
    predicted, baseline = np.array([row[2:] for row in forecast]).T
    assert (baseline == lagged_actuals).all() and (predicted >= 0).all()
    assert np.abs(predicted - actuals).sum() <= 0.95 * np.abs(baseline - actuals).sum()

    feed, merchants = read_tables(spark, data_dir, "card_transactions", "merchants")
    history_df = feed.where(col("received_at") < time_literal(datetime(2025, 4, 21)))
    assert len(forecast) == 7 * merchants.count()
    assert (
        collect_sorted_rows(volume_forecast(history_df, merchants, date(2025, 4, 21)))
        == forecast
    )


@pytest.mark.parametrize(
    "query",
    [
        models.fraud_probability_model,
        models.user_spend_segments,
        models.merchant_volume_forecast,
        models.transaction_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
