"""Tests for user risk scoring, HTTP fetching and profile-based checks. All users and responses are synthetic."""

import io
import json
from datetime import datetime
from decimal import Decimal
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, repeat, sha2

from riskframe.operators import users
from riskframe.plans import checks as check_jobs
from riskframe.plans import users as jobs
from riskframe.queries.checks import check_outcome_job
from riskframe.queries.files import employee_merge_job
from riskframe.queries.users import user_risk_audit_upsert
from riskframe.queries.users_sql import UPSERTED_USERS
from riskframe.session import temporary_settings
from riskframe.sources import http
from riskframe.sources.http import Response
from riskframe.sources.responses import read_posts, read_user_details, read_users
from tests.support import (
    assert_matches_sql,
    make_failing_df,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
    read_parquet_rows,
    collect_task_metrics,
)

MONDAY = datetime(2025, 4, 28)
TUESDAY = datetime(2025, 4, 29)


def make_api_responses(spark, user_records, post_counts=None, *extra_user_bodies):
    """Build responses for a users page, a posts page with the given count per author, and any extra users pages."""
    posts = [
        {"userId": author}
        for author, count in (post_counts or {}).items()
        for _ in range(count)
    ]
    pages = [
        ("/users", json.dumps(user_records)),
        ("/posts", json.dumps(posts)),
        *[("/users", b) for b in extra_user_bodies],
    ]
    return make_df(
        spark,
        "api_responses",
        [
            (n, endpoint, endpoint, 200, body, MONDAY)
            for n, (endpoint, body) in enumerate(pages)
        ],
    )


def test_status_uses_unrounded_score(spark):
    user_records = [
        {"id": n, "behavioralRisk": risk}
        for n, risk in enumerate([0.4, 0, 0.197, 0.2, 0.4, None, -1e9])
    ]
    responses_df = make_api_responses(spark, user_records, {1: 9, 2: 9, 3: 9, 4: 30})
    assert collect_sorted_rows(
        users.build_risk_records(read_users(responses_df), read_posts(responses_df)),
        "user_id",
        "risk_score",
        "status",
    ) == [
        ("API_USER_0", Decimal("0.40"), "approved"),
        ("API_USER_1", Decimal("0.60"), "flagged"),
        ("API_USER_2", Decimal("0.80"), "flagged"),
        ("API_USER_3", Decimal("0.80"), "blocked"),
        ("API_USER_4", Decimal("0.99"), "blocked"),
        ("API_USER_6", None, "approved"),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    assert collect_sorted_rows(
        read_users(make_api_responses(spark, [], {}, '[{"id": 1, "id": 2}]')), "id"
    ) == [(2,)]


def test_read_users_parses_only_objects_in_valid_json_arrays(spark):
    mixed_body = r"""[1, "{\"id\": 9}", null, [{"id": 9}], {"\u0069d": 4, "name": "{\"_\\", "company": 1}, {"id": 5.0}]"""
    invalid_bodies = [
        '[{"id": 9}',
        '[{"id": 9}] x',
        '[{"id": 9}],[1]',
        '[{"id": 9},]',
        "[{'id': 9}]",
    ]
    invalid_bodies += [
        '[{"id": NaN}]',
        '{"id": 9}',
        r'[{"id": 9, "other": "\x"}]',
        "null",
    ]
    users_df = read_users(
        make_api_responses(spark, [], {}, mixed_body, *invalid_bodies)
    )
    assert collect_sorted_rows(users_df, "pos", "id", "name", "company_name") == [
        (4, 4, '{"_\\', None),
        (5, None, None, None),
    ]


def test_large_response_bodies_are_fully_parsed(spark):
    def make_response_df(endpoint, *parts):
        body = concat(
            *[
                repeat(lit(text), col("id").cast("int") + repeats)
                for text, repeats in parts
            ]
        )
        metadata_columns = {
            "endpoint": lit(endpoint),
            "http_status": lit(200),
            "response_id": col("id"),
        }
        return spark.range(1).withColumns({**metadata_columns, "body": body})

    long_name_parts = [('{"userId": 1, "name": "', 1), ("ab\\n", 7_000_000), ('"}', 1)]
    assert collect_sorted_rows(
        read_posts(
            make_response_df(
                "/posts", ("[", 1), *long_name_parts, (', {"userId": 2}]', 1)
            )
        )
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        read_user_details(make_response_df("/users/{id}", *long_name_parts)),
        length("name"),
    ) == [(21_000_000,)]
    post = json.dumps({"userId": 3, "body": "x" * 1000})
    posts_df = read_posts(
        make_response_df("/posts", ("[", 1), (f"{post},", 140_000), (f"{post}]", 1))
    )
    assert collect_sorted_rows(users.count_posts_by_author(posts_df)) == [(3, 140_001)]


def test_duplicate_new_user_keeps_last_record_on_refresh_and_first_on_upsert(
    spark, target
):
    responses_df = make_api_responses(
        spark,
        [
            {"id": 1, "email": email, "behavioralRisk": 0.9}
            for email in ("old@x", "new@x")
        ],
    )
    jobs.run_user_risk_refresh(responses_df, target, MONDAY)
    assert collect_sorted_rows(jobs.user_risk_table(spark, target).read(), "email") == [
        ("new@x",)
    ]
    assert read_parquet_rows(spark, f"{target}/top_users", "email") == [("new@x",)]
    assert collect_sorted_rows(
        jobs.run_user_risk_upsert(responses_df, f"{target}/upsert", MONDAY), "email"
    ) == [("old@x",)]


def test_upsert_quarantines_only_out_of_range_scores_and_duplicate_rows(spark, target):
    seed_df = make_df(
        spark,
        "user_risk_store",
        [{"id": n, "user_id": "API_USER_2", "status": str(n)} for n in (8, 7)],
    )
    responses_df = make_api_responses(
        spark,
        [{"id": 1, "behavioralRisk": -10.2}, {"id": 2, "behavioralRisk": -9.995}],
        {1: 9},
    )
    merged_df = jobs.run_user_risk_upsert(responses_df, target, MONDAY, seed_df)
    assert collect_sorted_rows(merged_df, "risk_score", "status") == [
        (None, "7"),
        (Decimal("-9.60"), "approved"),
    ]
    assert read_parquet_rows(spark, f"{target}/unstorable", "user_id", "reason") == [
        ("API_USER_2", "numeric_range: risk_score")
    ]
    assert read_parquet_rows(spark, f"{target}/surplus_rows", "id", "reason") == [
        (8, "unique: user_id")
    ]


def test_activity_screen_flags_users_with_at_least_eleven_posts(spark, target):
    responses_df = make_api_responses(
        spark,
        [{"id": 1}, {"id": 2, "name": "B"}, {}],
        {1: 10, 2: 11, None: 20, 9: 50},
        "[{",
        "",
    )
    assert collect_sorted_rows(
        jobs.run_activity_screen(responses_df, target, first=2)
    ) == [(3, 91, 2, 1)]
    assert read_parquet_rows(spark, f"{target}/suspects") == [
        (None, None, 0.99, "20 posts (high activity)"),
        (2, "B", 0.55, "11 posts (high activity)"),
    ]
    assert read_parquet_rows(spark, f"{target}/unreadable", "body") == [("[{",)]


def test_refresh_preserves_contact_data_and_replay_updates_only_timestamp(
    spark, target
):
    seed_df = make_df(
        spark, "user_risk_store", [{"id": 70, "user_id": "API_USER_1", "email": "old"}]
    )
    user_records = [
        {"id": 1, "email": "new", "behavioralRisk": 0.3},
        {"id": 2, "behavioralRisk": 0.1},
        {"id": 3},
    ]
    responses_df = make_api_responses(spark, user_records, {1: 9})
    table = jobs.user_risk_table(spark, target)

    report_df = jobs.run_user_risk_refresh(responses_df, target, MONDAY, seed_df)
    assert [row.status for row in report_df.collect()] == ["blocked", "approved"]
    updated_row, inserted_row = collect_sorted_rows(table.read())
    assert updated_row == (
        70,
        "API_USER_1",
        None,
        "old",
        9,
        Decimal("0.90"),
        "blocked",
        None,
        None,
        MONDAY,
    )
    assert inserted_row[1:] == (
        "API_USER_2",
        "unknown",
        "unknown",
        0,
        Decimal("0.10"),
        "approved",
        "Unknown",
        MONDAY,
        MONDAY,
    )
    assert read_parquet_rows(spark, f"{target}/skipped_users", "id") == [(3,)]
    assert read_parquet_rows(spark, f"{target}/top_users", "position", "user_id") == [
        (1, "API_USER_1")
    ]
    assert read_parquet_rows(spark, f"{target}/overall", "users", "avg_risk") == [
        (2, Decimal("0.50"))
    ]

    expected_rows = [(*row[:-1], TUESDAY) for row in (updated_row, inserted_row)]
    assert (
        collect_sorted_rows(
            jobs.run_user_risk_upsert(responses_df, target, TUESDAY, seed_df)
        )
        == expected_rows
    )
    folders_before = table.superseded_folders()
    assert (
        collect_sorted_rows(
            jobs.run_user_risk_upsert(
                make_api_responses(spark, []), target, MONDAY, seed_df
            )
        )
        == expected_rows
    )
    assert table.superseded_folders() == folders_before


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_upsert_matches_reference_sql_and_preserves_ids(request, spark, tables):
    input_dir = request.getfixturevalue(tables)
    merged_df = user_risk_audit_upsert(spark, input_dir)
    assert_matches_sql(merged_df.drop("id"), input_dir, UPSERTED_USERS)
    ids_by_user = dict(collect_sorted_rows(merged_df, "user_id", "id"))
    assert len(set(ids_by_user.values()) - {None}) == len(ids_by_user)
    assert set(
        run_duckdb_query(input_dir, "SELECT user_id, id FROM user_risk_store")
    ) <= set(ids_by_user.items())


def test_fetch_retries_alerts_and_resumes(spark, target):
    def flaky_transport(request, attempt):
        required_attempts = {"at once": 1, "third time": 3, "down": 4}[request["url"]]
        return (
            Response(200, "héllo")
            if attempt >= required_attempts
            else Response(503, "error page")
        )

    urls_df = make_df(
        spark,
        "url STRING",
        [("at once",), ("at once",), ("third time",), ("down",), (None,)],
    )
    successful_rows = [("at once", 1, True, 200, 5), ("third time", 3, True, 200, 5)]
    first_run_df = jobs.run_fetch(
        urls_df,
        target,
        flaky_transport,
        retry_delay_seconds=0,
        urls_per_instalment=2,
        tasks=2,
    )
    assert collect_sorted_rows(first_run_df) == sorted(
        [*successful_rows, ("down", 3, False, 503, None)]
    )
    assert read_parquet_rows(spark, f"{target}/alerts", "url") == [("down",)]

    second_run_df = jobs.run_fetch(
        urls_df, target, lambda request, attempt: Response(200, "up"), tasks=2
    )
    assert collect_sorted_rows(second_run_df) == sorted(
        [*successful_rows, ("down", 1, True, 200, 2)]
    )
    assert read_parquet_rows(spark, f"{target}/alerts") == []


def test_interrupted_fetch_preserves_completed_batches_and_raw_bytes(
    spark, target, monkeypatch
):
    def make_transport(body):
        return lambda request, attempt: Response(
            200, body, raw_body=b"caf\xe9" if body == "first run" else None
        )

    urls_df = spark.range(30).select(F.hex("id").alias("url"))
    table = jobs.fetch_table(spark, target)
    remaining_fetches = [http.fetch, http.fetch]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(jobs, "fetch", lambda *args: remaining_fetches.pop()(*args))
        jobs.run_fetch(
            urls_df,
            target,
            make_transport("first run"),
            urls_per_instalment=10,
            tasks=1,
        )
    committed_count = table.read().count()
    jobs.run_fetch(urls_df, target, make_transport("later"), tasks=1)
    assert 0 < committed_count < 30
    assert collect_sorted_rows(
        table.read().groupBy(http.raw_response_bytes()).count()
    ) == [(b"caf\xe9", committed_count), (b"later", 30 - committed_count)]


def test_fetch_distributes_each_batch_across_tasks(spark, target):
    def run_job():
        jobs.run_fetch(
            requests_df,
            target,
            lambda request, _: Response(200, request["form"]),
            urls_per_instalment=2000,
        )

    form = concat(*[sha2(F.hex(col("id") * 8 + part), 512) for part in range(8)])
    requests_df = spark.range(4000).select(F.hex("id").alias("url"), form.alias("form"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shuffle_read_bytes = [
            task["Shuffle Read Metrics"]["Local Bytes Read"]
            for task in collect_task_metrics(spark, run_job)
        ]
    batch_bytes = 2000 * 1024
    assert max(shuffle_read_bytes) < 0.7 * batch_bytes
    assert collect_sorted_rows(
        jobs.fetch_table(spark, target).read(), "url", "body"
    ) == collect_sorted_rows(requests_df)


def test_restarted_refresh_fetches_only_missing_pages_and_new_refresh_fetches_all(
    spark, target
):
    def refresh(now, risk, posts_status):
        def fake_transport(request, attempt):
            if request["endpoint"] == "/users":
                return Response(200, json.dumps([{"id": 1, "behavioralRisk": risk}]))
            return Response(posts_status, json.dumps([{"userId": 1}] * 3))

        requests_df = make_df(
            spark,
            "url STRING, endpoint STRING",
            [("u", "/users"), ("p", "/posts"), ("p", "/posts")],
        )
        merged_df = jobs.run_fetch_and_refresh(
            requests_df, target, now, transport=fake_transport, retries=0, tasks=1
        )
        return collect_sorted_rows(merged_df, "activity_count", "risk_score")

    assert refresh(MONDAY, 0.1, 503) == [(0, Decimal("0.10"))]
    assert read_parquet_rows(spark, f"{target}/fetches/*/alerts", "url") == [("p",)]
    assert refresh(MONDAY, 0.4, 200) == [(3, Decimal("0.30"))]
    assert refresh(TUESDAY, 0.4, 200) == [(3, Decimal("0.60"))]


@pytest.mark.parametrize("job", [check_outcome_job, employee_merge_job])
def test_missing_input_is_logged_as_failed_run(spark, tmp_path, target, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path), target)
    assert read_parquet_rows(spark, f"{target}/audit_log", "outcome") == [("failed",)]


@pytest.mark.parametrize(
    ("url", "outcome", "expected"),
    [
        ("https://service.example/users", "é".encode(), Response(200, "é")),
        (
            "https://service.example/users",
            b"caf\xe9",
            Response(200, "caf\ufffd", raw_body=b"caf\xe9"),
        ),
        (
            "https://service.example/users",
            HTTPError("", 429, "", Message(), None),
            Response(429),
        ),
        ("https://service.example/users", TimeoutError(), Response(None)),
        ("file:///some/local/file", b"never read", Response(None, final=True)),
    ],
)
def test_default_transport_converts_errors_to_responses(
    monkeypatch, url, outcome, expected
):
    def fake_urlopen(request_url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return addinfourl(io.BytesIO(outcome), Message(), request_url, 200)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert http.http_get({"url": url}, 1) == expected


def test_block_alerts_are_idempotent_and_list_failed_checks(spark, target):
    profiles_df = make_api_responses(
        spark,
        [
            {"id": 1, "address": {"country": "DE"}, "devices": ["D1"]},
            {"id": 2, "devices": []},
        ],
    )
    payments = [
        ("fine", "USER1", 5000, "D1", "de"),
        ("all", "USER1", 5001, "D2", "FR"),
        ("no devices", "USER2", None, "D1", "FR"),
        ("no profile", "USER3", 1, "D1", "FR"),
    ]
    schema = "message_id INT, transaction_id STRING, user_id STRING, amount INT, device_id STRING, country STRING"
    payments_df = make_df(
        spark, schema, [(n, *payment) for n, payment in enumerate(payments)]
    )
    for _ in range(2):
        check_jobs.run_block_and_alert(payments_df, profiles_df, target)
    assert collect_sorted_rows(
        check_jobs.block_alert_table(spark, target).read(),
        "transaction_id",
        "failed_checks",
    ) == [
        ("all", ["amount", "location", "device"]),
        ("no devices", ["device"]),
    ]
    assert read_parquet_rows(spark, f"{target}/blocked", "transaction_id") == [
        ("all",),
        ("no devices",),
    ]


def test_check_outcomes_are_split_into_reports_and_alerts_and_every_run_is_logged(
    spark, target
):
    check_rows = [
        ("A", "amount", "fail"),
        ("A", "amount", "pass"),
        ("A", "location", None),
        ("B", "velocity", "PASS"),
    ]
    results_df = make_df(
        spark, "check_results", [(n, *row, MONDAY) for n, row in enumerate(check_rows)]
    )
    check_jobs.run_check_outcomes(results_df, target)
    assert read_parquet_rows(spark, f"{target}/reports") == [("A", 1)]
    assert read_parquet_rows(spark, f"{target}/alerts") == [
        ("A", ["location", "velocity"]),
        ("B", ["amount", "location", "velocity"]),
    ]
    with pytest.raises(Exception, match="made-up failure"):
        check_jobs.run_check_outcomes(make_failing_df(results_df), target)
    assert read_parquet_rows(spark, f"{target}/audit_log", "outcome") == [
        ("failed",),
        ("succeeded",),
    ]


def test_velocity_results_without_merchant_result_are_written_as_errors(spark, target):
    check_rows = [
        ("A", "velocity", None),
        ("A", "merchant", "fail"),
        ("B", "velocity", "pass"),
        (None, "velocity", "x"),
    ]
    results_df = make_df(
        spark, "check_results", [(n, *row, MONDAY) for n, row in enumerate(check_rows)]
    )
    assert collect_sorted_rows(check_jobs.run_check_merge(results_df, target)) == [
        (0, "A", None, True, True)
    ]
    assert read_parquet_rows(spark, f"{target}/flags/outcome=error", "result_id") == [
        (2,),
        (3,),
    ]
