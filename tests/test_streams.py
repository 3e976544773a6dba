"""Streaming jobs give the result of their SQL whatever the order of arrival and wherever they are stopped."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskframe.queries import streams
from riskframe.session import temporary_settings
from riskframe.streaming import screening, windows
from riskframe.streaming.runtime import (
    MAX_RANGES,
    overlaps_ranges,
    compute_covering_ranges,
)
from tests.exact_queries import EXACT_QUERIES
from tests.support import (
    add_input_file,
    assert_matches_sql,
    make_df,
    get_max_task_shuffle_rows,
    collect_sorted_rows,
    count_scanned_rows,
    read_parquet_rows,
)

STREAMING_QUERIES = [
    query for query in EXACT_QUERIES if query.__module__ == streams.__name__
]
NOON = datetime(2025, 3, 3, 12)


def make_message(message_id, seconds=0, delay=0, **values):
    paid_at = NOON + timedelta(seconds=seconds)
    usual = {
        "batch_id": 1,
        "transaction_id": f"T{message_id}",
        "user_id": "U",
        "amount": 1,
        "merchant": "M",
    }
    times = {
        "txn_time": str(paid_at),
        "received_at": paid_at + timedelta(seconds=delay),
    }
    return {"message_id": message_id, **usual, **times, **values}


def deliver_in_random_thirds(spark, query, source_dir, folder):
    """Restart the job for each third of the rows, and make it replay the second as if it had crashed."""
    data_dir = str(folder / "data")
    target = str(folder / "target")
    add_input_file(
        data_dir,
        "user_risk_store",
        pq.read_table(f"{source_dir}/user_risk_store.parquet"),
    )
    for third in range(3):
        for name in (
            "card_transactions",
            "check_results",
            "ledger_entries",
            "landing_files",
        ):
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            add_input_file(
                data_dir,
                name,
                table.take(
                    random.Random(1).sample(range(len(table)), len(table))[third::3]
                ),
            )
        if third == 2:
            for commit_record in Path(target).glob("checkpoints/*/commits/*1*"):
                commit_record.unlink()
        result = query(spark, data_dir, target)
    assert_matches_sql(result, data_dir, EXACT_QUERIES[query])


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    """The selected runs, several at a time, since each mostly waits."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    chosen = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                deliver_in_random_thirds,
                spark,
                query,
                awkward_dir,
                tmp_path_factory.mktemp("stream"),
            )
            for query in chosen
        }


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_order_restarts_and_replays_change_nothing(interrupted_runs, query):
    interrupted_runs[query].result()


def test_a_late_message_joins_two_sessions(spark, tmp_path, target):
    add_input_file(
        tmp_path,
        "card_transactions",
        [make_message(1), make_message(2, 3600, merchant="N"), make_message(3, 5401)],
    )
    assert streams.stream_user_sessions(spark, str(tmp_path), target).count() == 3
    add_input_file(
        tmp_path,
        "card_transactions",
        [make_message(4, 1800, amount=None), make_message(1)],
    )
    last = NOON + timedelta(seconds=5401)
    assert collect_sorted_rows(
        streams.stream_user_sessions(spark, str(tmp_path), target)
    ) == [
        ("U", NOON, NOON + timedelta(hours=1), 3, 2, 2),
        ("U", last, last, 1, 1, 1),
    ]


def test_sessions_fold_copies_and_leave_out_rows_without_user_or_time(
    spark, tmp_path, target
):
    unusable = [
        make_message(3, user_id=None),
        make_message(4, txn_time=None),
        make_message(5, txn_time=""),
        make_message(6, delay=3601),
    ]
    usable = [
        *[make_message(1)] * 500,
        make_message(2, 5, amount=None, merchant=None),
        make_message(7, user_id=""),
    ]
    expected = [
        ("", NOON, NOON, 1, 1, 1),
        ("U", NOON, NOON + timedelta(seconds=5), 2, 1, 1),
    ]
    for arrivals, sessions in (
        (unusable, []),
        (usable, expected),
        (usable + unusable, expected),
    ):
        add_input_file(tmp_path, "card_transactions", arrivals)
        assert (
            collect_sorted_rows(
                streams.stream_user_sessions(spark, str(tmp_path), target)
            )
            == sessions
        )


def test_sessions_pass_over_a_backlog_four_times(spark, tmp_path, target):
    """One pass reads the feed, two sample and merge the stored messages, and one totals the parts."""
    backlog = [
        make_message(number, 10 * number, user_id=f"U{number % 999}")
        for number in range(5000)
    ]
    add_input_file(tmp_path, "card_transactions", backlog)
    run = partial(streams.stream_user_sessions, spark, str(tmp_path), target)
    assert count_scanned_rows(spark, run) < 4.1 * len(backlog)
    assert_matches_sql(
        run(), str(tmp_path), EXACT_QUERIES[streams.stream_user_sessions]
    )


def test_the_lowest_copy_of_a_file_counts_even_if_it_comes_last(
    spark, tmp_path, target
):
    for file_id in (5, 2):
        add_input_file(
            tmp_path,
            "landing_files",
            [(file_id + n, "a.csv", NOON, "amount\n7\n7\n") for n in (0, 10)],
        )
        records = streams.stream_landing_ingest_once(spark, str(tmp_path), target)
        assert collect_sorted_rows(records, "file_id", "record_no") == [
            (file_id, 1),
            (file_id, 2),
        ]


def test_a_device_alert_is_written_once(spark, tmp_path, target):
    uses = [make_message(1, device_id="old"), make_message(2, device_id="new")]
    for arrivals in (
        uses,
        [*uses, make_message(3, device_id="new"), make_message(4, device_id="newer")],
    ):
        add_input_file(tmp_path, "card_transactions", arrivals)
        alerts = streams.stream_new_device_alerts(spark, str(tmp_path), target)
    assert collect_sorted_rows(alerts, "message_id", "known_devices") == [
        (2, 1),
        (4, 2),
    ]
    assert read_parquet_rows(spark, f"{target}/known_devices", "message_id") == [
        (1,),
        (2,),
        (4,),
    ]


def test_answers_count_from_the_arrival_to_exactly_two_minutes_later(
    spark, tmp_path, target
):
    arrival = NOON + timedelta(seconds=100)
    tick = timedelta(microseconds=1)
    limit = arrival + timedelta(seconds=120)
    answers = [
        ("T1", "amount", "pass", arrival),
        ("T1", "location", "pass", limit),
        ("T1", "velocity", "pass", limit),
        ("T1", "amount", "fail", arrival - tick),
        ("T1", "amount", "fail", limit + tick),
        ("T2", "amount", None, limit),
        ("T3", "merchant", "fail", arrival),
    ]
    add_input_file(
        tmp_path,
        "card_transactions",
        [make_message(number, 100, amount=5001) for number in (1, 2, 3)],
    )
    add_input_file(
        tmp_path,
        "check_results",
        [(number, *answer) for number, answer in enumerate(answers)],
    )
    assert collect_sorted_rows(
        streams.stream_check_timeouts(spark, str(tmp_path), target)
    ) == [
        (1, "T1", 3, "cleared"),
        (2, "T2", 1, "alert"),
        (3, "T3", 0, "timed_out"),
    ]


def test_untimely_and_unusable_messages_are_set_aside(spark, tmp_path):
    late = make_message(2, delay=3601, amount=None)
    undated = make_message(3, txn_time="soon")
    add_input_file(
        tmp_path,
        "card_transactions",
        [make_message(1, delay=3600), late, late, undated, make_message(4, delay=-5)],
    )
    hours = str(tmp_path / "hours")
    upserts = str(tmp_path / "upserts")

    assert collect_sorted_rows(
        streams.stream_merchant_velocity(spark, str(tmp_path), hours), "messages"
    ) == [(2,)]
    assert collect_sorted_rows(
        windows.late_message_table(spark, hours).read(), "message_id", "reason"
    ) == [(2, "late"), (3, "no_time")]
    streams.stream_high_risk_upsert(spark, str(tmp_path), upserts)
    assert (
        collect_sorted_rows(
            screening.ignored_delivery_table(spark, upserts).read(), "reason"
        )
        == [("not_null: amount",)] * 2
    )


def test_a_message_counts_however_late_it_comes(spark, tmp_path, target):
    day = 24 * 3600
    for arrivals in (
        [make_message(1, 1000 * day)],
        [make_message(2, 0), make_message(3, 9 * day), make_message(1, 1000 * day)],
    ):
        add_input_file(tmp_path, "card_transactions", arrivals)
        hours = streams.stream_merchant_velocity(spark, str(tmp_path), target)
    assert collect_sorted_rows(hours, "window_start", "messages") == [
        (NOON + timedelta(days), 1) for days in (0, 9, 1000)
    ]


def test_touched_ranges_are_few_and_cover_any_values(spark):
    values = [-(2**63), 5, 6, 2**63 - 1, *range(10**6, 10**12, 10**7)]
    ranges = compute_covering_ranges(
        make_df(spark, "id BIGINT", [(None,), *zip(values)]), "id"
    )
    assert len(ranges) == MAX_RANGES and ranges[0] == (-(2**63), -(2**63))
    assert (
        make_df(spark, "id BIGINT", zip(values))
        .filter(~overlaps_ranges(ranges, "id"))
        .isEmpty()
    )


def write_numbered_payments(folder, numbers):
    """A large payment every ten seconds, each with an answer and a landed file."""
    payers = {
        n: {"user_id": f"USER{n % 200}", "device_id": str(n), "batch_id": n // 20}
        for n in numbers
    }
    answers = [
        (n, f"T{n}", "amount", "pass", NOON + timedelta(seconds=10 * n))
        for n in numbers
    ]
    add_input_file(
        folder,
        "card_transactions",
        [make_message(n, 10 * n, amount=6000, **payers[n]) for n in numbers],
    )
    add_input_file(folder, "check_results", answers)
    add_input_file(
        folder, "landing_files", [(n, "a.csv", NOON, f"amount\n{n}") for n in numbers]
    )


def test_a_small_batch_with_a_very_old_row_reads_little_of_a_long_history(
    spark, tmp_path
):
    def run(query):
        query(spark, str(tmp_path / "data"), str(tmp_path / query.__name__))

    history = 60_000
    blocked = [
        {"id": n, "user_id": f"API_USER_{n}", "status": "blocked"} for n in range(200)
    ]
    add_input_file(tmp_path / "data", "user_risk_store", blocked)
    write_numbered_payments(tmp_path / "data", range(history))
    with_history = set(STREAMING_QUERIES) - {
        streams.landing_file_watch_job,
        streams.stream_quality_monitor,
    }
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), ThreadPoolExecutor(4) as pool:
        list(pool.map(run, with_history))
        write_numbered_payments(tmp_path / "data", [0, *range(history, history + 100)])
        costs = {
            query.__name__: count_scanned_rows(spark, partial(run, query))
            for query in with_history
        }
    assert all(101 <= rows < history / 5 for rows in costs.values()), costs


@pytest.mark.parametrize(
    ("query", "windows_per_message"),
    [(streams.stream_user_sliding_spend, 4), (streams.stream_merchant_velocity, 1)],
)
def test_a_backlog_is_counted_in_more_tasks_not_in_larger_ones(
    spark, tmp_path, target, query, windows_per_message
):
    def payment(message_id, place):
        return make_message(
            message_id,
            10 * place,
            amount=6000,
            user_id=f"U{place % 999}",
            merchant=f"M{place % 999}",
        )

    backlog = [payment(place, place) for place in range(16_000)]
    stragglers = [payment(16_000 + place, place) for place in range(0, 16_000, 16)]
    run = partial(query, spark, str(tmp_path), target)
    with temporary_settings(spark, {"spark.riskframe.rowsPerTask": "500"}):
        for arrivals in (backlog, stragglers):
            add_input_file(tmp_path, "card_transactions", arrivals)
            assert (
                get_max_task_shuffle_rows(spark, run)
                < 2 * 500 * windows_per_message + 100
            )
    assert_matches_sql(run(), str(tmp_path), EXACT_QUERIES[query])


def test_a_polling_job_keeps_its_table_current_until_stopped(spark, tmp_path, target):
    add_input_file(tmp_path, "ledger_entries", [])
    job = threading.Thread(
        target=streams.stream_quality_monitor,
        args=(spark, str(tmp_path), target),
        kwargs={"poll_seconds": 0.1},
    )
    job.start()
    try:
        add_input_file(tmp_path, "ledger_entries", [{"entry_id": 1, "booked_at": NOON}])
        deadline = time.monotonic() + 120
        while not (
            hours := collect_sorted_rows(
                windows.hourly_quality_table(spark, target).read()
            )
        ):
            assert job.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)
        assert job.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join()
    assert hours == [(NOON, 1, 1, 0, False)]
