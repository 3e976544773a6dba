"""Tests for CSV reading and writing. All malformed files are synthetic test data."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.sinks.files import write_csv
from riskframe.sources import csv_files
from tests.support import make_df, collect_sorted_rows

SPECIAL_CHARACTERS = "\",\n\r\\ a#\0\t﻿é😀'"
FILE_SCHEMA = "file_id INT, csv_text STRING"

field_values = st.none() | st.text(SPECIAL_CHARACTERS, max_size=5)
file_contents = st.tuples(
    st.lists(st.tuples(field_values, field_values), max_size=4),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)


def make_files_df(spark, *texts):
    return make_df(spark, FILE_SCHEMA, enumerate(texts))


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(file_contents, min_size=20, max_size=20))
def test_parses_python_csv_writer_output(spark, contents):
    texts, expected = [], {}
    for file_id, (records, line_terminator, has_trailing_newline) in enumerate(
        contents
    ):
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=line_terminator, quoting=csv.QUOTE_NOTNULL
        ).writerows([("a", "b"), *records])
        texts.append(
            buffer.getvalue()
            if has_trailing_newline
            else buffer.getvalue().removesuffix(line_terminator)
        )
        expected |= {
            (file_id, record_number): record
            for record_number, record in enumerate(records, 1)
        }
    parsed_df = csv_files.parse_by_position(
        make_files_df(spark, *texts), "a STRING, b STRING"
    )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(csv_files.explode_file_records(parsed_df))
    } == expected


def test_rejected_file_has_reason_and_no_records(spark):
    files_df = make_files_df(
        spark, 'h\n1,"open\n', "h\n1,a\n2\n", "h\n1,a\n 2,b\n", "h\n1,a\n"
    )
    parsed_df = csv_files.parse_by_position(files_df, "id INT, name STRING")
    assert collect_sorted_rows(
        csv_files.get_rejected_files(parsed_df), "file_id", "reason"
    ) == [
        (0, "broken quoting"),
        (1, "wrong number of fields in record 2"),
        (2, "bad id in record 2"),
    ]
    assert collect_sorted_rows(csv_files.explode_file_records(parsed_df)) == [
        (3, 1, 1, "a")
    ]


def test_parse_by_header_resolves_columns_per_file(spark):
    files_df = make_files_df(
        spark,
        "id,amount\nA, 1e2 \n",
        'amount,id\r\n\r\n"2",\r\n',
        "id,Amount\nB,3",
        "id,amount\nC,",
    )
    parsed_df = csv_files.parse_by_header(files_df, "id STRING, amount DOUBLE")
    assert collect_sorted_rows(csv_files.explode_file_records(parsed_df)) == [
        (0, 1, "A", 100.0),
        (1, 1, None, 2.0),
        (2, 1, "B", 0.0),
    ]
    assert collect_sorted_rows(csv_files.get_rejected_files(parsed_df)) == [
        (3, "bad amount in record 1", "id,amount\nC,")
    ]


def test_large_files_and_long_fields_are_not_truncated(spark):
    long_field = '"' + 'a""\n' * 200_000 + '"'
    files_df = make_files_df(
        spark, "h\n" + '1,"x,y"\r\n' * 100_000, f"h\n1,{long_field}"
    )
    records_df = csv_files.explode_file_records(
        csv_files.parse_by_position(files_df, "id INT, note STRING")
    )
    assert collect_sorted_rows(
        records_df.selectExpr("count(*)", "max(length(note))")
    ) == [(100_001, 600_000)]


def test_csv_round_trip_is_lossless(spark, target):
    rng = random.Random(1)
    values = [
        None,
        "",
        *[
            "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 5)))
            for _ in range(3000)
        ],
    ]
    df = make_df(
        spark,
        "a STRING, n INT, b STRING",
        [(a, n, values[-n]) for n, a in enumerate(values)],
    )
    write_csv(df, target)
    loaded_df = csv_files.read_csv(spark, target, df.schema)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)
    assert collect_sorted_rows(loaded_df, "b") == collect_sorted_rows(
        df, "b"
    ) and loaded_df.count() == len(values)


def test_header_determines_output_columns(spark, target):
    df = make_df(spark, "b STRING, a INT", [("", 1)]).coalesce(1)
    write_csv(df, target, ["a", "absent", "b"])
    assert [file.read_text() for file in Path(target).glob("*.csv")] == [
        'a,absent,b\n1,,""\n'
    ]
    with pytest.raises(ValueError, match="missing from the CSV header: b"):
        write_csv(df, target, ["a"])


@pytest.mark.parametrize(
    ("content", "check_header"), [("a,b\n1,x\n", False), ("b,a\n1,2\n", True)]
)
def test_read_csv_fails_on_invalid_value_or_header(
    spark, tmp_path, content, check_header
):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, str(tmp_path), "a INT, b INT", check_header).collect()
