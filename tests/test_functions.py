from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, concat, lit, struct
from pyspark.sql.types import StructType

from riskframe.functions import numbers, text, times
from riskframe.functions.json_text import parse_json_document, cast_json_value
from riskframe.session import temporary_settings
from tests.support import make_df


def evaluate(spark, sql_type, values, column_fn):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_ties_are_rounded_away_from_zero(spark):
    rounded = evaluate(
        spark,
        "DOUBLE",
        [0.125, 1.005, 0.6 + 0.125, -0.125, 0.1249],
        numbers.round_to_cents,
    )
    assert [str(value) for value in rounded] == [
        "0.13",
        "1.01",
        "0.73",
        "-0.13",
        "0.12",
    ]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([35.739999999999995, 42.57], Decimal("39.16")),
        ([-0.01, 0.0, None], Decimal("-0.01")),
        ([None], None),
    ],
)
def test_exact_mean(spark, values, mean):
    assert evaluate(spark, "DOUBLE", values, numbers.exact_mean) == [mean]


def test_mean_avoids_double_rounding(spark):
    means = evaluate(
        spark,
        "BIGINT",
        [504_999_999],
        lambda total: numbers.mean_of_cents(total, lit(10**7)),
    )
    assert means == [Decimal("0.50")]


def test_clip_upper_preserves_null(spark):
    assert evaluate(
        spark, "DOUBLE", [0.5, 2.0, None], lambda value: numbers.clip_upper(value, 0.99)
    ) == [0.5, 0.99, None]


def test_padding_does_not_truncate(spark):
    ids = evaluate(
        spark,
        "INT",
        [7, 1000, None],
        lambda number: text.prefixed_id("TXN_", number, 3),
    )
    assert ids == ["TXN_007", "TXN_1000", None]
    assert evaluate(
        spark, "STRING", ["é", "long"], lambda value: text.pad_right(value, 3)
    ) == ["é  ", "long"]


def test_templates_render_or_propagate_nulls(spark):
    def render_templates(amount):
        formatted = text.format_money(amount)
        return array(
            text.fill_template("${}", formatted),
            text.fill_template("${}", formatted, null_as="None"),
        )

    lines = evaluate(spark, "DECIMAL(12,2)", [Decimal("12500"), None], render_templates)
    assert lines == [["$12,500.00", "$12,500.00"], [None, "$None"]]


def test_timestamps_are_parsed_strictly(spark):
    invalid_values = [
        None,
        "",
        "2025-02-30 00:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01T10:00:00",
        " 2025-03-01 10:00:00",
    ]
    parsed = evaluate(
        spark, "STRING", ["2024-02-29 23:59:59", *invalid_values], times.parse_time
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), *[None] * len(invalid_values)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 999_999)

    def derive_time_fields(value):
        round_tripped = times.to_utc_ntz(
            concat(value.cast("string"), lit("Z")).cast("timestamp")
        )
        labels = times.format_time_labels(value)
        return struct(
            round_tripped,
            times.hour_start(value),
            labels["weekday_name"],
            labels["run_stamp"],
        )

    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        (actual,) = evaluate(spark, "TIMESTAMP_NTZ", [timestamp], derive_time_fields)
    assert tuple(actual) == (
        timestamp,
        datetime(2025, 3, 9, 2),
        "Sunday",
        "2025-03-09T02:30:00+00:00",
    )


def test_time_zone_aware_literal_is_converted_to_utc(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, "INT", [0], lambda _: times.time_literal(noon)) == [
        datetime(2025, 1, 1, 10)
    ]


def test_json_values_are_never_coerced(spark):
    schema = StructType.fromDDL(
        "whole BIGINT, real DOUBLE, word STRING, flag BOOLEAN, words ARRAY<STRING>"
    )
    documents = [
        '{"whole": 1, "real": 2, "word": "3", "flag": true, "words": ["a", 4]}',
        '{"whole": "1", "real": "2", "word": 3, "flag": 1, "words": "a"}',
        '{"whole": 1} and more',
        "[]",
    ]
    actual = evaluate(
        spark,
        "STRING",
        documents,
        lambda body: cast_json_value(parse_json_document(body, schema), schema),
    )
    assert actual == [(1, 2.0, "3", True, ["a", None]), (None,) * 5, None, None]
