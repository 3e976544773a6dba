"""Tests for merge operations, constraints and stored tables."""

import random
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when
from riskframe.operators.merge import get_rows_to_insert, upsert, with_surrogate_ids
from riskframe.sinks import catalog
from riskframe.sinks.tables import StoredTable
from tests.support import (
    make_failing_df,
    make_df,
    collect_sorted_rows,
    read_parquet_rows,
)

ROW_SCHEMA = "key INT, fixed STRING, changing STRING"
NOW = datetime(2025, 4, 28)


def test_upsert_matches_row_by_row_merge(spark):
    rng = random.Random(5)
    values = [None, "", "a", "b", "c"]
    existing_rows = [(key, *rng.choices(values, k=2)) for key in range(40)]
    incoming_rows = [
        (rng.choice([25, 25, *range(20, 60)]), *rng.choices(values, k=2), step)
        for step in range(150)
    ]
    expected = {key: (fixed, changing) for key, fixed, changing in existing_rows}
    for key, fixed, changing, _ in incoming_rows:
        expected[key] = (expected.get(key, (fixed,))[0], changing)

    incoming_df = make_df(
        spark, f"{ROW_SCHEMA}, step INT", rng.sample(incoming_rows, len(incoming_rows))
    )
    merged_df = upsert(
        make_df(spark, ROW_SCHEMA, existing_rows),
        incoming_df,
        ["key"],
        ["changing"],
        ["step"],
    )
    assert collect_sorted_rows(merged_df) == [
        (key, *expected[key]) for key in sorted(expected)
    ]
    assert collect_sorted_rows(
        upsert(merged_df, incoming_df, ["key"], ["changing"], ["step"])
    ) == collect_sorted_rows(merged_df)


def test_upsert_without_ordering_rejects_duplicate_keys(spark):
    existing_df = make_df(spark, ROW_SCHEMA, [(1, "old", "old")])
    assert collect_sorted_rows(
        upsert(existing_df, make_df(spark, ROW_SCHEMA, [(1, "new", None)]), ["key"])
    ) == [(1, "new", None)]
    with pytest.raises(Exception, match='twice in one load: {"key":2}'):
        upsert(
            existing_df,
            make_df(spark, ROW_SCHEMA, [(2, "a", "a"), (2, "b", "b")]),
            ["key"],
        ).count()


def test_insert_skips_existing_keys_and_keeps_first_row_per_key(spark):
    incoming_df = make_df(
        spark,
        ROW_SCHEMA,
        [(1, "x", "1"), (2, "second", "2"), (2, None, "1"), (None, "x", "1")],
    )
    inserts_df = get_rows_to_insert(
        make_df(spark, ROW_SCHEMA, [(1, "old", "old")]),
        incoming_df,
        ["key"],
        ["changing"],
    )
    assert collect_sorted_rows(inserts_df) == [(2, None, "1")]


def test_new_surrogate_ids_are_unique_and_exceed_existing_ids(spark):
    df = spark.range(1000, numPartitions=7).select(when(col("id") == 0, 3).alias("id"))
    ids = [
        row_id
        for (row_id,) in collect_sorted_rows(with_surrogate_ids(df, spark.range(3, 42)))
    ]
    assert ids[0] == 3 and ids[1] > 41 and len(set(ids)) == 1000


def test_failed_write_leaves_stored_table_unchanged(spark, target):
    table = StoredTable(spark, target, ROW_SCHEMA)
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.create_if_absent(make_df(spark, ROW_SCHEMA, [(1, "a", "a")]))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(table.read()))
    assert collect_sorted_rows(
        table.create_if_absent(make_df(spark, ROW_SCHEMA, []))
    ) == [(1, "a", "a")]

    table.replace(table.read().withColumn("changing", lit("b")))
    assert collect_sorted_rows(table.read()) == [(1, "a", "b")]
    assert table.superseded_folders() == [f"{target}/first_load=0/last_load=0"]


def test_append_replaces_all_rows_for_matching_keys_and_is_idempotent(spark, target):
    table = StoredTable(spark, target, "key INT, value STRING", keys=["key"])
    table.append(
        make_df(
            spark,
            "key INT, value STRING",
            [(None, "old"), (1, "old"), (1, "older"), (2, "old")],
        ),
        0,
    )
    for _ in range(2):
        table.append(
            make_df(spark, "key INT, value STRING", [(None, "new"), (1, "new")]), 1
        )
    assert collect_sorted_rows(table.read()) == [(None, "new"), (1, "new"), (2, "old")]
    assert table.read(before=1).count() == 4


def test_compaction_preserves_rows_and_supersedes_earlier_loads(spark, target):
    schema = "key INT, number INT"
    table = StoredTable(spark, target, schema, keys=["key"])
    for key, load_id in [(1, 13), (2, 14), (1, 15), (2, 16), (2, 16), (3, 17)]:
        table.append(make_df(spark, schema, [(key, load_id)]), load_id)
    assert collect_sorted_rows(table.read()) == [(1, 15), (2, 16), (3, 17)]
    assert collect_sorted_rows(table.read(before=16)) == [(1, 15), (2, 14)]
    assert len(table.superseded_folders()) == 3

    for key, load_id in [(4, 32), (1, 256)]:
        table.append(make_df(spark, schema, [(key, load_id)]), load_id)
    assert collect_sorted_rows(table.read()) == [(1, 256), (2, 16), (3, 17), (4, 32)]
    partition_dirs = {file.rsplit("/", 3)[1] for file in table.read().inputFiles()}
    assert partition_dirs == {"first_load=13", "first_load=256"}


def test_only_newer_versions_are_written(spark, target):
    schema = "key INT, version INT"
    table = StoredTable(spark, target, schema, keys=["key"])
    table.upsert_newest(
        make_df(spark, schema, [(1, 5), (1, 4), (2, 5), (3, 5)]), ["version"]
    )
    table.upsert_newest(
        make_df(spark, schema, [(1, 3), (2, 5), (3, 6), (4, 1)]), ["version"]
    )
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 5), (3, 6), (4, 1)]
    assert read_parquet_rows(spark, f"{target}/first_load=1/last_load=1") == [
        (3, 6),
        (4, 1),
    ]
