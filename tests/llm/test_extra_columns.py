"""Check that operators accept extra input columns, even when the names collide with their internal columns."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from riskframe import llm
from riskframe.llm import (
    byte_bpe,
    language,
    packing,
    quality,
    secret_scan,
    token_counts,
)
from riskframe.llm.embedding_dedup import near_duplicates
from riskframe.llm.pii import detect_pii
from riskframe.llm.queries import BYTE_RANKS, conversation_digests
from riskframe.llm.span_tagger import Tagger
from riskframe.llm.vocabularies import vocabulary_path
from tests.llm.corpus import generate_text
from tests.support import make_df

INPUT_SCHEMA = """
    doc_id BIGINT, text STRING, lang STRING, quality INT, length INT, vec_id BIGINT, embedding ARRAY<FLOAT>,
    label INT, conv_id BIGINT, turn BIGINT, role STRING, start INT, end INT, replacement STRING"""


def judge(rows):
    metrics_df = quality.measure(rows)
    return quality.apply_cutoffs(
        metrics_df, quality.calibrate_cutoffs(metrics_df, rows)
    )


def recount(rows):
    counts_df = token_counts.count_tokens(rows, vocabulary_path(BYTE_RANKS))
    return token_counts.apply_edits(
        token_counts.attach_edits(counts_df, rows), vocabulary_path(BYTE_RANKS)
    )


def round_trip(rows):
    return byte_bpe.decode(
        byte_bpe.encode(rows, vocabulary_path(BYTE_RANKS)), vocabulary_path(BYTE_RANKS)
    )


def identify(rows):
    return language.filter_by_language(rows, language.train(rows))


def mask(rows):
    return secret_scan.find_secrets(rows).withColumn(
        "text", secret_scan.mask_spans(col("text"), col("secrets"))
    )


def find_by_pattern(rows):
    return detect_pii(rows, Tagger((), {}))


@pytest.mark.parametrize(
    "operator",
    [
        judge,
        recount,
        round_trip,
        identify,
        mask,
        find_by_pattern,
        packing.pack,
        near_duplicates,
        conversation_digests,
    ],
)
def test_conflicting_column_names_do_not_affect_results(spark, operator):
    # The credential and email address are dummy test values.
    text = generate_text(1, 20) + " token=abcdefgh a@example.com"
    base_df = make_df(
        spark,
        INPUT_SCHEMA,
        [(1, text, "xx", 1, 5, 1, [1.0], 1, 1, 0, "assistant", 0, 2, "new")],
    )
    source_code = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    extra_cols = sorted(
        set(re.findall(r'"([a-z_]+)"', source_code)) - set(base_df.columns)
    )
    expected_df = operator(base_df)
    wide_df = base_df.selectExpr(*[f"'extra' AS `{name}`" for name in extra_cols], "*")
    assert (
        operator(wide_df).select(expected_df.columns).collect() == expected_df.collect()
    )
