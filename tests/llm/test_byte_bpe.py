import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from riskframe.llm import byte_bpe, token_counts
from riskframe.llm.queries import BYTE_RANKS, byte_bpe_round_trip, read_documents
from riskframe.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.support import make_df

EDITS_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT, replacement STRING"
EDGE_CASE_CHARS = "ab's'll 1\n\t\r.,/+é \x1c。漢²_😀"


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_path(BYTE_RANKS)


@pytest.fixture(scope="module")
def encode_whole(ranks):
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, Path(ranks).read_text().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None)
@given(text=st.text(EDGE_CASE_CHARS, max_size=30))
def test_splitting_at_safe_boundaries_preserves_tokens(encode_whole, text):
    assert [
        token
        for chunk in byte_bpe.split_at_safe_boundaries(text, 1)
        for token in encode_whole(chunk)
    ] == encode_whole(text)


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, encode_whole):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "ab" * 20_000 + "'s  1",
        "漢字。" * 20_000,
    ]
    conflicting_cols_df = make_documents(spark, texts).withColumns(
        {"IDS": lit(1), "decoded": lit(2), "a.b": lit(3)}
    )
    rows = collect_sorted_by_id(
        byte_bpe.decode(byte_bpe.encode(conflicting_cols_df, ranks), ranks)
    )
    for row, text in zip(rows, texts, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == encode_whole(text or "")
        assert (row.n_tokens, row.decoded, row["a.b"]) == (
            len(row.ids) // 4,
            (text or "").encode(),
            3,
        )


def test_long_whitespace_run_round_trips(ranks):
    codec = byte_bpe.ByteBpeCodec(Path(ranks).read_text())
    text = " \n" * 600_000 + "x"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks, encode_whole):
    partial_char_ids = np.array(encode_whole("𓀀")[:1], "<u4").tobytes()
    rows = enumerate([partial_char_ids, None, b"\1\0\0", b"\xff\xff\xff\0"])
    partial_bytes, *invalid_results = [
        row.decoded
        for row in collect_sorted_by_id(
            byte_bpe.decode(make_df(spark, "doc_id INT, ids BINARY", rows), ranks)
        )
    ]
    assert "𓀀".encode().startswith(partial_bytes) and 0 < len(partial_bytes) < 4
    assert invalid_results == [None, None, None]


def test_token_counts_stay_exact_after_repeated_random_edits(
    spark, ranks, encode_whole
):
    rng = random.Random(3)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(n, 150) for n in range(60)
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=700)) for _ in range(120)]
    counts_df = token_counts.count_tokens(make_documents(spark, texts), ranks)
    assert [row.n_tokens for row in collect_sorted_by_id(counts_df)] == [
        len(encode_whole(text)) for text in texts
    ]
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            boundaries = np.cumsum(
                [
                    0,
                    *map(
                        len,
                        byte_bpe.split_at_safe_boundaries(
                            text, token_counts.LEAF_CHARS
                        ),
                    ),
                ]
            ).tolist()
            starts = sorted(
                {*rng.choices(boundaries, k=2), *rng.choices(range(len(text) + 1), k=3)}
            )
            for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = min(start + rng.choice([0, 0, 1, 5, 400]), max_end)
                replacement = "".join(
                    rng.choices(EDGE_CASE_CHARS, k=rng.choice([0, 1, 2, 9, 100, 900]))
                )
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = token_counts.apply_edits(
            token_counts.attach_edits(counts_df, make_df(spark, EDITS_SCHEMA, edits)),
            ranks,
        )
        actual = [
            (row.text, row.n_tokens, row.n_refused)
            for row in collect_sorted_by_id(counts_df)
        ]
        assert actual == [(text, len(encode_whole(text)), 0) for text in texts]


def test_edit_to_long_text_reencodes_only_nearby_chunks(spark, ranks, encode_whole):
    text = generate_text(2, 100_000)
    counts_df = token_counts.count_tokens(make_documents(spark, [text]), ranks)
    edits_df = make_df(spark, EDITS_SCHEMA, [(0, 300_000, 300_004, " it's ")])
    (row,) = token_counts.apply_edits(
        token_counts.attach_edits(counts_df, edits_df), ranks
    ).collect()
    assert row.n_tokens == len(encode_whole(text[:300_000] + " it's " + text[300_004:]))
    assert row.reencoded_chars < 3 * token_counts.LEAF_CHARS


def test_rejects_invalid_edits_and_rebuilds_missing_trees(spark, ranks, encode_whole):
    counts_df = token_counts.count_tokens(
        make_documents(spark, ["one two three", None, "no tree", "untouched"]), ranks
    )
    counts_df = counts_df.withColumns(
        {"tree": when(col("doc_id") != 2, col("tree")), "n_edits": lit("clash")}
    )
    invalid_edits = [
        (0, 2, 5, "overlaps"),
        (0, None, 1, "x"),
        (0, 9, 99, "x"),
        (0, -1, 0, "x"),
        (0, 6, 5, "x"),
    ]
    edits_df = make_df(
        spark,
        EDITS_SCHEMA,
        [
            (0, 0, 4, None),
            (0, 0, 4, None),
            *invalid_edits,
            (1, 0, 0, "new"),
            (None, 0, 0, "x"),
        ],
    )
    rows = collect_sorted_by_id(
        token_counts.apply_edits(token_counts.attach_edits(counts_df, edits_df), ranks)
    )
    expected = [
        ("two three", 1, 5),
        ("new", 1, 0),
        ("no tree", 0, 0),
        ("untouched", 0, 0),
    ]
    assert [(row.text, row.n_edits, row.n_refused) for row in rows] == expected
    assert [row.n_tokens for row in rows] == [
        len(encode_whole(row.text)) for row in rows
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    empty_df = make_documents(spark, [])
    assert byte_bpe.decode(byte_bpe.encode(empty_df, ranks), ranks).collect() == []
    with_edits_df = token_counts.attach_edits(
        token_counts.count_tokens(empty_df, ranks), make_df(spark, EDITS_SCHEMA, [])
    )
    assert token_counts.apply_edits(with_edits_df, ranks).collect() == []


def test_sample_corpus_round_trips(spark, data_dir, encode_whole):
    rows = collect_sorted_by_id(byte_bpe_round_trip(spark, data_dir))
    for row, doc in zip(
        rows, collect_sorted_by_id(read_documents(spark, data_dir)), strict=True
    ):
        assert (
            row.ids_sha256
            == hashlib.sha256(np.array(encode_whole(doc.text), "<u4")).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(doc.text.encode()).hexdigest()
