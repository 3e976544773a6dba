import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from riskframe.llm import packing, text_encoder
from riskframe.llm.queries import WORD_TOKENIZER, packed_chunks, read_documents
from riskframe.llm.vocabularies import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import make_df, collect_sorted_rows


def chunk_by_brute_force(tokenizer_name, docs, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_contiguous_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_reference_tokenizer(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, "a ́b", generate_text(1, 5000)]
    docs_df = make_documents(spark, texts).withColumn("pieces", lit("clash"))
    chunks_df = packing.tokenize_and_chunk(
        docs_df, vocabulary_path(name), capacity=16, by_word=by_word
    )
    assert collect_sorted_rows(chunks_df) == list(
        chunk_by_brute_force(name, enumerate(texts), 16)
    )


def test_word_caching_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "MAX_KNOWN_WORDS", 600)
    encoder = text_encoder.TextEncoder(
        Path(vocabulary_path(WORD_TOKENIZER)).read_text()
    )
    rng = random.Random(1)
    characters = "aBs'1.   \n\u00a0\u0301\u0344İΣ😀\u1100\u1161"
    for _ in range(30):
        texts = pa.array("".join(rng.choices(characters, k=60)) for _ in range(20))
        assert encoder.word_by_word(texts) == encoder.whole_texts(texts)


def test_best_fit_selects_fullest_bin_with_capacity():
    assert packing.pack_best_fit([5, 7, 3, 5, 10, 0], 10) == (
        [0, 1, 1, 0, 4, 4],
        [0, 0, 7, 5, 0, 10],
    )


def test_merges_underfull_bins_across_partitions(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 12) for _ in range(1500)]
    chunks_df = make_df(spark, "n INT, length INT", enumerate(lengths))
    rows = packing.pack(chunks_df, 1000, partition_items=30, fan_in=4).collect()
    assert sorted((row.n, row.length) for row in rows) == list(enumerate(lengths))
    # Without merging, each of the 50 partitions would need its own sequence.
    assert (
        count_contiguous_sequences(rows, 1000)
        <= 1.4 * math.ceil(sum(lengths) / 1000)
        < 20
    )


def test_handles_edge_case_chunks(spark):
    lengths = [None, -1, 9, 8, 8, 4, 4, 0]
    chunks_df = make_df(
        spark,
        "length INT, item STRING, offset STRING",
        [(length, "own", "clash") for length in lengths],
    )
    rows = packing.pack(chunks_df, 8).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, -1, 9}
    assert (
        count_contiguous_sequences(
            [row for row in rows if row.sequence_id is not None], 8
        )
        == 3
    )
    assert [row.item for row in rows] == ["own"] * len(lengths)


def test_empty_input_returns_no_sequences(spark):
    chunks_df = packing.tokenize_and_chunk(
        make_documents(spark, []), vocabulary_path(WORD_TOKENIZER)
    )
    assert packing.assemble_sequences(packing.pack(chunks_df)).collect() == []


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = make_documents(spark, [generate_text(n, n) for n in range(30)])
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, vocabulary_path(WORD_TOKENIZER), 64), 64
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, data_dir):
    packed_df = packed_chunks(spark, data_dir)
    chunks = chunk_by_brute_force(
        WORD_TOKENIZER,
        collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text"),
        2048,
    )
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_contiguous_sequences(packed_df.collect(), 2048)
        <= 1.01 * sum(chunk[3] for chunk in expected) / 2048
    )
