import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskframe.llm.jaccard import drop_near_duplicates, jaccard_join
from riskframe.llm.links import find_component_roots
from riskframe.llm.queries import read_documents, shingle_groups
from riskframe.llm.skipping_join import OverlapCounter
from riskframe.llm.tables import saved_steps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    brute_force_components,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_rows

TEXT_SCHEMA = "doc_id BIGINT, text STRING"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def join_by_brute_force(rows, width, threshold_pct):
    def build_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    def is_similar(i, j):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        overlap = (
            len(shingle_sets[i] & shingle_sets[j])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            min_size + max_size - overlap
        )

    shingle_sets = [build_shingles(text) for _, text in rows]
    groups = brute_force_components([doc_id for doc_id, _ in rows], is_similar)
    return Counter(
        (*group, len(shingles)) for group, shingles in zip(groups, shingle_sets)
    )


def found(df):
    return Counter(
        collect_sorted_rows(df, "doc_id", "n_links", "component_id", "n_shingles")
    )


def generate_near_duplicates():
    """Generate near-duplicate chains and clusters around the threshold, many sharing a prefix or small vocabulary."""
    rng, texts = random.Random(7), []
    for cluster_id in range(30):
        base_text = (generate_text(0, 40) + " ") * (cluster_id % 2) + generate_text(
            cluster_id + 1, rng.choice([3, 12, 40, 150])
        )
        variants = [base_text.split()]
        for _ in range(rng.choice([1, 4, 50])):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = rng.choices(
                ["x", "Y", "y"], k=rng.randrange(3)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate([*texts, *EDGE_CASE_TEXTS]))


@pytest.mark.parametrize(
    "width, percent, block_sets",
    [(3, 90, 2048), (5, 80, 8), (2, 50, 16), (3, 100, 2048)],
)
def test_links_and_components_match_brute_force(spark, width, percent, block_sets):
    rows = generate_near_duplicates()
    result_df = jaccard_join(
        make_df(spark, TEXT_SCHEMA, rows), width, percent, block_sets
    )
    assert found(result_df) == join_by_brute_force(rows, width, percent)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(10)]
    long_text = generate_text(1, 150_000)
    boundary_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:9])),
        (3, " ".join(words[:8])),
    ]
    duplicate_id_rows = [
        (4, "p q"),
        (4, "p q"),
        (4, "r s"),
        (None, "R S"),
        (None, "alone"),
        (None, None),
    ]
    rows = [
        *boundary_rows,
        *duplicate_id_rows,
        (5, long_text),
        (6, long_text + " end"),
        (7, "É"),
        (8, "é"),
        (9, ""),
        (10, ""),
    ]
    docs_df = make_df(spark, TEXT_SCHEMA, rows).withColumns(
        {"row": lit("own"), "text_hash": lit("own"), "size": lit(0)}
    )
    groups_df = jaccard_join(docs_df, width=1, percent=90, block_tokens=50_000)
    assert found(groups_df) == join_by_brute_force(rows, 1, 90)

    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        3,
        4,
        4,
        5,
        7,
        8,
        9,
        10,
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents(spark, [])
    assert drop_near_duplicates(docs_df, jaccard_join(docs_df)).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(read_documents(spark, data_dir), "doc_id", "text")
    assert found(shingle_groups(spark, data_dir)) == join_by_brute_force(rows, 3, 90)


def test_near_duplicate_overlap_reads_only_differing_posting_lists(monkeypatch):
    counter = OverlapCounter([np.arange(100), np.arange(2, 101), np.arange(95, 200)])
    read_counts = []
    original_count = counter.count
    monkeypatch.setattr(
        counter,
        "count",
        lambda postings: read_counts.append(len(postings)) or original_count(postings),
    )
    assert [counter.of(set_index).tolist() for set_index in range(3)] == [
        [100, 98, 5],
        [98, 99, 6],
        [5, 6, 105],
    ]
    assert read_counts == [100, 1, 2, 105]


def test_long_shuffled_chain_resolves_to_single_root(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges_df = make_df(
        spark,
        "node BIGINT, root BIGINT",
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    with saved_steps(spark, "test") as checkpoint:
        assert collect_sorted_rows(find_component_roots(edges_df, checkpoint)) == [
            (node, 0) for node in range(1, 200)
        ]
