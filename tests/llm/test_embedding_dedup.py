import math
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from riskframe.llm.embedding_dedup import ForestConfig, near_duplicates
from riskframe.llm.queries import embedding_groups
from riskframe.llm.tables import read_corpus_table
from tests.llm.corpus import collect_sorted_by_id, brute_force_components
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def dedup_by_brute_force(rows):
    ids, vectors, labels = zip(*rows)
    is_similar = (
        normalize_vectors(np.array(vectors)) @ normalize_vectors(np.array(vectors)).T
        >= 0.93
    )
    return brute_force_components(
        ids, lambda i, j: is_similar[i, j] and labels[i] == labels[j]
    )


def test_deep_trees_link_only_pairs_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1500, 48)))
    noise = rng.normal(size=(1500, 48))
    orthogonal = normalize_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(1500) < 1000, 0.930001, 0.929999)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    embeddings_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)],
    )
    link_counts = [
        row.n_links
        for row in collect_sorted_by_id(
            near_duplicates(embeddings_df, forest=ForestConfig(leaf_size=16)), "vec_id"
        )
    ]
    assert max(link_counts) == 1 and not any(link_counts[1000:1500])
    assert np.mean(link_counts[:1000]) >= 0.99


def test_clusters_spanning_multiple_tasks_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))[[0] * 150 + list(range(40)) * 4]
    vectors = [
        *(centres + rng.normal(0, 0.05, centres.shape)),
        *[centres[-1]] * 50,
        *rng.normal(size=(200, 32)),
    ]
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    result_df = near_duplicates(
        make_df(spark, VECTORS_SCHEMA, rows),
        forest=ForestConfig(leaf_size=32, crowded_size=40),
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == dedup_by_brute_force(rows)
    assert all(
        row.kept == (row.vec_id == row.component_id) for row in result_df.collect()
    )


def test_batch_size_does_not_affect_links_even_with_partial_recall(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(400, 16)), 4, axis=0) + rng.normal(
        0, 0.22, (1600, 16)
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    configs = [
        ForestConfig(trees=2, leaf_size=8, crowded_size=32, parcel_values=batch_size)
        for batch_size in (4096, 1 << 23)
    ]
    small_batch_rows, large_batch_rows = (
        collect_sorted_rows(
            near_duplicates(make_df(spark, VECTORS_SCHEMA, rows), forest=config),
            *RESULT_COLUMNS
        )
        for config in configs
    )
    assert small_batch_rows == large_batch_rows
    assert (
        0
        < sum(n_links for _, n_links, _ in small_batch_rows)
        < (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93).sum()
        - len(rows)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    result_df = near_duplicates(
        make_df(spark, VECTORS_SCHEMA, rows).withColumns(
            {"kept": lit("clash"), "row": lit(0)}
        )
    )
    assert Counter(collect_sorted_rows(result_df, *RESULT_COLUMNS)) == Counter(
        singletons + [(vec_id, 3, 30) for vec_id in (30, 30, 31, None)]
    )
    assert result_df.filter("kept AND component_id = 30").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_sample_embeddings_match_brute_force(spark, data_dir):
    expected = dedup_by_brute_force(
        collect_sorted_rows(read_corpus_table(spark, data_dir, "embeddings"))
    )
    assert (
        collect_sorted_rows(embedding_groups(spark, data_dir), *RESULT_COLUMNS)
        == expected
    )
