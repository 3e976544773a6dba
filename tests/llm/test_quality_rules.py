import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from riskframe.llm import quality
from riskframe.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from riskframe.llm.queries import quality_decisions
from riskframe.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def counts_by_brute_force(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "é#", " ", " ", "\n", "\r"], k=rng.randrange(150)))
        for _ in range(300)
    ]
    boundary_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(f"a b c d e {generate_text(2, n_filler)} a b c d e" for n_filler in (39, 40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(3, 300_000),
        *boundary_texts,
    ]
    rows = collect_sorted_by_id(
        quality.measure(
            make_documents(spark, texts).withColumn("n_words", lit("clash"))
        )
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert [tuple(row[name] for name in metric_columns) for row in rows] == list(
        map(counts_by_brute_force, texts)
    )
    assert [row.base_failed for row in rows[-4:]] == [True, False, True, False]


@pytest.mark.parametrize("hits, trials", [(0, 1), (0, 59), (3, 200), (40, 900)])
def test_binomial_bounds_are_exact(hits, trials):
    def reference_cdf(rate):
        return sum(
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(hits + 1)
        )

    assert binomial_cdf(hits, trials, 0.05) == pytest.approx(reference_cdf(0.05))
    assert reference_cdf(
        clopper_pearson_upper_bound(hits, trials, 0.01)
    ) == pytest.approx(0.01)
    assert (
        clopper_pearson_upper_bound(trials, trials, 0.01)
        == clopper_pearson_upper_bound(0, 0, 0.01)
        == 1
    )


def test_cutoff_above_risk_limit_is_rarely_selected():
    rng = np.random.default_rng(0)
    true_risks = np.array([0.0, 0.01, 0.051, 0.06, 0.2])
    cutoff_gains = [1000 * index for index in range(len(true_risks))]
    holdout_rejections = (rng.random((400, 300, 1)) < true_risks).sum(axis=1)
    selection_counts = Counter(
        quality.select_cutoff_index(300, rejected, cutoff_gains, 0.05, 0.1)[0]
        for rejected in holdout_rejections.tolist()
    )
    assert (
        sum(selection_counts[index] for index in (2, 3, 4))
        <= 0.1 * len(holdout_rejections)
        < selection_counts[1]
    )


def test_cutoffs_require_sufficient_labels_per_stratum(spark):
    # Zero rejections in 65 trials bound the risk at 5% with 95% confidence, but not after correcting for four strata.
    stratum_sizes = {"prose": 400, None: 400, "few": 65, "copies": 400}
    policy = quality.QualityPolicy(holdout_percent=100)
    docs = []
    labels = []
    for stratum, size in stratum_sizes.items():
        for i in range(size + 60):
            text = generate_text(
                0 if stratum == "copies" and i < size else len(docs), 40
            )
            is_low_quality = i >= size + 40
            if is_low_quality:
                text = text.replace(" ", "### ")
            docs.append(
                {
                    "doc_id": len(docs),
                    "text": text if stratum else text.upper(),
                    "lang": stratum,
                }
            )
            if i < size or is_low_quality:
                labels.append(
                    {"doc_id": len(docs) - 1, "quality": int(not is_low_quality)}
                )
    labels += [
        {"doc_id": 0, "quality": 0},
        {"doc_id": 400, "quality": None},
        {"doc_id": None, "quality": 1},
    ]
    name_collision_df = make_df(spark, SCHEMAS["documents"], docs).withColumns(
        {"kept": lit(1), "cutoffs": lit(2)}
    )
    metrics_df = quality.measure(name_collision_df, policy)
    cutoffs_df = quality.calibrate_cutoffs(
        metrics_df, make_df(spark, SCHEMAS["labels"], labels), policy
    )

    calibration_by_stratum = {
        row.stratum: (row.n_good, row.cutoffs is not None)
        for row in cutoffs_df.collect()
    }
    assert calibration_by_stratum == {
        "prose": (400, True),
        None: (400, True),
        "few": (65, False),
        "copies": (1, False),
    }
    assert clopper_pearson_upper_bound(0, 65, 0.05) <= 0.05
    rejected = (
        quality.apply_cutoffs(metrics_df, cutoffs_df, policy)
        .filter("NOT kept")
        .collect()
    )
    assert Counter(row.lang for row in rejected) == {"prose": 20, None: 20}
    assert all(
        "###" in row.text and "symbols" in row.failed_rules and row.cutoffs == 2
        for row in rejected
    )


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, generate_text(1, 30)]])
def test_only_base_rules_apply_without_labels(spark, texts):
    metrics_df = quality.measure(make_documents(spark, texts))
    decisions_df = quality.apply_cutoffs(
        metrics_df,
        quality.calibrate_cutoffs(metrics_df, make_df(spark, SCHEMAS["labels"], [])),
    )
    assert [row.kept for row in collect_sorted_by_id(decisions_df)] == [
        not counts_by_brute_force(text)[-1] for text in texts
    ]


def test_keeps_good_and_rejects_most_low_quality_sample_documents(spark, data_dir):
    decisions_df = quality_decisions(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    (_, bad_keep_rate), (_, good_keep_rate) = collect_sorted_rows(
        decisions_df.groupBy("quality").agg(avg(col("kept").cast("int")))
    )
    assert bad_keep_rate < 0.3 and good_keep_rate > 0.93
