import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskframe.llm import bilstm_crf, span_tagger
from riskframe.llm.expressions import SPANS_TYPE
from riskframe.llm.pii import detect_pii
from riskframe.llm.pii_examples import LAYOUTS, generate_labelled_passages, plant
from riskframe.llm.pii_patterns import (
    find_candidate_ranges,
    extract_valid_spans,
    pattern_spans,
)
from riskframe.llm.queries import pii_spans, read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.support import make_df

# All PII in these tests is synthetic.
FRAGMENTS = [
    *"aé@.- +(7",
    "25",
    "256",
    "1.2.3",
    "x@y.z",
    "4111 1111 1111 1111",
    "5550123",
]


def patterns_by_brute_force(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        doubled_digits = extract_digits(
            str([2 * digit for digit in reversed_digits[1::2]])
        )
        return (
            14 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled_digits) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (kind, is_valid, match)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def path_scores(scores, transitions):
    paths = list(itertools.product(range(len(transitions)), repeat=len(scores)))
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return span_tagger.train(
        generate_labelled_passages(
            read_documents(spark, data_dir).filter("doc_id % 2 = 0")
        )
    )


@pytest.fixture(scope="module")
def unseen_texts(spark, data_dir):
    return [
        row.text
        for row in collect_sorted_by_id(
            read_documents(spark, data_dir).filter("doc_id % 2 = 1")
        )
    ]


def test_pattern_spans_match_brute_force():
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(5000)]
    assert list(map(pattern_spans, texts)) == list(map(patterns_by_brute_force, texts))
    assert {kind for text in texts for kind, _, _ in pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_patterns_scan_repetitive_text_in_linear_time():
    assert (
        pattern_spans(
            "a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1 " + "1 " * 200_000
        )
        == []
    )


@pytest.mark.parametrize(
    "kind, text, wanted",
    [
        (
            "email",
            "to a at b dot org or c(at)d(dot)de.",
            ["a at b dot org", "c(at)d(dot)de"],
        ),
        ("email", "meet me at noon.", []),
        ("ip", "(10[.]0[.]0[.]1) 1.2.3.400.", ["10[.]0[.]0[.]1"]),
        ("card", "4111.1111.1111.1111, 4111.1111.1111.1112.", ["4111.1111.1111.1111"]),
        ("phone", "1234567890123456", []),
    ],
)
def test_imprecise_spans_are_trimmed_or_dropped(kind, text, wanted):
    assert [
        text[start:end]
        for _, start, end in extract_valid_spans(text, (kind, 0, len(text) - 1))
    ] == wanted


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = bilstm_crf.init_weights(5, 3, 2, 2, rng)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss(name, delta):
        perturbed_weights = weights | {name: weights[name] + delta}
        window_emissions = bilstm_crf.emissions(perturbed_weights, symbols).transpose(
            2, 0, 1
        )
        windows = zip(
            [
                path_scores(scores, perturbed_weights["transitions"])
                for scores in window_emissions
            ],
            tags.T,
        )
        return sum(
            np.logaddexp.reduce(list(paths.values())) - paths[tuple(true_tags)]
            for paths, true_tags in windows
        )

    for name, gradient in bilstm_crf.compute_gradients(weights, symbols, tags).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(4, 3, 60)) + [[2], [0], [0]]
    transitions = rng.normal(size=(3, 3))
    windows = [path_scores(window, transitions) for window in scores.transpose(2, 0, 1)]
    best_paths = [max(paths, key=paths.get) for paths in windows]
    assert (
        list(map(tuple, bilstm_crf.viterbi_decode(scores, transitions).T)) == best_paths
    )
    assert bilstm_crf.has_span(scores, transitions).tolist() == list(
        map(any, best_paths)
    )


def test_tagger_precision_and_recall_on_held_out_spans(tagger, unseen_texts):
    texts, expected = zip(
        *[plant(text[:300], seed) for seed, text in enumerate(unseen_texts)]
    )
    predictions = span_tagger.predict_spans(
        tagger, texts, span_tagger.build_symbol_table()
    )
    true_positives = sum(
        len(set(predicted_spans) & set(true_spans))
        for predicted_spans, true_spans in zip(predictions, expected)
    )
    assert true_positives / sum(map(len, expected)) >= 0.9
    assert true_positives / sum(map(len, predictions)) >= 0.9


def test_spans_are_not_split_at_window_boundaries(tagger):
    email = "jane.doe [at] example [dot] org"
    filler = "the and of to " * 100
    starts = range(span_tagger.CORE - 40, span_tagger.CORE + 5)
    texts = [f"{filler[-start:]}{email} {filler}" for start in starts]
    predictions = span_tagger.predict_spans(
        tagger, texts, span_tagger.build_symbol_table()
    )
    assert predictions == [[("email", start, start + len(email))] for start in starts]


def test_every_valid_span_overlaps_a_candidate_range():
    rng = random.Random(5)
    separators = [
        "@",
        " At ",
        "\x1cat\u00a0",
        "{AT} ",
        " <@>",
        " @ ",
        ".",
        " DOT ",
        "(.)",
        " [dot] ",
        ":",
        "::",
        *" -/()+",
    ]
    values = [
        "x",
        "é²",
        "Org",
        "a-b",
        "Fe80",
        "1",
        "25",
        "٣٤٥",
        "555",
        "0143",
        "123-45-6789",
        "4111 1111",
        "1111.1111",
    ]
    random_texts = [
        "".join(rng.choice(values) + rng.choice(separators) for _ in range(8))
        for _ in range(20_000)
    ]
    seen_kinds = set()
    for text in [
        *random_texts,
        *(plant("some plain words", seed)[0] for seed in range(3000)),
    ]:
        candidate_ranges = find_candidate_ranges(text, list(LAYOUTS))
        for kind, start, end in (
            span
            for kind in LAYOUTS
            for span in extract_valid_spans(text, (kind, 0, len(text)))
        ):
            assert any(low < end and start < high for low, high in candidate_ranges), (
                kind,
                text,
            )
            seen_kinds.add(kind)
    assert seen_kinds == set(LAYOUTS)


def test_decodes_only_windows_near_candidate_ranges(tagger, monkeypatch):
    filler = "the and of to " * 5000
    original_emissions = bilstm_crf.emissions
    window_counts = []

    def spy_emissions(weights, symbols):
        window_counts.append(symbols.shape[1])
        return original_emissions(weights, symbols)

    monkeypatch.setattr(bilstm_crf, "emissions", spy_emissions)
    texts = [filler, "", f"{filler}bob(at)example(dot)com {filler}"]
    candidate_ranges = [find_candidate_ranges(text, tagger.kinds) for text in texts]
    predictions = span_tagger.predict_spans(
        tagger, texts, span_tagger.build_symbol_table(), candidate_ranges
    )
    assert sum(window_counts) <= 4
    assert predictions == span_tagger.predict_spans(
        tagger, texts, span_tagger.build_symbol_table()
    )
    assert [extract_valid_spans(texts[2], span) for span in predictions[2]] == [
        [("email", len(filler), len(filler) + 22)]
    ]


def test_skipping_windows_preserves_valid_spans(tagger, unseen_texts):
    def get_valid_spans(predictions):
        return [
            [
                valid_span
                for span in spans
                for valid_span in extract_valid_spans(text, span)
            ]
            for text, spans in zip(texts, predictions)
        ]

    filler = "the and of to " * 100
    symbol_table = span_tagger.build_symbol_table()
    shifted_texts = [
        f"{filler[-start:]}jane [at] example [dot] org {filler}"
        for start in range(300, 345)
    ]
    long_text = f"{filler}(202) 555-0143 {'ann [at] example and ' * 200}{filler}"
    texts_with_pii = [
        plant(text, seed)[0] for seed, text in enumerate(unseen_texts[:300])
    ]
    texts = [
        *shifted_texts,
        long_text,
        *texts_with_pii,
        *unseen_texts[:300],
        *[text or "" for text in EDGE_CASE_TEXTS] * 2,
    ]
    candidate_ranges = [find_candidate_ranges(text, tagger.kinds) for text in texts]
    full_scan = span_tagger.predict_spans(tagger, texts, symbol_table)
    pruned_scan = span_tagger.predict_spans(
        tagger, texts, symbol_table, candidate_ranges
    )
    assert get_valid_spans(pruned_scan) == get_valid_spans(full_scan)
    assert all(
        set(pruned_spans) <= set(full_spans)
        for pruned_spans, full_spans in zip(pruned_scan, full_scan)
    )
    assert (
        pruned_scan[len(shifted_texts)] == full_scan[len(shifted_texts)]
        and pruned_scan[len(shifted_texts)][-1][1] > len(filler) + 3 * span_tagger.CORE
    )


def test_tagger_supplements_patterns_without_flagging_clean_texts(
    spark, tagger, unseen_texts
):
    pii_text = "😀 write to ann@example.com or bob(at)example(dot)com, or call (202) 555-0143 on 2024-01-31"
    texts = [
        pii_text,
        generate_text(1, 200_000) + " " + pii_text,
        *EDGE_CASE_TEXTS,
        *unseen_texts,
    ]
    rows = collect_sorted_by_id(
        detect_pii(
            make_documents(spark, texts).withColumn("spans", lit("clash")), tagger
        )
    )
    for row in rows[:2]:
        assert [(kind, row.text[start:end]) for kind, start, end in row.spans] == [
            ("email", "ann@example.com"),
            ("email", "bob(at)example(dot)com"),
            ("phone", "(202) 555-0143"),
        ]
    for row in rows[2:]:
        assert row.pattern_spans == sorted(
            patterns_by_brute_force(row.text or ""), key=lambda span: span[1]
        )
        assert set(row.pattern_spans) <= set(row.spans)
        assert re.search("[0-9@]", row.text or "") or row.spans == []


def test_sample_corpus_report_matches_brute_force(spark, data_dir, tagger, monkeypatch):
    monkeypatch.setattr(span_tagger, "train", lambda labelled_df: tagger)
    rows = collect_sorted_by_id(pii_spans(spark, data_dir))
    for row, doc in zip(
        rows, collect_sorted_by_id(read_documents(spark, data_dir)), strict=True
    ):
        spans = [
            "%s:%d:%d" % span
            for span in sorted(
                patterns_by_brute_force(doc.text), key=lambda span: span[1]
            )
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_learns_custom_entity_type_from_labelled_spans(spark):
    texts = [
        f"{generate_text(n, 1)[:2]} Dr. {generate_text(n, 1).title():.<8} {generate_text(-n, 1 + n % 4)}"
        for n in range(400)
    ]
    rows = [(text, [("name", 7, 15)]) for text in texts[:200]]
    invalid_rows = [
        (None, [("name", 0, 1)]),
        ("x", None),
        ("x", [None, (None, 0, 1), ("name", None, 1), ("name", 5, 9)]),
    ]
    name_tagger = span_tagger.train(
        make_df(spark, f"text STRING, spans {SPANS_TYPE}", rows + invalid_rows),
        steps=80,
    )
    first_row, *held_out_rows = collect_sorted_by_id(
        detect_pii(
            make_documents(spark, ["ab Dr. Hoffmann came", *texts[200:]]), name_tagger
        )
    )
    assert first_row.spans == [("name", 7, 15)]
    assert np.mean([row.spans == [("name", 7, 15)] for row in held_out_rows]) >= 0.95


def test_falls_back_to_patterns_without_training_data(spark):
    untrained_tagger = span_tagger.train(
        generate_labelled_passages(make_documents(spark, []))
    )
    assert detect_pii(
        make_documents(spark, ["a@b.c"]), untrained_tagger
    ).first().spans == [("email", 0, 5)]
    assert detect_pii(make_documents(spark, []), untrained_tagger).collect() == []
