import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskframe.llm.expressions import SPANS_TYPE
from riskframe.llm.queries import read_documents, secret_spans
from riskframe.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    Rule,
    find_secrets,
    mask_spans,
)
from riskframe.llm.trigram_index import build_index, search
from riskframe.llm.trigram_queries import ANY_TEXT, AllOf, AnyOf, derive_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    uses_python_workers,
)
from tests.support import make_df, collect_sorted_rows

# All credentials in this file are fake test values.
KNOWN_FORMAT_SECRETS = [
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 20,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "Authorization: Bearer " + "x" * 20,
    "db://user:madeup@example.com",
]
FRAGMENTS = [
    "ToKen",
    "API_KEY",
    "apikey",
    "passwd",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "AKIA",
    "ABCD1234",
    "0a" * 8,
]


def base_scan_by_brute_force(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_by_brute_force(text):
    format_spans = [
        (rule.kind, *match.span())
        for rule in FORMAT_RULES
        for match in re.finditer(rule.pattern, text, re.A)
    ]
    return sorted(
        base_scan_by_brute_force(text) + format_spans, key=lambda span: span[1]
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


def test_derives_trigram_query_from_regex_structure():
    assert derive_query("AKIA[A-Z0-9]+") == AllOf(("aki", "kia"))
    assert derive_query("(abc|de[fg]).*xyz") == AllOf(
        (AnyOf(("abc", "def", "deg")), "xyz")
    )
    assert [rule.kind for rule in RULES if derive_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]
    for pattern in [
        "abc|x",
        "(abc)?",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "ab[c[d]]ef",
        "äöü",
    ]:
        assert derive_query(pattern) == ANY_TEXT


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Abc", "cab", "[ab]", "[^a]", ".", r"\b", "(?=a)"]),
    lambda inner: st.builds(
        str.format, st.sampled_from(["{}{}", "{}{}", "(?:{}|{})"]), inner, inner
    )
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"]),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "bc", "Abc", "cab", " "]), max_size=8).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        matches_query(derive_query(pattern), match[0])
        for match in re.finditer(pattern, text)
    )


def test_spans_match_brute_force(spark):
    rng = random.Random(5)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(400)]
    overlapping_assignments = "token=secret = abcdefghij"
    many_secrets_text = generate_text(1, 100_000) + " é token=abcdefgh" * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        overlapping_assignments,
        many_secrets_text,
        *(f"é {secret} x" for secret in KNOWN_FORMAT_SECRETS),
    ]
    result_df = find_secrets(
        make_documents(spark, texts).withColumns(
            dict.fromkeys(["secrets", "names", "row"], lit(1))
        )
    )
    actual = [list(map(tuple, row.secrets)) for row in collect_sorted_by_id(result_df)]
    assert actual == [scan_by_brute_force(text or "") for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert not uses_python_workers(result_df)


def test_prebuilt_index_prunes_candidates_for_new_rule(spark):
    docs_df = make_documents(spark, ["a PIN=1234", "pin n=1", "in= pin", None, "ab"])
    index = build_index(docs_df)
    assert collect_sorted_rows(
        search(index, {"pin": derive_query("(?i)pin=[0-9]+")})
    ) == [(0, ["pin"]), (2, ["pin"])]
    result_df = find_secrets(docs_df, [Rule("pin", "(?i)pin=[0-9]+")], index)
    assert [row.secrets for row in collect_sorted_by_id(result_df)] == [
        [("pin", 2, 10)],
        [],
        [],
        [],
        [],
    ]


def test_rows_with_null_or_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1, -1)
        for text in ("token=abcdefgh", "clean")
    ]
    actual = find_secrets(make_df(spark, "doc_id BIGINT, text STRING", rows)).collect()
    assert (
        sorted((row.text, len(row.secrets)) for row in actual)
        == [("clean", 0)] * 4 + [("token=abcdefgh", 1)] * 4
    )
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_masking_merges_overlapping_spans(spark):
    cases = {
        "*23*78*": [(0, 2), (4, 6), (6, 7), (9, 10)],
        "é*9": [(1, 8), (2, 3), (5, 9)],
        "*": [(0, 10)],
        "é123456789": [],
    }
    rows = [
        (masked, "é123456789", [("k", *span) for span in spans])
        for masked, spans in cases.items()
    ]
    df = make_df(
        spark,
        f"wanted STRING, text STRING, spans {SPANS_TYPE}",
        [*rows, (None, None, [])],
    )
    assert all(
        expected == actual
        for expected, actual in collect_sorted_rows(
            df, "wanted", mask_spans(df.text, df.spans, "*")
        )
    )


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError):
        find_secrets(
            make_documents(spark, []), [Rule("pin", "abc"), Rule("pin", "def")]
        )


def test_sample_corpus_spans_match_brute_force(spark, data_dir):
    for row, doc in zip(
        collect_sorted_by_id(secret_spans(spark, data_dir)),
        collect_sorted_by_id(read_documents(spark, data_dir)),
        strict=True,
    ):
        spans = base_scan_by_brute_force(doc.text)
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
