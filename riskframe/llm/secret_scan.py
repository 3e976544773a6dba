"""Detect and mask credentials in text using only native Spark expressions.

Each rule's pattern is converted to a Boolean query against the trigram index, and the pattern runs only on the
candidate documents that the query returns. A rule with no required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    flatten,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskframe.folders import materialize
from riskframe.functions.arrays import evaluate_once
from riskframe.llm.expressions import (
    SPANS_TYPE,
    columns_except,
    running_sums,
    substrings,
)
from riskframe.llm.tables import broadcast_if_small
from riskframe.llm.trigram_index import build_index, search
from riskframe.llm.trigram_queries import ANY_TEXT, derive_query, trigrams_of


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, using the leftmost non-overlapping matches of ``pattern``.

    The pattern must never match the empty string. A match is discarded and not retried if its capture ``group``
    has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[\s\S]{0,16384}?-----END [A-Z ]{0,20}PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*)",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"(?i)authorization: *bearer +[A-Za-z0-9._~+/=-]{16,}"),
    Rule("url_password", r"://[A-Za-z0-9._%+-]{1,64}:[^\s:@/]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan each ``text`` in full and add ``secrets``: the ``kind``, ``start`` and ``end`` of every match.

    Positions are 0-based code point offsets with an exclusive end. Spans are sorted by start, then by rule; spans
    from different rules may overlap. ``index`` is a persisted ``build_index`` result for these documents; if it is
    omitted, only the trigrams that the rules need are indexed. Texts are shuffled only if the candidate set is too
    large to broadcast and the documents are not bucketed by ``doc_id``.

    Null and empty texts have no secrets. Every row is verified against its own text, even with a null or duplicate
    ``doc_id``. An existing ``secrets`` column is replaced; all other columns are preserved.
    """
    kinds = [rule.kind for rule in rules]
    if not rules or len(set(kinds)) < len(kinds):
        raise ValueError("Give at least one rule, and each a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := derive_query(rule.pattern)) != ANY_TEXT
    }
    rows = docs.select(
        struct(*columns_except(docs, ["secrets"])).alias("row"), "doc_id"
    )
    if queries:
        if index is None:
            index = build_index(docs, set().union(*map(trigrams_of, queries.values())))
        candidates = materialize(search(index, queries), "secret-candidates")
        rows = rows.join(broadcast_if_small(candidates), "doc_id", "left")

    def is_candidate(kind: str) -> Column:
        return (
            isnull("doc_id") | array_contains("names", kind)
            if kind in queries
            else lit(True)
        )

    text = coalesce(col("row.text"), lit(""))
    spans_per_rule = [
        when(is_candidate(rule.kind), _match_spans(text, rule)) for rule in rules
    ]
    secrets = _sort_spans(flatten(array_compact(array(*spans_per_rule))), kinds)
    return rows.withColumn("secrets", secrets).select("row.*", "secrets")


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span with ``mask``, merging overlapping or adjacent spans. Null text stays null."""
    # With starts and ends sorted independently, each unmasked gap runs from the nth end to the (n + 1)th start.
    starts = array_append(sort_array(spans.start), F.length(text).cast("long"))
    ends = array_prepend(sort_array(spans.end), lit(0).cast("long"))
    gaps = arrays_zip(ends.alias("start"), starts.alias("end"))
    unmasked = F.filter(
        gaps, lambda gap, i: (gap.end > gap.start) | (i == 0) | (i == size(spans))
    )
    return when(
        size(spans) > 0, array_join(substrings(text, unmasked), mask)
    ).otherwise(text)


def _match_spans(text: Column, rule: Rule) -> Column:
    """Return a rule's spans, or null if its pattern has no match. Offsets are running sums of match and gap lengths."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda value: F.length(value))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(split(text, rule.pattern)), 1, size(match_lengths)
        )
        ends = running_sums(
            zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
        )
        group_lengths = get_group_lengths(rule.group) if rule.group else match_lengths
        matches = arrays_zip(
            ends.alias("end"),
            match_lengths.alias("size"),
            group_lengths.alias("measured"),
        )
        valid_matches = F.filter(
            matches, lambda match: match.measured >= rule.min_length
        )
        spans = transform(
            valid_matches,
            lambda match: struct(lit(rule.kind), match.end - match["size"], match.end),
        )
        return when(size(match_lengths) > 0, spans.cast(SPANS_TYPE))

    return evaluate_once(get_group_lengths(0), build_spans)


def _sort_spans(spans: Column, kinds: list[str]) -> Column:
    keyed = transform(
        spans,
        lambda span: struct(
            span.start, array_position(lit(kinds), span.kind), span.alias("span")
        ),
    )
    return transform(sort_array(keyed), lambda entry: entry.span)
