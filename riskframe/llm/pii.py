"""Detect PII in text, using regex patterns for standard formats and a trained tagger for the rest."""

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.batches import text_or_empty, with_batch_columns
from riskframe.llm.expressions import SPANS_TYPE
from riskframe.llm.pii_patterns import (
    PATTERNS,
    find_candidate_ranges,
    extract_valid_spans,
    pattern_spans,
)
from riskframe.llm.span_tagger import Span, Tagger, build_symbol_table, predict_spans


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan each ``text`` in full and add ``pattern_spans`` (regex matches) and ``spans`` (regex and tagger matches).

    A tagged span is added if it is valid for its kind and is not contained in a regex span. Spans have a
    ``kind``, a ``start`` and an exclusive ``end``, as 0-based code point offsets. They are sorted by start, then
    by kind in ``PATTERNS`` order. No shuffle is needed, and the tagger's weights are only a few kilobytes.
    Inference skips windows that cannot contain a valid span, which does not affect the results.

    Null and empty texts have no spans. Rows are scanned independently, including duplicates. Existing columns are
    preserved unless they share a name with an output column.
    """
    kind_ranks = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }

    def sort_spans(spans: list[Span]) -> list[Span]:
        return sorted(spans, key=lambda span: (span[1], kind_ranks[span[0]], span[2]))

    def make_batch_detector():
        symbol_table = build_symbol_table()

        def detect_batch(batch: pa.Array) -> tuple[list, list]:
            texts = batch.to_pylist()
            regex_spans = [sort_spans(pattern_spans(text)) for text in texts]
            candidate_ranges = [
                find_candidate_ranges(text, tagger.kinds) for text in texts
            ]
            extra_spans = map(
                _additional_spans,
                texts,
                regex_spans,
                predict_spans(tagger, texts, symbol_table, candidate_ranges),
            )
            return regex_spans, [
                sort_spans(known + extra)
                for known, extra in zip(regex_spans, extra_spans)
            ]

        return detect_batch

    return with_batch_columns(
        docs,
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
        make_batch_detector,
        text_or_empty(),
    )


def _additional_spans(text: str, known: list[Span], tagged: list[Span]) -> list[Span]:
    """Return the valid tagged spans not contained in any known span. Both inputs must be sorted by start."""
    extra_spans, known_idx, max_known_end = [], 0, 0
    for kind, start, end in (
        subspan for span in tagged for subspan in extract_valid_spans(text, span)
    ):
        while known_idx < len(known) and known[known_idx][1] <= start:
            known_idx, max_known_end = known_idx + 1, max(
                max_known_end, known[known_idx][2]
            )
        if end > max_known_end:
            extra_spans.append((kind, start, end))
    return extra_spans
