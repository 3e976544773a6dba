"""Column expressions shared by several operators. They run in the JVM."""

import codecs
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
)

from riskframe.functions.arrays import evaluate_once

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def running_sums(values: Column) -> Column:
    """Compute prefix sums of an integer array by doubling strides: O(n log n), versus O(n^2) for appending."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(steps, initial, scan_step)

    return evaluate_once(values.cast("array<bigint>"), scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring ``[start, end)`` for each span, using zero-based code point offsets.

    Spark scans a string from the beginning for every substring. Slicing fixed-width UTF-32 takes linear time overall.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded,
            (4 * span.start + 1).cast("int"),
            (4 * (span.end - span.start)).cast("int"),
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    return evaluate_once(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
