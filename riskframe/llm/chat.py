"""Format conversations for fine-tuning and parse them back, using only native Spark expressions.

A conversation is formatted as::

    <s>[SYS]Be brief.[/SYS][INST]Hello.[SEP]Anyone there?[/INST][ANS]Yes.</s>[ROLE]tool[/ROLE]42[END]

Consecutive turns with the same role are merged into one block, delimited by ``[SEP]`` so that they can be split
again. A control string inside a text or role is escaped with a backslash after its first character, even if it
already has backslashes there. All other text is unchanged, and message content cannot inject a turn.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from riskframe.folders import materialize
from riskframe.functions.arrays import evaluate_once
from riskframe.llm.expressions import running_sums, substrings
from riskframe.llm.tables import broadcast_if_small
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordered import SplitWindow

BEGIN, SEPARATOR = "<s>", "[SEP]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_OPEN = "[/ROLE]"
OTHER_CLOSE = "[END]"
TRAINED_ROLE = "assistant"

_TURNS_PER_FOLD = 64
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_OPENERS = [*(opener for opener, _ in ROLE_MARKERS.values()), OTHER_OPEN]
_CLOSERS = [*(closer for _, closer in ROLE_MARKERS.values()), OTHER_CLOSE]
CONTROL_STRINGS = (BEGIN, SEPARATOR, OTHER_ROLE, *_OPENERS, *_CLOSERS)


def escape_control_strings(text: Column) -> Column:
    """Escape each control string in ``text`` by inserting a backslash after its first character."""
    return regexp_replace(text, rf"([<\[])(?={_control_suffix_pattern()})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return regexp_replace(text, rf"([<\[])\\(?={_control_suffix_pattern()})", "$1")


def format_conversations(turns: DataFrame, turns_per_part: int = 4096) -> DataFrame:
    """Format rows ``(conv_id, turn, role, text)`` as ``formatted`` texts with their ``loss_spans``.

    The loss spans (zero-based code point offsets ``start`` and ``end``, end exclusive) cover only the assistant's
    texts. Each conversation yields one row with its ``conv_id``, ``part`` 0 and ``n_parts`` 1. Conversations longer
    than ``turns_per_part`` are split into consecutive parts of that size, each aggregated and formatted separately.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty. Duplicate rows are kept as repeated turns. A row with a null ``conv_id`` forms its own conversation.
    Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    normalized_df = turns.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", *filled_cols
    )
    group_keys = ["conv_id", "part", "n_parts"]
    turn_struct = struct(*_TURN_ORDER)
    has_id = isnotnull("conv_id")
    grouped_parts = _assign_parts(normalized_df.filter(has_id), turns_per_part).groupBy(
        *group_keys
    )
    collected_df = grouped_parts.agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    conversations_df = collected_df.union(
        _assign_single_part(normalized_df.filter(~has_id)).select(
            *group_keys, array(turn_struct)
        )
    )

    blocks_df = conversations_df.select(
        *group_keys, _merge_adjacent(col("turns")).alias("blocks")
    )
    segments = array_prepend(
        flatten(transform("blocks", _segments)), _segment(lit(BEGIN))
    )
    return blocks_df.withColumn("segments", segments).select(
        *group_keys,
        array_join("segments.text", "").alias("formatted"),
        _loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into its original ``(role, text)`` turns, unmerged and unescaped."""

    def parse_block(block: Column) -> Column:
        header_and_body = split(block, _regex_alternation(_OPENERS), 2)
        role_cases = [
            when(block.startswith(opener), lit(role))
            for role, (opener, _) in ROLE_MARKERS.items()
        ]
        role = coalesce(
            *role_cases, unescape(substr(header_and_body[0], lit(len(OTHER_ROLE) + 1)))
        )
        texts = transform(split(header_and_body[1], re.escape(SEPARATOR)), unescape)
        return evaluate_once(
            role,
            lambda block_role: transform(
                texts, lambda text: struct(block_role.alias("role"), text.alias("text"))
            ),
        )

    blocks = split(substr(formatted, lit(len(BEGIN) + 1)), _regex_alternation(_CLOSERS))
    return flatten(transform(array_remove(blocks, ""), parse_block))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    return array_join(transform(substrings(formatted, loss_spans), unescape), "")


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _control_suffix_pattern() -> str:
    return rf"\\*+(?:{_regex_alternation(string[1:] for string in CONTROL_STRINGS)})"


def _assign_single_part(df: DataFrame) -> DataFrame:
    return df.withColumns({"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")})


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``n_parts``. Only long conversations have their turns ranked."""
    part_counts_df = df.groupBy("conv_id").agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    long_convs_df = materialize(
        part_counts_df.filter(col("n_parts") > 1), "long-conversations"
    )
    if long_convs_df.isEmpty():
        return _assign_single_part(df)
    long_convs_df = broadcast_if_small(long_convs_df)
    long_turns_df = lookup_join(df, long_convs_df, ["conv_id"], "inner")
    # Any value works as a range boundary for the ranking, so boundaries can be sampled from truncated texts.
    window = SplitWindow.fit(
        long_turns_df.withColumn("text", substring("text", 1, 64)),
        ["conv_id"],
        _TURN_ORDER,
    )
    ranked_df = window.preceding(long_turns_df, sums={"before": lit(1)})
    multipart_df = ranked_df.withColumn(
        "part", floor(col("before") / turns_per_part)
    ).drop("before")
    return _assign_single_part(
        lookup_join(df, long_convs_df, ["conv_id"], "left_anti")
    ).unionByName(multipart_df)


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` blocks."""

    def append_run_end(ends: Column, pos: Column) -> Column:
        is_run_end = ~get(turns, pos).role.eqNullSafe(turns[pos - 1].role)
        return when(is_run_end, array_append(ends, pos)).otherwise(ends)

    def build_block(start: Column, end: Column) -> Column:
        return struct(
            turns[start].role.alias("role"),
            F.slice(turns, start + 1, end - start).text.alias("texts"),
        )

    def build_blocks(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: build_block(coalesce(get(ends, i - 1), lit(0)), end)
        )

    def find_run_ends(chunk_start: Column) -> Column:
        positions = sequence(
            chunk_start, least(chunk_start + _TURNS_PER_FOLD - 1, size(turns))
        )
        return aggregate(positions, array().cast("array<int>"), append_run_end)

    # Each append copies the array, so long conversations are aggregated in chunks.
    return evaluate_once(
        flatten(
            transform(
                sequence(lit(1), size(turns), lit(_TURNS_PER_FOLD)), find_run_ends
            )
        ),
        build_blocks,
    )


def _segment(text: Column, is_trained: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(is_trained).alias("trained"))


def _segments(block: Column) -> Column:
    """Convert a block into segments that alternate between markers and escaped texts."""

    def get_role_marker(marker_index: int, default: Column) -> Column:
        marker_cases = [
            when(block.role == role, lit(markers[marker_index]))
            for role, markers in ROLE_MARKERS.items()
        ]
        return coalesce(*marker_cases, default)

    def build_turn_segments(text: Column, i: Column) -> Column:
        opener = get_role_marker(
            0,
            concat(
                lit(OTHER_ROLE), escape_control_strings(block.role), lit(OTHER_OPEN)
            ),
        )
        prefix = when(i == 0, opener).otherwise(SEPARATOR)
        return array(
            _segment(prefix),
            _segment(escape_control_strings(text), block.role == TRAINED_ROLE),
        )

    return concat(
        flatten(transform(block.texts, build_turn_segments)),
        array(_segment(get_role_marker(1, lit(OTHER_CLOSE)))),
    )


def _loss_spans(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        return when(
            segment.trained,
            struct((end - length(segment.text)).alias("start"), end.alias("end")),
        )

    end_offsets = running_sums(
        transform(segments, lambda segment: length(segment.text))
    )
    return array_compact(zip_with(segments, end_offsets, build_span))
