"""Derive Boolean trigram queries that every match of a regular expression satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII. Unsupported
syntax is treated as matching any text, which can add false positives but never false negatives.
"""

import re
from dataclasses import dataclass
from re import _constants as nodes
from re import _parser

MAX_CLASS_SIZE = 8
MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class AllOf:
    """AND query: every term must match. With no terms, it matches any text."""

    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """OR query: at least one term must match."""

    terms: tuple["Query", ...]


Query = str | AllOf | AnyOf
ANY_TEXT = AllOf(())

_REPEATS = (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT)

# Syntax that Python accepts but interprets differently from Spark: nested or intersected classes, \v, octal escapes.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]")


def derive_query(pattern: str) -> Query:
    """Return the trigram query a text must satisfy to match ``pattern``, or ``ANY_TEXT`` if none can be derived."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return ANY_TEXT


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


def _combine(op: type[AllOf] | type[AnyOf], terms: list[Query]) -> Query:
    if op is AnyOf and ANY_TEXT in terms:
        return ANY_TEXT
    flattened = tuple(
        dict.fromkeys(
            part
            for term in terms
            for part in (term.terms if isinstance(term, op) else [term])
        )
    )
    return flattened[0] if len(flattened) == 1 else op(flattened)


def _as_query(analysis: set[str] | Query) -> Query:
    """Convert a subpattern's analysis, either the exact set of strings it matches or already a query, to a query."""
    if not isinstance(analysis, set):
        return analysis
    clauses = [
        _combine(AllOf, [word[start : start + 3] for start in range(len(word) - 2)])
        for word in sorted(analysis)
    ]
    return _combine(AnyOf, clauses)


def _analyze_sequence(items: _parser.SubPattern) -> set[str] | Query:
    required_terms, exact_strings = [], {""}
    for analysis in (_analyze_node(*item) for item in items):
        if (
            isinstance(analysis, set)
            and len(exact_strings) * len(analysis) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                left + right for left in exact_strings for right in analysis
            }
        else:
            required_terms += _as_query(exact_strings), _as_query(analysis)
            exact_strings = analysis if isinstance(analysis, set) else {""}
    return (
        _combine(AllOf, [*required_terms, _as_query(exact_strings)])
        if required_terms
        else exact_strings
    )


def _analyze_node(opcode: int, value) -> set[str] | Query:
    if opcode is nodes.LITERAL:
        return _analyze_char_class([(opcode, value)])
    if opcode is nodes.IN:
        return _analyze_char_class(value)
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode is nodes.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is nodes.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        if min_repeats == 0:
            return (
                _analyze_alternation([{""}, _analyze_sequence(body)])
                if max_repeats == 1
                else ANY_TEXT
            )
        prefix_analysis = _analyze_sequence(list(body) * min(min_repeats, 3))
        return (
            prefix_analysis
            if min_repeats == max_repeats <= 3
            else _as_query(prefix_analysis)
        )
    return ANY_TEXT


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine(AnyOf, [_as_query(branch) for branch in branches])


def _analyze_char_class(members: list[tuple]) -> set[str] | Query:
    if any(opcode not in (nodes.LITERAL, nodes.RANGE) for opcode, _ in members):
        return ANY_TEXT
    bounds = [
        (value, value) if opcode is nodes.LITERAL else value
        for opcode, value in members
    ]
    if any(high > 127 for _, high in bounds):
        return ANY_TEXT
    characters = {
        chr(code_point).lower()
        for low, high in bounds
        for code_point in range(low, high + 1)
    }
    return characters if len(characters) <= MAX_CLASS_SIZE else ANY_TEXT
