"""Regex patterns for standard PII formats, and validators for tagged spans."""

import ipaddress
import re
from collections.abc import Callable, Sequence

import regex

from riskframe.llm.span_tagger import Span

_PREFILTER = re.compile(r"[0-9@]")
_AT = r"(?:\s?[\[({<](?:at|@)[\])}>]\s?|\s(?:at|@)\s|@)"
_DOT = r"(?:\s?[\[({<](?:dot|\.)[\])}>]\s?|\sdot\s|\.)"


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of a digit string, which is 0 for a valid number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _is_card(text: str) -> bool:
    return 14 <= len(_digits(text)) <= 19 and luhn_checksum(_digits(text)) == 0


def _has_valid_octets(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_ip_address(text: str) -> bool:
    try:
        return not ipaddress.ip_address(re.sub(_DOT, ".", text.lower())).is_unspecified
    except ValueError:
        return False


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


# The pattern and match validator for each PII kind. The lookbehinds do not affect the matches: they only stop the
# engine from retrying at every character of a long run that has already failed.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

# Patterns covering every format of each kind. They are too permissive for detection and only validate tagger output.
_SPAN_VALIDATORS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        rf"\b[\w%+-]++(?:{_DOT}[\w%+-]++){{0,5}}{_AT}(?:[\w-]++{_DOT}){{1,5}}[^\W\d_]{{2,}}",
        bool,
    ),
    "ip": (
        rf"\d{{1,3}}(?:{_DOT}\d{{1,3}}){{3}}|[0-9a-f]{{1,4}}(?:::?[0-9a-f]{{1,4}}){{2,7}}",
        _is_ip_address,
    ),
    "card": (r"\d(?:[ .-]?\d)+", _is_card),
    "phone": (r"(?:\+?\d|\(\d+\))[\d ()./-]+\d", _is_phone),
    "ssn": (r"\d{3}-\d{2}-\d{4}", bool),
}

# Every span accepted by a validator contains a match for one of these patterns; a new validator may need a new one.
# Each starts with a fixed character set so that the regex engine can skip ahead.
_DOMAIN = rf"(?i:\s?[\w-]++{_DOT}[\w-])"
_CANDIDATE_PATTERNS = [
    re.compile(rf"@[\])}}>]?{_DOMAIN}"),  # email
    re.compile(rf"[aA][tT][\])}}>\s]{_DOMAIN}"),  # email with "at" spelled out
    re.compile(
        rf"\d(?:(?:[ ()./-]*+\d){{8}}|(?i:{_DOT}\d{{1,3}}){{3}})"
    ),  # card, phone, SSN or IPv4
    re.compile(r":(?i:[0-9a-f]{1,4}::?[0-9a-f])"),  # IPv6
]


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Rejected matches are not retried."""
    if not _PREFILTER.search(text):
        return []
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_ranges(text: str, kinds: Sequence[str]) -> list[tuple[int, int]]:
    """Return ranges that may hold these kinds of PII. A span must overlap one to pass ``extract_valid_spans``."""
    if not _SPAN_VALIDATORS.keys() >= set(kinds):
        return [(0, len(text))] if text else []
    return [
        match.span()
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    ]


def extract_valid_spans(text: str, span: Span) -> list[Span]:
    """Return the subspans of a tagged span that are valid for its kind and do not start or end mid-word.

    Spans of kinds that have no validator, such as names, are accepted unchanged.
    """
    kind, start, end = span
    if kind not in _SPAN_VALIDATORS:
        return [span]
    pattern, is_valid = _SPAN_VALIDATORS[kind]
    subspans = [
        match.span()
        for match in re.compile(pattern, re.I).finditer(text, start, end)
        if is_valid(match[0])
    ]
    adjacent_chars = [
        text[low - 1 : low] + text[high : high + 1] for low, high in subspans
    ]
    return [
        (kind, *subspan)
        for subspan, chars in zip(subspans, adjacent_chars)
        if not any(map(str.isalnum, chars))
    ]
