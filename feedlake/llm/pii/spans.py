"""Find PII spans with strict format rules, and generate further, possibly overlapping, candidates.

Every pattern here runs in linear time, regardless of the length of the text or its digit runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

EMAIL_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IPV4 = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# NUMERIC finds the runs that contain all matches of the three numeric patterns. DIGITS finds the groups within a run.
NUMERIC = re.compile(r"[0-9][ ().0-9-]*+")
DIGITS = re.compile(r"[0-9]+")
# Candidate limits for each kind: (min digits, max digits, max groups).
DIGIT_SHAPES = {"card": (13, 19, 5), "phone": (7, 15, 6), "ssn": (9, 9, 3)}

_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
OBFUSCATED_DOMAIN = re.compile(
    rf"(?:[\[(]at[\])] ?| at | @ )[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{2,63}}+){{1,4}}",
    re.I,
)
OBFUSCATED_DOT = re.compile(r"[\[( ]dot[\]) ]", re.I)
# Access key prefixes of well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
KEY_WITHOUT_DIGITS = re.compile(
    rf"(?<![\w-])(?:{'|'.join(KEY_PREFIXES)})[A-Za-z]{{16,}}+(?![\w-])"
)
# These patterns are only applied to lines that contain a digit.
CODE_PATTERNS = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "secret": re.compile(
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+"
    ),
}


class Span(NamedTuple):
    """A PII kind and its half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def find_rule_based_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers with a valid check digit, and phone numbers with a country code.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    rules = (
        ("ip", IPV4, is_ipv4),
        (
            "card",
            CARD,
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        ("phone", PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
    )
    for start, end in _find_numeric_runs(text):
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans whose format could be PII. Most candidates are false positives, and many overlap."""
    yield from _find_obfuscated_emails(text)
    if any(prefix in text for prefix in KEY_PREFIXES):
        yield from (
            Span("secret", *match.span()) for match in KEY_WITHOUT_DIGITS.finditer(text)
        )
    for start, end in _find_numeric_runs(text):
        yield from _find_digit_groups(text, start, end)
    line_end = 0
    while digit_match := DIGITS.search(text, line_end):
        line_start, line_end = text.rfind("\n", 0, digit_match.start()) + 1, text.find(
            "\n", digit_match.end()
        ) + 1 or len(text)
        for kind, pattern in CODE_PATTERNS.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, line_start, line_end)
            )


def extract_digits(value: str) -> str:
    return "".join(DIGITS.findall(value))


def is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        octet.isdigit() and len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def is_unambiguous_email(value: str) -> bool:
    """Return whether an obfuscated email is distinguishable from a website mention like "look at example.com"."""
    return " at " not in value.lower() or bool(OBFUSCATED_DOT.search(value))


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain first, then scan backwards for the local part, to avoid work on words without an at sign."""
    cursor = 0
    for match in EMAIL_DOMAIN.finditer(text):
        before = text[cursor : match.start()]
        start = cursor + len(before.rstrip(EMAIL_LOCAL))
        if start < cursor + len(before):
            yield Span("email", start, match.end())
            cursor = match.end()
        else:
            cursor = match.start() + 1


def _find_obfuscated_emails(text: str) -> list[Span]:
    """Find obfuscated emails. Spans may overlap, since the apparent domain of one can be the local part of the next."""
    spans, cursor, ambiguous_end = [], 0, 0
    for match in OBFUSCATED_DOMAIN.finditer(text):
        before = text[cursor : match.start()].removesuffix(" ")
        start = cursor + len(before.rstrip(EMAIL_LOCAL))
        if start < cursor + len(before):
            is_unambiguous = is_unambiguous_email(match[0])
            if is_unambiguous and start < ambiguous_end:
                # In "me at jo.doe [at] example.org", the first "at" is an ordinary word, so drop that match.
                spans.pop()
            spans.append(Span("email", start, match.end()))
            ambiguous_end = 0 if is_unambiguous else match.end()
        cursor = match.start() + 1
    return spans


def _find_numeric_runs(text: str) -> Iterator[tuple[int, int]]:
    """Return the bounds of each numeric run, including the preceding character, which may be ``+`` or ``(``."""
    return (
        (max(match.start() - 1, 0), match.end())
        for match in NUMERIC.finditer(text)
        if len(match[0]) >= 7
    )


def _find_digit_groups(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield each window of adjacent digit groups that could form one number, even within a longer run."""
    groups = [match.span() for match in DIGITS.finditer(text, start, end)]
    for i, (span_start, _) in enumerate(groups):
        phone_start = span_start - (text[span_start - 1 : span_start] in ("+", "("))
        digit_count = 0
        for group_count, (group_start, group_end) in enumerate(groups[i : i + 6], 1):
            digit_count += group_end - group_start
            for kind, (min_digits, max_digits, max_groups) in DIGIT_SHAPES.items():
                if (
                    min_digits <= digit_count <= max_digits
                    and group_count <= max_groups
                ):
                    yield Span(
                        kind, phone_start if kind == "phone" else span_start, group_end
                    )
