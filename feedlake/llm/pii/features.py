"""Extract format and context features for candidate PII spans."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Sequence

import numpy as np

from feedlake.llm.pii.spans import (
    DIGITS,
    KEY_PREFIXES,
    KINDS,
    Span,
    extract_digits,
    is_unambiguous_email,
    passes_luhn,
)

CONTEXT_CHARS = 48
# This many leading characters are enough to identify a candidate's format. Its full length is a separate feature.
FORMAT_CHARS = 200

# Context keywords for each kind of PII, in English, German, French and Spanish.
PII_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo".split(),
    "ip": "ip address host client login adresse dirección".split(),
    "card": "card visa mastercard amex credit karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil".split(),
    "iban": "iban account bank transfer konto compte virement cuenta".split(),
    "ssn": "ssn social security taxpayer".split(),
    "secret": "password passwd secret token key apikey bearer passwort passe contraseña clave".split(),
}
# Context keywords for non-personal numbers and identifiers.
NON_PII_KEYWORDS = """order invoice serial sku isbn version build commit sha checksum ticket tracking total population
    model timestamp bestellung rechnung commande facture pedido factura""".split()

LETTERS = re.compile(r"[^\W\d_]+")
NUMBER_BEFORE = re.compile(r"([0-9]+)([ ().-]{1,2})\Z")
NUMBER_AFTER = re.compile(r"([ ().-]{1,2})([0-9]+)(\.[0-9])?")
DATE = re.compile(
    r"(19|20)\d\d[-.][01]\d[-.][0-3]\d|[0-3]?\d[-.][0-3]?\d[-.](19|20)\d\d|(1\d|20)\d\d-(1\d|20)\d\d"
)
SSN = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")


def feature_matrix(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Build a feature matrix with one row per span."""
    return np.array(
        [
            [*_format_features(text, span), *_context_features(text, span)]
            for span in spans
        ],
        np.float32,
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _format_features(text: str, span: Span) -> list[float]:
    value = text[span.start : min(span.end, span.start + FORMAT_CHARS)]
    group_lengths = [len(group) for group in DIGITS.findall(value)] or [0]
    return [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, value),
        span.end - span.start,
        sum(group_lengths),
        len(group_lengths),
        *(
            group_lengths[0],
            group_lengths[len(group_lengths) // 2],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        int(extract_digits(value)[:1] or -1),
        *(value.count(character) for character in "+(.- "),
        value.count("(") - value.count(")"),
        sum(map(str.isupper, value)) / len(value),
        not value.strip("0123456789abcdef-"),
        bool(DATE.match(value)),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    words = LETTERS.findall(before.lower())[::-1]
    left = NUMBER_BEFORE.search(before)
    right = NUMBER_AFTER.match(after)

    def keyword_distance(keywords: Sequence[str]) -> int:
        return next(
            (distance for distance, word in enumerate(words) if word in keywords),
            CONTEXT_CHARS,
        )

    return [
        keyword_distance(PII_KEYWORDS[span.kind]),
        keyword_distance(NON_PII_KEYWORDS),
        before.rstrip(" \"'").endswith((":", "=")),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.endswith(("/", "#", "$", "€", "_", "-")),
        len(left[1]) if left else 0,
        len(right[2]) if right else 0,
        bool(left and left[2] != " " or right and right[1] not in (" ", ". ")),
        bool(right and right[3]),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(value)
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return bool(SSN.fullmatch(extract_digits(value)))
        case "secret":
            return value.startswith(KEY_PREFIXES)
        case "email":
            return is_unambiguous_email(value)
        case "phone":
            return value.startswith(("+", "(", "0"))
    try:
        return bool(ipaddress.ip_address(value))
    except ValueError:
        return False
