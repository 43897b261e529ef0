"""Generate labelled examples from an unlabelled corpus by injecting synthetic PII and hard negatives into its text.

In a template, ``9`` is any digit, ``8`` a digit from 2 to 8, ``1`` a literal, ``A`` an uppercase letter, ``f`` a
hexadecimal digit, ``X`` an uppercase letter or digit, and ``x`` any letter or digit.
"""

from __future__ import annotations

import random
import string

from feedlake.llm.pii.features import PII_KEYWORDS, NON_PII_KEYWORDS, iban_remainder
from feedlake.llm.pii.spans import DIGITS, KEY_PREFIXES, Span, passes_luhn

ALPHABETS = {
    "9": string.digits,
    "8": "2345678",
    "A": string.ascii_uppercase,
    "f": "0123456789abcdef",
    "X": string.ascii_uppercase + string.digits,
    "x": string.ascii_letters + string.digits,
}

# Formats that are PII in any context. Check digits and key prefixes are added when a value is sampled.
UNAMBIGUOUS_TEMPLATES = {
    "email": [
        *(
            "xxxxx [at] xxxxxx [dot] com",
            "xxx.xxxx(at)xxxxx.org",
            "xxxxxx at xxxx dot net",
            "xxxx9 @ xxxxx.de",
        ),
        *("xxxx at xxxxxxx [dot] com", "xx.xxx at xxxxx(dot)org"),
    ],
    "ip": [
        "2001:fff:ffff::ff:ffff",
        "2a0f:ffff:ff:ffff:ffff:fff:ffff:ffff",
        "26ff:ffff::f",
    ],
    "card": [
        *("4999999999999999", "5199 9999 9999 9999", "4999-9999-9999-9999"),
        *("3799 999999 99999", "4999.9999.9999.9999"),
    ],
    "phone": [
        *(
            "+1 (999) 999-9999",
            "+1 899 899 9999",
            "+1-899-899-9999",
            "+89 99 9999 9999",
            "+89 9 99 99 99 99",
        ),
        *(
            "+89 999 9999999",
            "+89999999999",
            "(899) 899-9999",
            "899-899-9999",
            "899.899.9999",
            "08 99 99 99 99",
        ),
    ],
    "iban": [
        "DE99 9999 9999 9999 9999 99",
        "GB99AAAA99999999999999",
        "ES99 9999 9999 9999 9999 9999",
    ],
    "ssn": ["189-89-8999", "489-89-8999"],
    "secret": ["X" * 16, "A" * 16, "x" * 36, "x" * 24],
}
# Formats that are PII only when preceded by a PII keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ["xxxx at xxxxx.de", "xxxxxx at xxxxxxx.com", "xxxxx at xxxx.xxxxxxx.org"],
    "card": ["9999999999999999", "9999 9999 9999 9999"],
    "phone": [
        "8999999999",
        "899-9999",
        "899 899 999",
        "089 9999999",
        "0899 999 9999",
        "899 99 99 99",
        "899 899 9999",
    ],
    "ssn": ["489898999", "189 89 8999"],
    "secret": [
        "e9" + "f" * 38,
        "e9" + "f" * 30,
        "e9" + "f" * 16,
        "A9" + "x" * 22,
        "A9" + "x" * 8,
        "e9xxxxxx",
    ],
}
NON_PII_TEMPLATES = [
    *(
        "2019-08-18",
        "18.08.2019",
        "1899-1899",
        "2019-08-18 18:08:08",
        "8.99.999.9999",
        "10.0.19999.999",
        "99.999999",
    ),
    *(
        "8 999 999",
        "89.999.999",
        "899 999 999 999",
        "978-8-99-999999-9",
        "9999999",
        "99999999",
        "1699999999999",
    ),
    *(
        "99 99 99 99 99 99",
        "999 99 9999 9 999",
        "9999 999 99",
        "8.9 8.9 8.9 8.9",
        "99999-9999",
        "(2019) 899-899",
    ),
    *(
        "ffffffff-ffff-4fff-ffff-ffffffffffff",
        "AA-99999-XX",
        "AA99XXXXXXXXXXXX",
        "ff:ff:ff:ff:ff:ff",
        "AAAA9999",
    ),
    *(
        "e9" + "f" * 62,
        "IMG_20190818",
        "189.189.89.189",
        "89.89.189.89",
        "+8.9999999",
        "9" * 10,
        "9" * 17,
    ),
]


def inject_synthetic_examples(
    corpus_text: str, seed: int, count: int
) -> tuple[str, list[Span]]:
    """Insert ``count`` synthetic values between excerpts of ``corpus_text``. Return the text and its PII spans."""
    rng = random.Random(seed)
    words = [
        word
        for word in corpus_text.split()
        if "@" not in word and not DIGITS.search(word)
    ] or ["and"]
    text, spans = "", []
    for _ in range(count):
        start = rng.randrange(len(words))
        # Occasionally leave no words between two values, as in a table.
        text += "".join(
            f"{word} " for word in words[start : start + rng.choice([0, 3, 6, 9, 12])]
        )
        kind, keyword, value = _sample_value(rng)
        prefix = rng.choice(
            ["{} ", "{}: ", "{}=", '{} = "', "{} is ", "{} number ", "{} me on "]
        ).format(keyword)
        text += prefix * bool(keyword)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + (
            '" '
            if text.endswith('"')
            else rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        )
    return text, spans


def _sample_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a ``(kind, keyword, value)`` tuple. The kind is None for non-PII, and the preceding keyword may be empty."""
    templates = rng.choices(
        [UNAMBIGUOUS_TEMPLATES, AMBIGUOUS_TEMPLATES, {None: NON_PII_TEMPLATES}],
        [4, 3, 3],
    )[0]
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, kind_templates in templates.items()
            for template in kind_templates
        ]
    )
    value = "".join(
        rng.choice(ALPHABETS.get(character, character)) for character in template
    )
    if templates is UNAMBIGUOUS_TEMPLATES:
        return (
            kind,
            rng.choice(["", rng.choice(PII_KEYWORDS[kind])]),
            _finalize_value(kind, value, rng),
        )
    if kind and rng.random() < 0.5:
        return kind, rng.choice(PII_KEYWORDS[kind]), value
    if kind == "card" and passes_luhn(value):
        return kind, "", value
    return None, rng.choice(["", rng.choice(NON_PII_KEYWORDS)]), value


def _finalize_value(kind: str, value: str, rng: random.Random) -> str:
    if kind == "card":
        return next(
            filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    return rng.choice(KEY_PREFIXES) + value if kind == "secret" else value
