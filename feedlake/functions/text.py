"""Parse and normalize provider 2's columns, which are all strings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.json_values import ABSENT_TEXT, NULL_TEXT

# Maps accented lowercase Latin letters to their base letters using Unicode NFD decomposition.
ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def is_present(value: Column | str) -> Column:
    """Return true unless the value is missing (null, '' or 'None')."""
    value = _to_column(value)
    return value.isNotNull() & ~value.isin(ABSENT_TEXT, NULL_TEXT)


def null_if_missing(value: Column | str) -> Column:
    """Normalize missing values to null."""
    return F.when(is_present(value), _to_column(value))


def digits_or_null(value: Column | str, min_digits: int, max_digits: int) -> Column:
    """Return the value if it consists of ``min_digits`` to ``max_digits`` ASCII digits, otherwise null."""
    value = _to_column(value)
    return F.when(value.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), value)


def is_positive_integer(value: Column | str) -> Column:
    """Check for a positive integer of one to nine digits. Accepts '07'; rejects '0', '2.0' and '4='."""
    return _to_column(value).rlike(r"\A(?!0+\z)[0-9]{1,9}\z")


def position(value: Column | str) -> Column:
    """Parse a league position as an integer, or return null if it is invalid."""
    return F.when(is_positive_integer(value), _to_column(value).try_cast("int"))


def parse_year(value: Column | str) -> Column:
    """Parse a four-digit year as an integer. Values such as 'c. 1890' and '19011' become null."""
    return digits_or_null(value, 4, 4).try_cast("int")


def name_form(value: Column | str) -> Column:
    """Lowercase a name and strip non-alphanumeric characters so comparisons ignore punctuation."""
    return F.regexp_replace(F.lower(value), r"[^\p{L}\p{Nd}]+", "")


def plain_words(value: Column | str) -> Column:
    """Normalize a name to lowercase, unaccented words separated by single spaces. 'F.C.' becomes 'fc'."""
    unaccented = F.translate(
        F.lower(value), "".join(ACCENT_MAP), "".join(ACCENT_MAP.values())
    )
    stripped = F.regexp_replace(unaccented, r"[.'\p{M}]+", "")
    return F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{Nd}]+", " "))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
