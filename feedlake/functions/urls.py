"""Build request URLs from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert Spark's form encoding to the percent-encoding the providers expect.
FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}


def percent_encode(value: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``_.-~/``."""
    encoded = F.url_encode(value)
    for form, percent in FORM_TO_PERCENT.items():
        encoded = F.replace(encoded, F.lit(form), F.lit(percent))
    return encoded


def build_query_url(path: str, **parameters: Column) -> Column:
    """Build ``path?name=value&...``, omitting null parameters. Values must already be URL-safe."""
    pairs = [
        F.concat(F.lit(f"{name}="), value.cast("string"))
        for name, value in parameters.items()
    ]
    return F.concat(F.lit(f"{path}?"), F.concat_ws("&", *pairs))
