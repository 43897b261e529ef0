"""Extract typed values from parsed JSON.

Values are Spark variants, because a provider's array can mix objects with nulls, scalars and
strings that only look like JSON. A missing key is SQL null; a JSON null is a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# String representations of missing, null and boolean values in the raw tables.
ABSENT_TEXT = ""
NULL_TEXT = "None"
TRUE_TEXT = "True"
FALSE_TEXT = "False"

# Types that any JSON object or array can be cast to without copying its content.
ANY_OBJECT = "struct<>"
ANY_ARRAY = "array<struct<>>"


def object_entries(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def is_array(value: Column) -> Column:
    return value.try_cast(ANY_ARRAY).isNotNull()


def is_object(value: Column) -> Column:
    return value.try_cast(ANY_OBJECT).isNotNull()


def json_type(value: Column) -> Column:
    """Return 'object', 'array', 'null', 'string', 'boolean' or 'number', or null for a missing value."""
    dtype = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(F.is_variant_null(value), "null")
        .when(dtype == "STRING", "string")
        .when(dtype == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def text(value: Column) -> Column:
    """Convert a value to a non-null string for the raw tables: '' if missing, 'None' for a JSON null."""
    return F.when(value.isNull(), ABSENT_TEXT).otherwise(
        F.coalesce(text_or_null(value), F.lit(NULL_TEXT))
    )


def text_or_null(value: Column) -> Column:
    """Like ``text``, but missing keys and JSON nulls become SQL nulls. Objects and arrays are serialized as JSON."""
    dtype = F.schema_of_variant(value)
    as_string = value.try_cast("string")
    return (
        F.when(dtype.isin("STRING", "BIGINT"), as_string)
        .when(as_string == "true", TRUE_TEXT)
        .when(as_string == "false", FALSE_TEXT)
        # Spark formats 1921.0 as 1921, which would be mistaken for an integer downstream.
        .when(
            as_string.try_cast("bigint").isNotNull(), F.concat(as_string, F.lit(".0"))
        )
        .otherwise(as_string)
    )


def string(value: Column) -> Column:
    """Return a JSON string, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer(value: Column) -> Column:
    """Return a JSON integer that fits in a bigint, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def string_or_digits(value: Column) -> Column:
    """Return a JSON string unchanged, an integer as a decimal string, or null for any other value."""
    dtype = F.schema_of_variant(value)
    as_string = value.try_cast("string")
    overflows_bigint = (
        dtype.like("DECIMAL(%,0)") & as_string.try_cast("bigint").isNull()
    )
    return F.when(dtype.isin("STRING", "BIGINT") | overflows_bigint, as_string)


def whole_number(value: Column) -> Column:
    """Parse a JSON integer or an optionally signed digit string as a bigint; otherwise return null."""
    dtype = F.schema_of_variant(value)
    as_string = value.try_cast("string")
    is_integer_string = (dtype == "STRING") & as_string.rlike(r"\A[+-]?[0-9]+\z")
    return F.when((dtype == "BIGINT") | is_integer_string, as_string.try_cast("bigint"))


def length(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other value."""
    return F.array_size(value.try_cast(ANY_ARRAY))
