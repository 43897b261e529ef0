"""Conform DataFrames to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from feedlake.functions import text

# The maximum number of digits that always fits in a 64-bit integer.
MAX_DIGITS = 18


class MissingColumns(ValueError):
    """Raised when a DataFrame is missing columns declared in the schema."""


def select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and drop the rest."""
    _require_columns(df, schema)
    return df.to(schema)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``select_schema_columns``, but cast strings to the declared types. Failed casts become null.

    The added ``misfit`` column names the first column that failed to cast. Missing values are not failures.
    """
    fields = _fields_to_cast(df, schema)
    converted = df.withColumns(
        {
            "misfit": _first_cast_failure(fields),
            **{f.name: _cast_field(f) for f in fields},
        }
    )
    return converted.select(*schema.names, "misfit")


def split_cast_failures(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the successfully cast rows, and the failed rows with their original strings and ``misfit``."""
    fields = _fields_to_cast(df, schema)
    is_valid = F.col("misfit").isNull()
    flagged = df.select(*schema.names, _first_cast_failure(fields).alias("misfit"))
    valid_df = flagged.filter(is_valid).withColumns(
        {f.name: text.null_if_missing(f.name).try_cast(f.dataType) for f in fields}
    )
    return valid_df.drop("misfit"), flagged.filter(~is_valid)


def _require_columns(df: DataFrame, schema: StructType) -> None:
    available = set(df.columns)
    missing = [name for name in schema.names if name not in available]
    if missing:
        raise MissingColumns(f"the rows lack the declared columns {', '.join(missing)}")


def _fields_to_cast(df: DataFrame, schema: StructType) -> list[StructField]:
    _require_columns(df, schema)
    return [
        field
        for field in schema
        if isinstance(df.schema[field.name].dataType, StringType)
        and not isinstance(field.dataType, StringType)
    ]


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return text.digits_or_null(field.name, 1, MAX_DIGITS).try_cast(field.dataType)
    return text.null_if_missing(field.name).try_cast(field.dataType)


def _first_cast_failure(fields: list[StructField]) -> Column:
    failures = [
        F.when(text.is_present(f.name) & _cast_field(f).isNull(), f.name)
        for f in fields
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))
