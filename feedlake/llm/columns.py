"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stash_columns(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Add the named working columns and give all input columns temporary names to avoid collisions."""
    return df.select("*", *working_cols.values()).toDF(
        *map(_stashed_name, range(len(df.columns))), *working_cols
    )


def restore_columns(df: DataFrame, original: DataFrame, *outputs: str) -> DataFrame:
    """Restore the stashed columns of ``original`` and append ``outputs``, replacing inputs of the same name."""
    cols = [
        F.col(_stashed_name(i)).alias(name)
        for i, name in enumerate(original.columns)
        if name.lower() not in outputs
    ]
    return df.select(*cols, *outputs)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    stashed_df = stash_columns(df, record=struct_col)
    return restore_columns(
        stashed_df.select("*", "record.*"),
        df,
        *stashed_df.schema["record"].dataType.names,
    )


def _stashed_name(position: int) -> str:
    return f"_input_{position}"
