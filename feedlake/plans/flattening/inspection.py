"""Run individual flattening stages over all stored replies.

When a team is missing from a table, these jobs show which stage dropped it: the body failed to
parse, the element was null or not an object, or the value is under a different key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.functions import json_values as js
from feedlake.operators.frames import union_labelled
from feedlake.operators.payloads import (
    document_as,
    parse_ok_responses,
    drop_null_elements,
    elements,
    flatten_deduplicated,
    keep_objects,
    parse_bodies,
)
from feedlake.schemas import REPLY_TABLES
from feedlake.sources.endpoints import PROVIDER_2_ENDPOINTS
from feedlake.sources.stored_replies import deduplicate_replies
from feedlake.sources.tables import load_table

ELEMENT_KEY = ("entity", "reply_id", "element_index")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of every stored body regardless of status, or null if it isn't valid JSON."""
    body_type = js.json_type(document_as("variant")).alias("json_type")
    return union_labelled(
        "source",
        {
            name: deduplicate_replies(
                parse_bodies(load_table(spark, data_dir, name)).select(
                    "reply_id", "status", body_type
                )
            )
            for name in REPLY_TABLES
        },
    )


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and JSON type of every element in provider 2's valid replies."""
    return _get_element_types(load_provider_2_elements(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and JSON type of the elements in provider 2's valid replies, excluding JSON nulls."""
    return _get_element_types(
        drop_null_elements(load_provider_2_elements(spark, data_dir))
    )


def filter_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key count of each object element in provider 2's valid replies. Only objects become rows."""
    key_count = F.size(js.object_entries(F.col("element"))).alias("key_count")
    return (
        keep_objects(load_provider_2_elements(spark, data_dir))
        .select(*ELEMENT_KEY, key_count)
        .distinct()
    )


def explode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of provider 1's league search results, including inexact matches, with their search parameters."""
    search_replies = load_table(spark, data_dir, "league_replies")
    lineage_cols = ["reply_id", "element_index", "league_name", "country_name"]
    return flatten_deduplicated(
        search_replies, layouts.LEAGUE_SEARCH, keep=lineage_cols, objects_only=False
    )


def stringify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every stored standing into keys and string values, including keys that the raw table omits."""
    standings = elements(
        parse_ok_responses(load_table(spark, data_dir, "standing_replies"))
    )
    pairs = F.explode(js.object_entries(F.col("element"))).alias("field_name", "value")
    return (
        standings.select("reply_id", "element_index", pairs)
        .withColumn("value", js.text(F.col("value")))
        .distinct()
    )


def load_provider_2_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the elements of provider 2's valid replies with their ``entity``. Narrow the rows before deduplicating."""
    replies = {
        e.name: load_table(spark, data_dir, e.reply_table) for e in PROVIDER_2_ENDPOINTS
    }
    return elements(parse_ok_responses(union_labelled("entity", replies)))


def _get_element_types(exploded_df: DataFrame) -> DataFrame:
    return exploded_df.select(
        *ELEMENT_KEY, js.json_type(F.col("element")).alias("json_type")
    ).distinct()
