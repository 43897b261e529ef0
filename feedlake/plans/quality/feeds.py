"""Monitor provider 2 feeds for schema drift, freshness, outages and payload changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import json_values as js
from feedlake.functions import times
from feedlake.operators.frames import union_labelled
from feedlake.operators.joins import lookup
from feedlake.operators.payloads import filter_array_responses, validate_responses
from feedlake.operators.sequences import collapse_runs
from feedlake.plans.flattening.inspection import load_provider_2_elements
from feedlake.scratch import materialize
from feedlake.sources.endpoints import PROVIDER_2_ENDPOINTS
from feedlake.sources.requests import get_tracked_leagues
from feedlake.sources.stored_replies import REPLY_ORDER
from feedlake.sources.tables import load_table


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field and JSON type in provider 2 payloads, with counts and first and last seen times."""
    field_key = ["entity", "field_name", "json_type"]
    entries = F.explode(js.object_entries(F.col("element"))).alias(
        "field_name", "value"
    )
    return (
        load_provider_2_elements(spark, data_dir)
        .select("entity", "reply_id", "fetched_at", "element_index", entries)
        .withColumn("json_type", js.json_type(F.col("value")))
        .groupBy(*field_key, "reply_id", "fetched_at")
        .agg(F.count_distinct("element_index").alias("count"))
        .groupBy(*field_key)
        .agg(
            F.sum("count").alias("elements"),
            F.count("*").alias("replies"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def league_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the last valid response and the failure count since, per tracked league and entity.

    Age is relative to the latest attempt across all leagues, so the result doesn't depend on the current date.
    """
    feed_key = ["league_id", "entity"]
    outcomes = {
        e.name: _get_reply_outcomes(load_table(spark, data_dir, e.reply_table))
        for e in PROVIDER_2_ENDPOINTS
    }
    attempts = materialize(union_labelled("entity", outcomes), "attempts")

    fetched_at = F.col("fetched_at")
    last_good_at = F.col("last_good_at")
    last_success = (
        attempts.filter("good")
        .groupBy(*feed_key)
        .agg(F.max(fetched_at).alias("last_good_at"))
    )
    feed_status = (
        lookup(attempts, last_success, feed_key, "left")
        .groupBy(*feed_key)
        .agg(
            F.max(fetched_at).alias("last_attempt_at"),
            F.max(last_good_at).alias("last_good_at"),
            F.count_if(last_good_at.isNull() | (fetched_at > last_good_at)).alias(
                "failures_since"
            ),
        )
    )

    max_fetched_at = attempts.agg(F.max(fetched_at)).scalar()
    return (
        get_tracked_leagues(load_table(spark, data_dir, "league_requests"))
        .withColumn("entity", F.explode(F.lit(list(outcomes))))
        .join(feed_status, feed_key, "left")
        .fillna({"failures_since": 0})
        .withColumn(
            "age_hours", times.whole_hours_between(last_good_at, max_fetched_at)
        )
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sequence of consecutive failed standings fetches per league, with its recovery time."""
    attempts = _get_reply_outcomes(load_table(spark, data_dir, "standing_replies"))
    return (
        collapse_runs(attempts, ["league_id"], REPLY_ORDER, ["good"])
        .filter(~F.col("good"))
        .select(
            "league_id",
            F.col("first.reply_id").alias("first_reply_id"),
            F.col("first.fetched_at").alias("started_at"),
            F.col("last.fetched_at").alias("last_failed_at"),
            F.col("length").alias("failures"),
            F.col("next.fetched_at").alias("recovered_at"),
        )
    )


def changed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid teams responses that differ from the league's previous one, so loads can skip the rest.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    valid_responses = filter_array_responses(
        load_table(spark, data_dir, "team_replies")
    )
    digests = valid_responses.select(
        "league_id", *REPLY_ORDER, F.sha2("body", 256).alias("digest")
    ).distinct()
    return collapse_runs(digests, ["league_id"], REPLY_ORDER, ["digest"]).select(
        "league_id",
        "first.reply_id",
        "first.fetched_at",
        F.col("number").alias("version"),
        (F.col("length") - 1).alias("unchanged_after"),
        F.col("last.fetched_at").alias("last_seen"),
    )


def _get_reply_outcomes(df: DataFrame) -> DataFrame:
    """Return one deduplicated row per response, with a ``good`` flag for whether it passed validation."""
    return (
        validate_responses(df)
        .select("league_id", *REPLY_ORDER, F.col("problem").isNull().alias("good"))
        .distinct()
    )
