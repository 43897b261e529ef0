"""Fetch provider 1's league searches and season tables from the stored replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.operators.joins import lookup
from feedlake.operators.payloads import (
    count_records,
    document_is,
    parse_ok_responses,
    parse_bodies,
)
from feedlake.plans.cleaning import CURRENT_SEASON
from feedlake.scratch import materialize
from feedlake.sinks.lake import Lake
from feedlake.sources import requests
from feedlake.sources.endpoints import LEAGUES, SEASON_TABLE, Endpoint
from feedlake.sources.fetch import fetch_final_replies
from feedlake.sources.stored_replies import LatestReplyTransport, get_latest_replies
from feedlake.sources.tables import load_table

REPORT_COLUMNS = ("url", "reply_id", "status", "problem")


def source_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for every tracked league by name and country, returning each reply with its failure reason, if any."""
    search_requests = requests.build_search_requests(
        load_table(spark, data_dir, "league_requests")
    )
    return _fetch_stored_replies(search_requests, LEAGUES, data_dir).select(
        *LEAGUES.parameters, *REPORT_COLUMNS, "body"
    )


def source_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every listed season table without pagination, returning each reply with its failure reason, if any."""
    season_requests = requests.build_unpaged_requests(
        load_table(spark, data_dir, "season_requests")
    )
    return _fetch_stored_replies(season_requests, SEASON_TABLE, data_dir).select(
        "league_id", "season", *REPORT_COLUMNS, "body"
    )


def dependent_fetch(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Request the season table for each league id found by the searches, and report each request's outcome.

    The follow-up requests are derived from the search replies without collecting them to the driver.
    """
    matched_seasons = requests.get_matched_seasons(
        requests.get_exact_search_matches(source_leagues(spark, data_dir)), [season]
    )
    replies = _fetch_stored_replies(
        requests.build_unpaged_requests(matched_seasons), SEASON_TABLE, data_dir
    )
    return replies.select("league_id", "season", *REPORT_COLUMNS)


def source_paged(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch and store paginated season tables, and count the entries on each page.

    The page counts come from the request list and may be wrong: a page past the end has no entries,
    and a page without a valid reply has a null count.
    """
    page_requests = requests.build_paged_requests(
        load_table(spark, data_dir, "season_requests")
    )
    published_df = Lake(spark, output).publish(
        "season_pages", _fetch_stored_replies(page_requests, SEASON_TABLE, data_dir)
    )
    entry_count = F.when(
        F.col("problem").isNull(), count_records(layouts.SEASON_STANDINGS)
    )
    return parse_bodies(published_df).select(
        *SEASON_TABLE.parameters,
        "url",
        "reply_id",
        "status",
        entry_count.alias("entries"),
    )


def resolve_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tracked league to its provider 1 id, or report why it can't be mapped.

    Uses the latest valid search reply. A league is 'resolved' if its exact matches have one distinct
    id, 'ambiguous' with several, 'not_found' with none, and 'unanswered' without a valid reply.
    """
    search_keys = list(LEAGUES.parameters)
    valid_replies = parse_ok_responses(
        load_table(spark, data_dir, "league_replies")
    ).filter(document_is("object"))
    latest_replies = materialize(
        get_latest_replies(valid_replies.drop("document"), search_keys), "searches"
    )
    match_stats = (
        requests.get_exact_search_matches(latest_replies)
        .groupBy(*search_keys)
        .agg(
            F.count("*").alias("matches"),
            F.min("found_id").alias("least_id"),
            F.max("found_id").alias("greatest_id"),
        )
    )
    outcome = (
        F.when(F.col("least_id").isNull(), "not_found")
        .when(F.col("least_id") == F.col("greatest_id"), "resolved")
        .otherwise("ambiguous")
    )
    outcomes = (
        latest_replies.select(*search_keys)
        .join(match_stats, search_keys, "left")
        .withColumn("outcome", outcome)
    )

    tracked_leagues = (
        load_table(spark, data_dir, "league_requests")
        .dropna(subset=search_keys)
        .distinct()
    )
    return lookup(tracked_leagues, outcomes, search_keys, "left").select(
        "league_id",
        *search_keys,
        F.coalesce("outcome", F.lit("unanswered")).alias("outcome"),
        F.when(F.col("outcome") == "resolved", F.col("least_id")).alias("p1_league_id"),
        F.coalesce("matches", F.lit(0)).alias("matches"),
    )


def _fetch_stored_replies(
    requests_df: DataFrame, endpoint: Endpoint, data_dir: str
) -> DataFrame:
    return fetch_final_replies(
        requests_df,
        endpoint,
        LatestReplyTransport.in_folder(requests_df.sparkSession, data_dir),
    )
