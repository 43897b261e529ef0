"""Fetch provider 2's teams and standings from the stored replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.operators.payloads import Layout, parse_ok_responses, flatten
from feedlake.sinks.lake import Lake
from feedlake.sources.endpoints import STANDINGS, TEAMS, Endpoint
from feedlake.sources.fetch import fetch_final_replies
from feedlake.sources.requests import get_tracked_leagues
from feedlake.sources.stored_replies import LatestReplyTransport, ReplayTransport
from feedlake.sources.tables import load_table


def source_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the teams that an ingestion would load, with their source request, reply id and element index."""
    return _preview(spark, data_dir, TEAMS, layouts.TEAMS)


def source_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the standings that an ingestion would load, with their source request, reply id and element index."""
    return _preview(spark, data_dir, STANDINGS, layouts.STANDINGS)


def fetch_with_retry(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay every past standings request with one retry, and store the final outcomes.

    This measures the benefit of a single retry: a failed first attempt is followed by the run's second
    reply, if there was one, and never by a third.
    """
    replies = load_table(spark, data_dir, STANDINGS.reply_table)
    requests_df = replies.select("league_id", "run_at").distinct()
    published_df = Lake(spark, output).publish(
        "final_replies",
        fetch_final_replies(requests_df, STANDINGS, ReplayTransport(replies)),
    )
    return published_df.select(
        "league_id",
        "run_at",
        F.col("attempt").alias("attempts"),
        "reply_id",
        "status",
        "error",
        F.col("problem").isNull().alias("succeeded"),
    )


def _preview(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, layout: Layout
) -> DataFrame:
    leagues = get_tracked_leagues(load_table(spark, data_dir, "league_requests"))
    replies = LatestReplyTransport.in_folder(spark, data_dir).send(
        endpoint, leagues, attempt=1
    )
    lineage_cols = [
        F.col("league_id").alias("requested_league_id"),
        "reply_id",
        "element_index",
    ]
    return flatten(parse_ok_responses(replies), layout, keep=lineage_cols)
