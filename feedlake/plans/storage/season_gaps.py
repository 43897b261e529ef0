"""Backfill gaps in provider 1's season history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts, schemas
from feedlake.functions import json_values as js
from feedlake.operators.joins import lookup
from feedlake.operators.payloads import (
    document_as,
    parse_ok_responses,
    flatten,
    parse_bodies,
)
from feedlake.plans.cleaning import LEAGUE_SEASON_KEY
from feedlake.plans.refresh.ingestion import choose_transport
from feedlake.schemas import BOOLEAN, record
from feedlake.scratch import materialize
from feedlake.sinks.lake import Lake
from feedlake.sources.endpoints import SEASON_TABLE
from feedlake.sources.fetch import fetch_final_replies
from feedlake.sources.requests import build_paged_requests
from feedlake.sources.tables import load_table


def backfill_season_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    replies: str | None = None,
) -> DataFrame:
    """Fetch the requested season tables missing from the history, and append those with no failed pages.

    The output ``season_standings`` table is seeded from the existing history, and ``backfilled`` flags the
    new rows. All complete season tables are committed atomically, so an interrupted job is safe to rerun.
    ``season_pages_held_back`` lists the missing and invalid pages that caused the others to be skipped.
    """
    lake = Lake(spark, output)
    history = lake.table(
        "season_standings", record(schemas.SEASON_STANDINGS, backfilled=BOOLEAN)
    )
    if not history.exists():
        history.replace(
            load_table(spark, data_dir, "season_standings").withColumn(
                "backfilled", F.lit(False)
            )
        )

    existing_keys = history.read().select(*LEAGUE_SEASON_KEY).distinct()
    missing_seasons = lookup(
        load_table(spark, data_dir, "season_requests"),
        existing_keys,
        LEAGUE_SEASON_KEY,
        "left_anti",
    )
    responses = fetch_final_replies(
        build_paged_requests(missing_seasons),
        SEASON_TABLE,
        choose_transport(spark, data_dir, replies),
    )
    is_array_missing = document_as(f"struct<response:{js.ANY_ARRAY}>")[
        "response"
    ].isNull()
    pages = parse_bodies(responses).withColumn(
        "problem", F.coalesce("problem", F.when(is_array_missing, "no_response_array"))
    )
    pages = materialize(pages.drop("document"), "pages")

    failed_pages = lake.publish(
        "season_pages_held_back", pages.dropna(subset=["problem"]).drop("body")
    )
    complete_df = lookup(
        pages,
        failed_pages.select(*LEAGUE_SEASON_KEY).distinct(),
        LEAGUE_SEASON_KEY,
        "left_anti",
    )
    standings = flatten(
        parse_ok_responses(complete_df),
        layouts.SEASON_STANDINGS.without(*LEAGUE_SEASON_KEY),
        keep=LEAGUE_SEASON_KEY,
    )
    history.append(standings.withColumn("backfilled", F.lit(True)))
    return history.read()
