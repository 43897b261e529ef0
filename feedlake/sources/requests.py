"""Expand the manually maintained request lists into DataFrames with one row per API request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts, schemas
from feedlake.operators.payloads import parse_ok_responses, flatten
from feedlake.sources import endpoints
from feedlake.sources.endpoints import Endpoint

PAGES_PER_BLOCK = 10_000


def parse_league_specs(spark: SparkSession, specs: Sequence[str]) -> DataFrame:
    """Parse specs of the form ``id`` or ``id:name:country`` (for provider 1 searches) into league requests."""
    rows = []
    for spec in specs:
        league_id, _, search_terms = spec.partition(":")
        name, _, country = search_terms.rpartition(":")
        rows.append((int(league_id), name or None, country or None))
    return spark.createDataFrame(rows, schemas.TABLES["league_requests"])


def get_tracked_leagues(league_requests: DataFrame) -> DataFrame:
    """Return the distinct league IDs for provider 2's teams and standings endpoints."""
    return league_requests.select("league_id").distinct()


def build_search_requests(league_requests: DataFrame) -> DataFrame:
    """Return the distinct league name and country pairs for provider 1 searches. Both values are required."""
    return league_requests.select("league_name", "country_name").dropna().distinct()


def build_unpaged_requests(seasons: DataFrame) -> DataFrame:
    """Build one request per league and season, with a null ``page``."""
    return (
        seasons.select("league_id", "season")
        .distinct()
        .withColumn("page", F.lit(None).cast("int"))
    )


def build_paged_requests(season_requests: DataFrame) -> DataFrame:
    """Build one request per page, up to the maximum page count listed for each league and season."""
    paged_df = season_requests.filter(F.col("pages") >= 1)
    page_counts = paged_df.groupBy("league_id", "season").agg(
        F.max("pages").alias("pages")
    )
    # Generate page numbers in blocks to bound the array size, however large the configured page count is.
    start = F.col("first")
    pages = F.col("pages").cast("long")
    blocks = page_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), pages, F.lit(PAGES_PER_BLOCK)))
    )
    exploded_df = blocks.withColumn(
        "page",
        F.explode(F.sequence(start, F.least(start + PAGES_PER_BLOCK - 1, pages))),
    )
    return exploded_df.select("league_id", "season", F.col("page").cast("int"))


def get_exact_search_matches(search_replies: DataFrame) -> DataFrame:
    """Return the search results that exactly match the requested league name and country, including duplicates.

    The provider also returns approximate matches. ``found_id`` is null if a match has no integer ID.
    """
    results = flatten(
        parse_ok_responses(search_replies),
        layouts.LEAGUE_SEARCH,
        keep=endpoints.LEAGUES.parameters,
    )
    is_exact_match = (F.col("found_name") == F.col("league_name")) & (
        F.col("found_country") == F.col("country_name")
    )
    return results.filter(is_exact_match).select(
        "league_name", "country_name", "found_id"
    )


def get_matched_seasons(matches: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return one row per matched league and season, with the league's search match count in ``matches``."""
    by_league = matches.dropna(subset=["found_id"]).groupBy(
        F.col("found_id").alias("league_id")
    )
    season = F.explode(F.lit(sorted(set(seasons))).cast("array<bigint>"))
    return by_league.agg(F.count("*").alias("matches")).withColumn("season", season)


def build_endpoint_requests(
    league_requests: DataFrame, season_requests: DataFrame
) -> dict[Endpoint, DataFrame]:
    """Build each endpoint's requests from the two request lists. Season table requests are unpaged."""
    leagues = get_tracked_leagues(league_requests)
    return {
        endpoints.TEAMS: leagues,
        endpoints.STANDINGS: leagues,
        endpoints.LEAGUES: build_search_requests(league_requests),
        endpoints.SEASON_TABLE: build_unpaged_requests(season_requests),
    }
