"""List the requests that a full refresh would send to the providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.frames import union_labelled
from feedlake.sources.endpoints import Endpoint
from feedlake.sources.requests import build_endpoint_requests
from feedlake.sources.tables import load_tables


def seed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct requests for the league and season lists, with their endpoints and parameters."""
    requests = {
        endpoint.name: df for endpoint, df in _load_requests(spark, data_dir).items()
    }
    return union_labelled("endpoint", requests).select(
        "endpoint", "league_id", "league_name", "country_name", "season"
    )


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs for the league and season lists, without hosts or credentials.

    Country names are lowercased, so searches that differ only in the country's case share a URL.
    """
    requests = _load_requests(spark, data_dir)
    urls = {
        endpoint.name: df.select(endpoint.url().alias("url"))
        for endpoint, df in requests.items()
    }
    return union_labelled("endpoint", urls).distinct()


def _load_requests(spark: SparkSession, data_dir: str) -> dict[Endpoint, DataFrame]:
    return build_endpoint_requests(
        *load_tables(spark, data_dir, "league_requests", "season_requests")
    )
