"""Definitions of the four API endpoints used across the two providers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.urls import percent_encode, build_query_url
from feedlake.schemas import PROVIDER_1, PROVIDER_2, REPLY_TABLES


@dataclass(frozen=True)
class Endpoint:
    """A provider API endpoint.

    ``url`` builds the path and query string from the ``parameters`` columns, without host or credentials.
    ``body_type`` is the expected JSON type of a valid reply, and ``reply_table`` is the table that stores replies.
    """

    name: str
    provider: str
    parameters: tuple[str, ...]
    url: Callable[[], Column]
    body_type: str
    reply_table: str

    @property
    def request_schema(self) -> StructType:
        return StructType(
            [REPLY_TABLES[self.reply_table][name] for name in self.parameters]
        )


def _search_url() -> Column:
    name = F.col("league_name")
    country = F.lower("country_name")
    return build_query_url(
        "/leagues", name=percent_encode(name), country=percent_encode(country)
    )


def _season_table_url() -> Column:
    return build_query_url(
        "/standings",
        league=F.col("league_id"),
        season=F.col("season"),
        page=F.col("page"),
    )


def _teams_url() -> Column:
    return build_query_url("/", action=F.lit("get_teams"), league_id=F.col("league_id"))


def _standings_url() -> Column:
    return build_query_url(
        "/", action=F.lit("get_standings"), league_id=F.col("league_id")
    )


LEAGUES = Endpoint(
    "leagues",
    PROVIDER_1,
    ("league_name", "country_name"),
    _search_url,
    "object",
    "league_replies",
)
SEASON_TABLE = Endpoint(
    "season_table",
    PROVIDER_1,
    ("league_id", "season", "page"),
    _season_table_url,
    "object",
    "season_replies",
)
TEAMS = Endpoint(
    "teams", PROVIDER_2, ("league_id",), _teams_url, "array", "team_replies"
)
STANDINGS = Endpoint(
    "standings", PROVIDER_2, ("league_id",), _standings_url, "array", "standing_replies"
)

PROVIDER_2_ENDPOINTS = (TEAMS, STANDINGS)
ENDPOINTS = (LEAGUES, SEASON_TABLE, *PROVIDER_2_ENDPOINTS)
