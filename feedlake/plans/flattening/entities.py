"""Extract teams, standings and players from the stored replies."""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts
from feedlake.functions import json_values as js
from feedlake.operators.flat_map import Record, flat_map
from feedlake.operators.payloads import (
    Field,
    Layout,
    flatten,
    flatten_deduplicated,
    parse_bodies,
)
from feedlake.schemas import INT, LONG, TEXT, record
from feedlake.sources.stored_replies import get_latest_valid_replies
from feedlake.sources.tables import load_table

SQUADS = Layout(
    fields=(
        Field("team_id", "team_key", js.string_or_digits),
        Field("players", "players", F.to_json),
    )
)
PLAYERS = record(
    league_id=LONG, team_index=INT, player_index=INT, team_id=TEXT, player_name=TEXT
)


def flatten_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw team rows from every stored reply, with their reply id and element index."""
    return flatten_all(load_table(spark, data_dir, "team_replies"), layouts.TEAMS)


def flatten_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw standings rows from every stored reply, with their reply id and element index."""
    return flatten_all(
        load_table(spark, data_dir, "standing_replies"), layouts.STANDINGS
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract teams and their venue names from every stored reply, with nulls in place of '' and 'None'."""
    layout = Layout(
        fields=(*layouts.TEAMS.fields, Field("venue_name", "venue.venue_name"))
    )
    return flatten_all(
        load_table(spark, data_dir, "team_replies"), layout.with_real_nulls()
    )


def flatten_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed standings from all of provider 1's stored season replies, paginated or not.

    Season and league are read from the reply body and may differ from the request parameters.
    """
    return flatten_all(
        load_table(spark, data_dir, "season_replies"), layouts.SEASON_STANDINGS
    ).drop("element_index")


def flatten_teams_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's current teams, including the badge, venue and squad that the raw table omits."""
    return flatten(
        load_latest_team_lists(spark, data_dir), layouts.WIDE_TEAMS, keep=["league_id"]
    )


def flat_map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per named player in each league's current teams, using a Python function per team.

    Follow this pattern for logic that has no Spark expression: Spark selects, parses and
    explodes the replies, and ``flat_map`` passes each small record to a function.
    """
    lineage_cols = ["league_id", F.col("element_index").alias("team_index")]
    return flat_map(
        flatten(load_latest_team_lists(spark, data_dir), SQUADS, keep=lineage_cols),
        named_players,
        PLAYERS,
    )


def named_players(team: Record) -> Iterator[Record]:
    """Yield a record for each of the team's named players, with their 1-based index in the squad."""
    squad = json.loads(team["players"] or "null")
    for index, player in enumerate(squad if isinstance(squad, list) else (), start=1):
        name = player.get("name") if isinstance(player, dict) else None
        if name and isinstance(name, str):
            yield {**team, "player_index": index, "player_name": name}


def flatten_all(replies: DataFrame, layout: Layout) -> DataFrame:
    """Flatten the deduplicated HTTP 200 replies using the layout's array paths and field mapping."""
    return flatten_deduplicated(replies, layout, keep=["reply_id", "element_index"])


def load_latest_team_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse the latest valid teams reply for each league."""
    return parse_bodies(
        get_latest_valid_replies(load_table(spark, data_dir, "team_replies"))
    )
