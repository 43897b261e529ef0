"""Table schema definitions. All columns are nullable; timestamps are UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Provider 1 serves league search and season tables; provider 2 serves teams and current standings.
PROVIDER_1 = "API1"
PROVIDER_2 = "API2"

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def record(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the raw tables and snapshots, with columns in storage order.
TEAMS = record(team_id=TEXT, team_name=TEXT, team_country=TEXT, team_founded=TEXT)
STANDINGS = record(league_id=TEXT, team_id=TEXT, overall_league_position=TEXT)
SEASON_STANDINGS = record(
    rank=LONG,
    team_id=LONG,
    team_name=TEXT,
    points=LONG,
    goals_diff=LONG,
    season=LONG,
    league_id=LONG,
)
GOLD = record(
    record(team_key=TEXT, team_name=TEXT, team_country=TEXT, team_founded=TEXT),
    STANDINGS,
)

TEAM_ATTRIBUTES = ("team_name", "team_country", "team_founded")


def reply_schema(**request_params: DataType) -> StructType:
    """Build a reply table schema with one row per attempt: id, request parameters, timestamps and response."""
    return record(
        reply_id=LONG,
        **request_params,
        run_at=TIME,
        fetched_at=TIME,
        stored_at=TIME,
        status=INT,
        body=TEXT,
        error=TEXT,
    )


REPLY_TABLES = {
    "league_replies": reply_schema(league_name=TEXT, country_name=TEXT),
    "season_replies": reply_schema(league_id=LONG, season=LONG, page=INT),
    "team_replies": reply_schema(league_id=LONG),
    "standing_replies": reply_schema(league_id=LONG),
}

TABLES = {
    **REPLY_TABLES,
    "league_requests": record(league_id=LONG, league_name=TEXT, country_name=TEXT),
    "season_requests": record(league_id=LONG, season=LONG, pages=INT),
    "raw_teams": TEAMS,
    "raw_standings": STANDINGS,
    "team_snapshots": record(TEAMS, run_at=TIME),
    "standing_snapshots": record(STANDINGS, run_at=TIME, stored_at=TIME),
    "season_standings": SEASON_STANDINGS,
    "team_crosswalk": record(p1_team_id=LONG, p2_team_id=TEXT, linked_at=TIME),
}
