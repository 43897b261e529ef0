"""Mappings from each provider's JSON paths to table columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions import json_values as js
from feedlake.operators.payloads import Field, Layout

# Keys of a team's nested venue object.
VENUE_KEYS = (
    "venue_name",
    "venue_address",
    "venue_city",
    "venue_capacity",
    "venue_surface",
)


def _squad_text(players: Column) -> Column:
    return F.when(js.is_array(players), players.try_cast("string")).otherwise(
        js.text(players)
    )


def _filled(value: Column) -> Column:
    return F.nullif(js.string_or_digits(value), F.lit(""))


TEAMS = Layout(
    fields=(
        Field("team_id", "team_key"),
        Field("team_name", "team_name"),
        Field("team_country", "team_country"),
        Field("team_founded", "team_founded"),
    )
)

WIDE_TEAMS = Layout(
    fields=(
        *TEAMS.fields,
        Field("team_badge", "team_badge"),
        *(Field(key, f"venue.{key}") for key in VENUE_KEYS),
        Field("players", "players", _squad_text),
        Field("player_count", "players", js.length),
    )
)

VENUES = Layout(
    fields=(
        Field("team_id", "team_key", _filled),
        *(Field(key, f"venue.{key}", _filled) for key in VENUE_KEYS),
    )
)

STANDINGS = Layout(
    fields=(
        Field("league_id", "league_id"),
        Field("team_id", "team_id"),
        Field("overall_league_position", "overall_league_position"),
    )
)

LEAGUE_SEARCH = Layout(
    arrays=("response",),
    fields=(
        Field("found_id", "league.id", js.integer),
        Field("found_name", "league.name", js.string),
        Field("found_country", "country.name", js.string),
    ),
)

SEASON_STANDINGS = Layout(
    arrays=("response", "table"),
    fields=(
        Field("rank", "rank", js.whole_number),
        Field("team_id", "team.id", js.whole_number),
        Field("team_name", "team.name", js.string),
        Field("points", "points", js.whole_number),
        Field("goals_diff", "goals_diff", js.whole_number),
        Field("season", "season", js.whole_number, up=1),
        Field("league_id", "league_id", js.whole_number, up=1),
    ),
)
