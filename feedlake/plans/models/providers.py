"""Silver and gold tables that combine both providers.

The providers assign team and league ids independently, so an id is only meaningful within its provider.
The crosswalk is the only source of truth for whether two ids refer to the same club.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text
from feedlake.operators.frames import union_all, union_labelled
from feedlake.operators.joins import lookup, left_join_one_to_many
from feedlake.plans.cleaning import CURRENT_SEASON, get_latest_links
from feedlake.schemas import PROVIDER_1, PROVIDER_2, TEAM_ATTRIBUTES
from feedlake.sinks.lake import Lake
from feedlake.sources.tables import load_tables


def all_teams(raw_teams: DataFrame, season_standings: DataFrame) -> DataFrame:
    """Union provider 2's unmodified team rows with provider 1's distinct ids and names."""
    p1_teams = season_standings.select(
        F.col("team_id").cast("string"), "team_name"
    ).distinct()
    return union_labelled("provider", {PROVIDER_2: raw_teams, PROVIDER_1: p1_teams})


def all_standings(raw_standings: DataFrame, season_standings: DataFrame) -> DataFrame:
    """Union both providers' standings, using provider 2's column names."""
    p1_standings = season_standings.select(
        *_league_and_position(),
        F.col("team_id").cast("string"),
        "season",
        "points",
        "goals_diff",
    )
    return union_labelled(
        "provider", {PROVIDER_2: raw_standings, PROVIDER_1: p1_standings}
    )


def consolidated_teams(
    raw_teams: DataFrame, season_standings: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return one row per club with each attribute's minimum non-missing value and the source row count."""
    p1_teams = (
        season_standings.filter(F.col("team_id").isNotNull())
        .groupBy(F.col("team_id").alias("p1_team_id"))
        .agg(
            F.min(text.null_if_missing("team_name")).alias("fallback_name"),
            F.count("*").alias("source_rows"),
        )
    )
    p1_teams = lookup(
        p1_teams, get_latest_links(crosswalk), ["p1_team_id"], "left"
    ).withColumns(
        {
            "provider": F.when(F.col("p2_team_id").isNull(), PROVIDER_1).otherwise(
                PROVIDER_2
            ),
            "team_id": F.coalesce("p2_team_id", F.col("p1_team_id").cast("string")),
        }
    )
    p2_teams = raw_teams.withColumns(
        {"provider": F.lit(PROVIDER_2), "source_rows": F.lit(1)}
    )
    return (
        union_all([p1_teams, p2_teams.filter(text.is_present("team_id"))])
        .groupBy("provider", "team_id")
        .agg(
            *_attribute_aggregates(),
            F.min("fallback_name").alias("fallback_name"),
            F.sum("source_rows").alias("source_rows"),
        )
        .withColumn("team_name", F.coalesce("team_name", "fallback_name"))
        .drop("fallback_name")
    )


def build_combined_gold(
    raw_teams: DataFrame,
    raw_standings: DataFrame,
    season_standings: DataFrame,
    crosswalk: DataFrame,
    season: int,
) -> DataFrame:
    """Return one row per provider 2 team and distinct standing. Provider 1's standings are filtered to ``season``."""
    teams = (
        raw_teams.filter(text.is_present("team_id"))
        .groupBy("team_id")
        .agg(*_attribute_aggregates())
    )
    p1_standings = season_standings.filter(F.col("season") == season)
    p1_positions = p1_standings.select(
        F.col("team_id").alias("p1_team_id"), *_league_and_position()
    ).distinct()
    linked = lookup(
        p1_positions,
        get_latest_links(crosswalk).toDF("p1_team_id", "team_id"),
        ["p1_team_id"],
    ).drop("p1_team_id")
    standings = union_labelled(
        "provider", {PROVIDER_2: raw_standings, PROVIDER_1: linked}
    )
    return left_join_one_to_many(
        teams, standings.distinct(), "team_id"
    ).withColumnRenamed("team_id", "team_key")


def union_teams(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish both providers' teams as one silver table, labelled by provider and not merged.

    Provider 1 has no teams table, so its rows are the distinct ids and names from its season standings.
    """
    teams = all_teams(*load_tables(spark, data_dir, "raw_teams", "season_standings"))
    return Lake(spark, output).publish("silver_all_teams", teams)


def union_standings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish both providers' standings as one silver table. Provider 1's ids and ranks are cast to strings."""
    standings = all_standings(
        *load_tables(spark, data_dir, "raw_standings", "season_standings")
    )
    return Lake(spark, output).publish("silver_all_standings", standings)


def consolidate_teams(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish one record per club. Provider 2's values take precedence; a missing name falls back to provider 1.

    A provider 1 team is merged into the provider 2 team of its latest link, or kept separate if unlinked.
    """
    teams = consolidated_teams(
        *load_tables(spark, data_dir, "raw_teams", "season_standings", "team_crosswalk")
    )
    return Lake(spark, output).publish("consolidated_teams", teams)


def gold_all_providers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Publish every provider 2 team with its distinct current positions from both providers."""
    tables = load_tables(
        spark,
        data_dir,
        "raw_teams",
        "raw_standings",
        "season_standings",
        "team_crosswalk",
    )
    return Lake(spark, output).publish(
        "gold_all_providers", build_combined_gold(*tables, season)
    )


def _league_and_position() -> list[Column]:
    return [
        F.col("league_id").cast("string"),
        F.col("rank").cast("string").alias("overall_league_position"),
    ]


def _attribute_aggregates() -> list[Column]:
    return [F.min(text.null_if_missing(name)).alias(name) for name in TEAM_ATTRIBUTES]
