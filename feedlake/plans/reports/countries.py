"""Reports on provider 2 teams by country and founding year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text
from feedlake.functions.json_values import ABSENT_TEXT, NULL_TEXT
from feedlake.operators.frames import union_labelled
from feedlake.operators.ranking import top_n_per_group
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table


def get_team_origins(raw_teams: DataFrame) -> DataFrame:
    """Return each team's trimmed, lowercase ``country`` and its ``founded_year``, taking the minimum on conflicts."""
    country = F.lower(F.trim("team_country"))
    return (
        raw_teams.filter(text.is_present("team_id"))
        .groupBy("team_id")
        .agg(
            F.min(F.when(~country.isin(ABSENT_TEXT, NULL_TEXT.lower()), country)).alias(
                "country"
            ),
            F.min(text.parse_year("team_founded")).alias("founded_year"),
        )
    )


def country_founding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count teams, ranked teams and league leaders by country and founding decade, with subtotals and a grand total."""
    ranked_teams = (
        load_table(spark, data_dir, "raw_standings")
        .groupBy("team_id")
        .agg(F.bool_or(F.col("overall_league_position").eqNullSafe("1")).alias("leads"))
    )
    by_decade = (
        get_team_origins(load_table(spark, data_dir, "raw_teams"))
        .join(ranked_teams, "team_id", "left")
        .groupBy(
            "country",
            (F.col("founded_year") - F.col("founded_year") % 10).alias("decade"),
        )
        .agg(
            F.count("*").alias("teams"),
            F.count("leads").alias("ranked_teams"),
            F.count_if("leads").alias("leaders"),
        )
    )
    by_decade = materialize(by_decade, "decades")
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("teams", "ranked_teams", "leaders")
    ]
    levels = {
        "decade": by_decade,
        "country": by_decade.groupBy("country").agg(*sums),
        "all": by_decade.agg(*sums),
    }
    return union_labelled("level", levels)


def oldest_teams(
    spark: SparkSession, data_dir: str, *, per_country: int = 10
) -> DataFrame:
    """Return the oldest teams in each country, with their best current league position."""
    origins = get_team_origins(load_table(spark, data_dir, "raw_teams")).dropna()
    best_positions = (
        load_table(spark, data_dir, "raw_standings")
        .groupBy("team_id")
        .agg(F.min(text.position("overall_league_position")).alias("best_position"))
    )
    oldest = top_n_per_group(
        origins, ["country"], ["founded_year", "team_id"], per_country
    )
    return oldest.join(best_positions, "team_id", "left").select(
        "country", "place", "team_id", "founded_year", "best_position"
    )
