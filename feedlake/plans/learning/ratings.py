"""Team ratings that are comparable across leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.two_way_ridge import fit_member_effects
from feedlake.plans.cleaning import season_results
from feedlake.sources.tables import load_table

AVERAGE_RATING = 10.0


def team_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = 2.0
) -> DataFrame:
    """Rate all teams on one scale by jointly fitting team strength and league difficulty.

    The target is a season's goal difference divided by league size. Teams that change league make the
    leagues comparable, and the ridge penalty shrinks ratings based on few seasons towards the average of 10.
    """
    results = season_results(load_table(spark, data_dir, "season_standings")).select(
        F.col("team_id").alias("member"),
        F.col("league_id").alias("group"),
        (F.col("goals_diff") / F.col("teams")).alias("value"),
    )
    return fit_member_effects(results, penalty).select(
        F.col("member").alias("team_id"),
        F.col("observations").alias("tables_played"),
        (F.col("effect") + AVERAGE_RATING).alias("rating"),
    )
