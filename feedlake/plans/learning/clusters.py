"""K-means clustering of league seasons."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.plans.cleaning import season_entries
from feedlake.plans.reports.seasons import summarize_season_tables
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table

FEATURES = ("teams", "spread", "margin")
# A standard deviation below this is floating-point noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def cluster_leagues(
    spark: SparkSession, data_dir: str, *, kinds: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster league seasons with k-means by team count, points spread and the leader's margin.

    Spread and margin are divided by team count to be comparable across league sizes, and all three
    features are standardised. ``kinds`` is the number of clusters.
    """
    entries = season_entries(load_table(spark, data_dir, "season_standings"))
    league_seasons = (
        summarize_season_tables(entries, [F.desc("points")])
        .filter(F.col("teams") >= 2)
        .select(
            "league_id",
            "season",
            "teams",
            (F.col("points_stddev") / F.col("teams")).alias("spread"),
            (F.col("lead") / F.col("teams")).alias("margin"),
        )
    )
    league_seasons = materialize(league_seasons, "league-seasons")

    feature_stats = league_seasons.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if stddev and stddev > MIN_STDDEV
    ]
    if not scaled_cols:
        return league_seasons.withColumn("cluster_id", F.lit(0))
    features_df = league_seasons.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(
        k=kinds, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
