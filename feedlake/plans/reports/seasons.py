"""Historical reports on provider 1 season standings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.graphs import find_nearest_sinks
from feedlake.operators.joins import lookup
from feedlake.operators.ranking import top_n_per_group, rank_by_score
from feedlake.plans.cleaning import season_entries
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's teams across all stored seasons by points, then goal difference. Ties share a rank."""

    def aggregate_team_totals(standings: DataFrame) -> DataFrame:
        by_team = season_entries(standings).groupBy("league_id", "team_id")
        return by_team.agg(
            F.count("*").alias("seasons"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.sum("points").alias("total_points"),
            F.sum("goals_diff").alias("total_goals_diff"),
            F.count_if(F.col("rank") == 1).alias("titles"),
            F.min("rank").alias("best_rank"),
        )

    standings = load_table(spark, data_dir, "season_standings")
    ranked = rank_by_score(
        standings,
        ["league_id"],
        ["total_points", "total_goals_diff"],
        aggregate_team_totals,
    )
    return ranked.withColumn("place", F.col("ahead") + 1).drop("ahead", "tied")


def summarize_season_tables(
    entries: DataFrame, order_by: list[Column | str]
) -> DataFrame:
    """Return team count, points statistics, and the top team by ``order_by`` with its lead, per league and season."""
    season_key = ["league_id", "season"]
    stats = entries.groupBy(*season_key).agg(
        F.count("*").alias("teams"),
        F.avg("points").alias("mean_points"),
        F.stddev_pop("points").alias("points_stddev"),
    )

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(col_name)))

    leaders = (
        top_n_per_group(entries, season_key, order_by, 2)
        .groupBy(*season_key)
        .agg(
            value_at_rank(1, "team_id").alias("first_id"),
            (value_at_rank(1, "points") - value_at_rank(2, "points")).alias("lead"),
        )
    )
    return stats.join(leaders, season_key)


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the champion, its margin, whether it defended the title, and points statistics per league and season."""
    entries = season_entries(load_table(spark, data_dir, "season_standings"))
    return summarize_season_tables(
        entries, ["rank", F.desc("points"), "team_id"]
    ).select(
        "league_id",
        "season",
        "teams",
        F.col("first_id").alias("champion_id"),
        F.col("lead").alias("title_margin"),
        "mean_points",
        "points_stddev",
        (F.col("first_id") == previous_season_value("first_id", per="league_id")).alias(
            "defended"
        ),
    )


def league_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams that changed league between consecutive seasons, with their rank before and after."""
    team_seasons = (
        load_table(spark, data_dir, "season_standings")
        .dropna(subset=["league_id", "season", "team_id", "rank"])
        .groupBy("team_id", "season")
        .agg(F.min(F.struct("league_id", "rank")).alias("now"))
    )
    return (
        team_seasons.withColumn("before", previous_season_value("now", per="team_id"))
        .filter(F.col("before.league_id") != F.col("now.league_id"))
        .select(
            "team_id",
            "season",
            F.col("before.league_id").alias("from_league_id"),
            F.col("now.league_id").alias("to_league_id"),
            F.col("before.rank").alias("from_rank"),
            F.col("now.rank").alias("to_rank"),
        )
    )


def league_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each league's tier and its top-tier league from where champions play the next season.

    A league whose champions never move is top tier. Leagues in a cycle with no path to a top-tier league have no tier.
    """
    standings = load_table(spark, data_dir, "season_standings").dropna(
        subset=["league_id", "season", "team_id"]
    )
    paths = find_nearest_sinks(
        standings.select(_league_node("league_id").alias("node")),
        materialize(_build_promotion_edges(standings)),
    )
    return paths.filter(F.col("node.league_id").isNotNull()).select(
        "node.league_id",
        (F.col("steps") + 1).cast("int").alias("tier"),
        F.col("end.league_id").alias("top_league_id"),
    )


def _build_promotion_edges(standings: DataFrame) -> DataFrame:
    """Build edges from each league to the leagues its champions play in the next season.

    A team id that appears in multiple leagues in one season becomes an intermediate hub node, so that
    m source leagues and n destination leagues produce m + n edges rather than m * n.
    """
    team_key = ["team_id", "season"]
    league_bounds = standings.groupBy(*team_key).agg(
        F.min("league_id").alias("lowest"), F.max("league_id").alias("highest")
    )
    champions = (
        standings.filter(F.col("rank") == 1).select(*team_key, "league_id").distinct()
    )
    previous_champions = champions.withColumn("season", F.col("season") + 1)
    promotions = lookup(previous_champions, league_bounds, team_key).filter(
        "league_id <> lowest OR league_id <> highest"
    )

    in_multiple_leagues = F.col("lowest") != F.col("highest")
    hub_node = F.struct(F.lit(None).cast("long").alias("league_id"), *team_key)
    target = F.when(in_multiple_leagues, hub_node).otherwise(_league_node("lowest"))
    promotion_edges = promotions.select(_league_node("league_id"), target, F.lit(1))
    hub_keys = promotions.filter(in_multiple_leagues).select(*team_key).distinct()
    hub_leagues = lookup(
        standings.select(*team_key, "league_id").distinct(),
        hub_keys,
        team_key,
        "left_semi",
    )
    hub_edges = hub_leagues.select(hub_node, _league_node("league_id"), F.lit(0))
    return promotion_edges.union(hub_edges).toDF("node", "target", "length").distinct()


def _league_node(col_name: str) -> Column:
    null_long = F.lit(None).cast("long")
    return F.struct(
        F.col(col_name).alias("league_id"),
        null_long.alias("team_id"),
        null_long.alias("season"),
    )


def previous_season_value(col_name: str, per: str) -> Column:
    """Return a column's value in the previous season, or null if missing. Requires one row per key and season."""
    window = Window.partitionBy(per).orderBy("season")
    return F.when(
        F.lag("season").over(window) + 1 == F.col("season"),
        F.lag(col_name).over(window),
    )
