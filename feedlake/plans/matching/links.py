"""Provider reconciliation and identity groups based on the manually maintained crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.graphs import connected_components
from feedlake.operators.joins import lookup, many_to_many_join
from feedlake.plans.cleaning import (
    CURRENT_SEASON,
    get_complete_links,
    get_latest_links,
    get_valid_standings,
)
from feedlake.schemas import PROVIDER_1, PROVIDER_2
from feedlake.scratch import materialize
from feedlake.sources.tables import load_table


def provider_reconciliation(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compare the two providers' positions for each pair of leagues that share linked teams."""
    p1_ranks = (
        load_table(spark, data_dir, "season_standings")
        .filter(F.col("season") == season)
        .dropna(subset=["league_id", "team_id", "rank"])
        .groupBy(
            F.col("league_id").alias("p1_league_id"),
            F.col("team_id").alias("p1_team_id"),
        )
        .agg(F.min("rank").alias("rank"))
    )
    linked = lookup(
        p1_ranks,
        get_latest_links(load_table(spark, data_dir, "team_crosswalk")),
        ["p1_team_id"],
    )
    # Pre-aggregate so that many teams incorrectly linked to one id are compared only once per rank.
    linked = materialize(
        linked.groupBy("p1_league_id", "p2_team_id", "rank").count(), "ranks"
    )
    p2_positions = (
        get_valid_standings(load_table(spark, data_dir, "raw_standings"))
        .groupBy(F.col("league_id").alias("p2_league_id"), "team_id")
        .agg(F.min("position").alias("position"))
    )
    comparisons = many_to_many_join(linked, p2_positions, "p2_team_id", "team_id")
    position_diff = F.abs(F.col("rank") - F.col("position"))
    return comparisons.groupBy("p1_league_id", "p2_league_id").agg(
        F.sum("count").alias("compared"),
        F.sum(F.when(position_diff == 0, F.col("count")).otherwise(0)).alias(
            "agreeing"
        ),
        F.max(position_diff).alias("max_gap"),
    )


def build_identity_groups(crosswalk: DataFrame) -> DataFrame:
    """Return one row per linked id, with its group id and the group's member count per provider."""
    links = get_complete_links(crosswalk).select("p1_team_id", "p2_team_id").distinct()
    # Represent each provider 2 id by its minimum linked provider 1 id. Most links are one-to-one and are
    # resolved here; only ids with multiple links produce edges for the iterative connected components step.
    min_p1_ids = links.groupBy("p2_team_id").agg(F.min("p1_team_id").alias("anchor"))
    edges = (
        lookup(links, min_p1_ids, ["p2_team_id"])
        .filter("p1_team_id <> anchor")
        .select("p1_team_id", "anchor")
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "p1_team_id", "component"
    )

    id_by_provider = F.create_map(
        F.lit(PROVIDER_1),
        F.col("p1_team_id").cast("string"),
        F.lit(PROVIDER_2),
        "p2_team_id",
    )
    members = lookup(links, components, ["p1_team_id"], "left").select(
        F.explode(id_by_provider).alias("provider", "team_id"),
        F.coalesce("component", "p1_team_id").alias("group_id"),
    )
    members = materialize(members.distinct(), "members")
    group_sizes = members.groupBy("group_id").agg(
        F.count_if(F.col("provider") == PROVIDER_1).alias("p1_members"),
        F.count_if(F.col("provider") == PROVIDER_2).alias("p2_members"),
    )
    return lookup(members, group_sizes, ["group_id"], "left")


def team_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group both providers' team ids into the connected components of the crosswalk.

    A valid group has one id from each provider. Larger groups indicate reissued ids or incorrect links.
    The group id is the group's minimum provider 1 id.
    """
    return build_identity_groups(load_table(spark, data_dir, "team_crosswalk"))
