"""Suggest links by fuzzy matching on team names only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text
from feedlake.operators.joins import lookup, many_to_many_join
from feedlake.operators.similarity import (
    NGRAM_LENGTH,
    MIN_SIMILARITY,
    find_similar_pairs_by_ngrams,
    edit_distance_join,
)
from feedlake.plans.cleaning import get_complete_links, get_named_teams
from feedlake.scratch import materialize
from feedlake.session import run_concurrently
from feedlake.sources.tables import load_table, load_tables

# Shorter names produce too many false positives within edit distance 2.
MIN_VARIANT_LENGTH = 5


def crosswalk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each unlinked provider 1 team with every provider 2 team whose name is within edit distance 2.

    Matching ignores case, spaces and punctuation, and considers every name that either team has had.
    """
    seasons, teams, crosswalk = load_tables(
        spark, data_dir, "season_standings", "raw_teams", "team_crosswalk"
    )
    linked_ids = (
        get_complete_links(crosswalk)
        .select(F.col("p1_team_id").alias("team_id"))
        .distinct()
    )
    unlinked_names = lookup(
        get_named_teams(seasons).distinct(), linked_ids, ["team_id"], "left_anti"
    )
    p1_variants, p2_variants = run_concurrently(
        spark,
        lambda: materialize(
            _generate_name_variants(unlinked_names).toDF("p1_team_id", "form")
        ),
        lambda: materialize(
            _generate_name_variants(get_named_teams(teams)).toDF("p2_team_id", "form")
        ),
    )
    fuzzy_matches = edit_distance_join(
        p1_variants.select("form").distinct(), p2_variants.select("form").distinct()
    )
    pairs = _expand_to_team_pairs(fuzzy_matches, p1_variants, p2_variants)
    return pairs.groupBy("p1_team_id", "p2_team_id").agg(
        F.min("distance").alias("distance")
    )


def approx_duplicate_teams(
    spark: SparkSession, data_dir: str, *, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of likely duplicate provider 2 teams by the character trigram similarity of their names.

    Exact name matches are always found. About 1% of the pairs right at the threshold are missed.
    """
    teams = (
        get_named_teams(load_table(spark, data_dir, "raw_teams"))
        .groupBy("team_id")
        .agg(text.name_form(F.min("team_name")).alias("form"))
    )
    teams = materialize(teams.filter(F.length("form") >= NGRAM_LENGTH), "forms")
    name_counts = teams.groupBy("form").count()
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "form", "form", F.lit(1.0)
    )
    name_pairs = find_similar_pairs_by_ngrams(
        name_counts.select("form"), threshold
    ).union(exact_matches)
    pairs = _expand_to_team_pairs(
        name_pairs, teams.toDF("one", "form"), teams.toDF("other", "form")
    ).filter("a <> b OR one < other")
    return pairs.select(
        F.least("one", "other").alias("team_id_a"),
        F.greatest("one", "other").alias("team_id_b"),
        "similarity",
    )


def _expand_to_team_pairs(
    name_pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Expand pairs of normalised names into pairs of teams. Any number of teams may share a name."""
    left_key, right_key = name_pairs.columns[:2]
    with_left = many_to_many_join(
        materialize(name_pairs, "forms"), left, left_key, "form"
    ).drop("form")
    return many_to_many_join(materialize(with_left, "pairs"), right, right_key, "form")


def _generate_name_variants(names: DataFrame) -> DataFrame:
    variants = names.select("team_id", text.name_form("team_name").alias("form"))
    return variants.filter(F.length("form") >= MIN_VARIANT_LENGTH).distinct()
