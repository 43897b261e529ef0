"""Data quality checks for the loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text
from feedlake.functions.json_values import ABSENT_TEXT, NULL_TEXT
from feedlake.operators.frames import union_all, union_labelled
from feedlake.operators.groups import WithTotals, apply_by_group
from feedlake.operators.ranking import rank_by_score
from feedlake.plans.cleaning import CURRENT_SEASON, LEAGUE_RUN_KEY, season_entries
from feedlake.sources.tables import load_table

FIRST_SEASON = 2011
RAW_TABLES = ("raw_teams", "raw_standings")


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed from value frequencies in a single scan."""
    value = F.col("value")
    frequencies = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Placeholder rows don't affect the counts, but ensure every column is reported for an empty table.
    placeholders = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        union_all([frequencies, placeholders])
        .groupBy("column_name")
        .agg(
            count_where(F.lit(True)).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == ABSENT_TEXT).alias("empty_count"),
            count_where(value == NULL_TEXT).alias("none_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            count_where(value.rlike(r"\A[0-9]+\z")).alias("digit_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables, counting SQL nulls, missing keys and JSON nulls separately."""
    profiles = {
        name: profile_text_columns(load_table(spark, data_dir, name))
        for name in RAW_TABLES
    }
    return union_labelled("table_name", profiles)


def gold_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team ids that the gold join would drop, leave unmatched or fan out, without running the join."""
    ids = union_labelled(
        "table",
        {
            name: load_table(spark, data_dir, name).select("team_id")
            for name in RAW_TABLES
        },
    )
    team_rows = F.col("team_rows")
    standing_rows = F.col("standing_rows")
    finding = (
        F.when(team_rows == 0, "no_team")
        .when(standing_rows == 0, "no_standing")
        .otherwise("multiplied")
    )
    return (
        ids.dropna()
        .groupBy("team_id")
        .agg(
            F.count_if(F.col("table") == "raw_teams").alias("team_rows"),
            F.count_if(F.col("table") == "raw_standings").alias("standing_rows"),
        )
        .filter((team_rows != 1) | (standing_rows != 1))
        .select(
            "team_id",
            finding.alias("finding"),
            team_rows,
            standing_rows,
            (team_rows * F.greatest(standing_rows, F.lit(1))).alias("gold_rows"),
        )
    )


def league_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored league table lists every team once, in positions 1 to n."""
    snapshots = load_table(spark, data_dir, "standing_snapshots").filter(
        text.is_present("league_id")
    )
    return apply_by_group(
        snapshots.drop("stored_at"), LEAGUE_RUN_KEY, check_league_tables
    )


def check_league_tables(standings: DataFrame, with_totals: WithTotals) -> DataFrame:
    """Count distinct entries and teams, and unparseable, duplicate and missing positions, per league and run."""
    deduplicated = with_totals(standings.distinct(), {"entries": F.count("*")})
    # Explode each entry into two rows, to count it once by team and once by position.
    by_team = F.col("by_team")
    team_key = F.when(by_team, text.null_if_missing("team_id")).alias("team")
    position_key = F.when(~by_team, text.position("overall_league_position")).alias(
        "position"
    )
    grouped = deduplicated.withColumn(
        "by_team", F.explode(F.lit([True, False]))
    ).groupBy(*LEAGUE_RUN_KEY, "entries", team_key, position_key)

    entry_count = F.col("entries")
    position = F.col("position")
    entries_at_position = F.when(position.isNotNull(), F.col("count")).otherwise(0)
    return (
        grouped.count()
        .groupBy(*LEAGUE_RUN_KEY, "entries")
        .agg(
            F.count("team").alias("teams"),
            (entry_count - F.sum(entries_at_position)).alias("unreadable"),
            F.count_if(entries_at_position > 1).alias("shared"),
            (entry_count - F.count_if(position <= entry_count)).alias("gaps"),
        )
        .withColumn(
            "is_valid", (F.col("teams") == F.col("entries")) & (F.col("gaps") == 0)
        )
    )


def season_rank_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find season ranks inconsistent with points and goal difference. Teams tied on both may rank in any order."""
    standings = load_table(spark, data_dir, "season_standings")
    ranked = rank_by_score(
        standings, ["league_id", "season"], ["points", "goals_diff"], season_entries
    )
    return ranked.select(
        "league_id",
        "season",
        "team_id",
        "rank",
        (F.col("ahead") + 1).alias("expected_from"),
        (F.col("ahead") + F.col("tied")).alias("expected_to"),
    ).filter(~F.col("rank").between(F.col("expected_from"), F.col("expected_to")))


def missing_season_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = CURRENT_SEASON,
) -> DataFrame:
    """Find season tables that are missing or not ranked 1 to n, and flag whether a backfill is requested."""
    season_key = ["league_id", "season"]
    standings = load_table(spark, data_dir, "season_standings").dropna(
        subset=["league_id"]
    )
    seasons = F.explode(
        F.sequence(F.lit(first_season).cast("long"), F.lit(last_season))
    )
    expected = standings.select("league_id").distinct().withColumn("season", seasons)
    actual = standings.groupBy(*season_key).agg(
        F.count_distinct("team_id").alias("teams"),
        F.count_distinct("rank").alias("ranks"),
        F.min("rank").alias("top"),
        F.max("rank").alias("bottom"),
    )
    requests = load_table(spark, data_dir, "season_requests")
    backfill_flags = requests.groupBy(*season_key).agg(
        (F.max("pages") >= 1).alias("requested")
    )

    team_count = F.coalesce("teams", F.lit(0))
    is_complete = (
        (F.col("ranks") == team_count)
        & (F.col("top") == 1)
        & (F.col("bottom") == team_count)
    )
    return (
        expected.join(actual, season_key, "left")
        .filter(~is_complete.eqNullSafe(True))
        .join(backfill_flags, season_key, "left")
        .select(
            *season_key,
            F.when(team_count == 0, "absent").otherwise("incomplete").alias("finding"),
            team_count.alias("teams"),
            F.coalesce("requested", F.lit(False)).alias("requested"),
        )
    )
