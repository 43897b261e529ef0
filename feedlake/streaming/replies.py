"""Streaming queries over provider 2's API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import layouts, schemas
from feedlake.functions import text, times
from feedlake.operators.frames import max_row_per_key, union_all, union_labelled
from feedlake.operators.payloads import (
    HTTP_OK,
    filter_array_responses,
    validate_responses,
    parse_ok_responses,
    flatten,
    validate_elements,
)
from feedlake.schemas import BOOLEAN, DATE, INT, LONG, TEXT, TIME, record
from feedlake.session import run_concurrently
from feedlake.sinks.bucketed import BucketedTable
from feedlake.sinks.lake import Lake
from feedlake.sinks.reply_log import ReplyLog
from feedlake.sinks.table import Table
from feedlake.sources.stored_replies import REPLY_ORDER
from feedlake.streaming.batches import (
    CATCH_UP_BATCHES,
    AVAILABLE_NOW,
    Trigger,
    for_each_batch,
    stream_table,
)

ELEMENT_LINEAGE = record(reply_id=LONG, element_index=INT, fetched_at=TIME)
REJECTS = record(
    ELEMENT_LINEAGE, league_id=LONG, reason=TEXT, error=TEXT, offending_text=TEXT
)

LATE_AFTER_HOURS = 1
HOURLY_KEY = record(entity=TEXT, hour_start=TIME, fetch_date=DATE)
OUTCOMES = record(HOURLY_KEY, reply_id=LONG, status=INT, good=BOOLEAN, late=BOOLEAN)
HEALTH = record(
    HOURLY_KEY,
    replies=LONG,
    no_status=LONG,
    http_errors=LONG,
    bad_bodies=LONG,
    late_replies=LONG,
)

ARRIVAL = record(stored_at=TIME, reply_id=LONG)
READINESS = record(
    league_id=LONG,
    run_at=TIME,
    team_reply_id=LONG,
    standing_reply_id=LONG,
    state=TEXT,
    ready_at=TIME,
)
PAIRS = record(READINESS, teams=ARRIVAL, standings=ARRIVAL)


def standings_log(lake: Lake) -> ReplyLog:
    """Return the log of standings from all responses ingested so far."""
    return lake.reply_log(
        "streamed_standings", record(ELEMENT_LINEAGE, schemas.STANDINGS)
    )


def start_standings_ingest(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append valid standings to ``streamed_standings`` and rejected records to ``streamed_rejects``, exactly once."""
    standings = standings_log(lake)
    rejects = lake.reply_log("streamed_rejects", REJECTS)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = (
            batch_df.filter("reason IS NULL")
            .select(*ELEMENT_LINEAGE.names, "standing.*")
            .distinct()
        )
        rejected_df = batch_df.filter("reason IS NOT NULL").drop("standing").distinct()
        run_concurrently(
            lake.spark,
            lambda: standings.add(valid_df, batch_df),
            lambda: rejects.add(rejected_df, batch_df),
        )

    validated_df = validate_elements(responses).select(
        *REJECTS.names, layouts.STANDINGS.read(F.col("element")).alias("standing")
    )
    return for_each_batch(validated_df, lake, "standings_ingest", ingest_batch, trigger)


def current_teams(lake: Lake) -> BucketedTable:
    """Return the table of each team's latest record, with its source response and element index."""
    return lake.bucketed(
        "current_teams", record(schemas.TEAMS, ELEMENT_LINEAGE), ["team_id"]
    )


def start_team_upserts(
    responses: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each team's most recently fetched record into ``current_teams``."""
    table = current_teams(lake)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_cols = [*REPLY_ORDER, "element_index"]
        table.update(
            batch_df,
            lambda existing_df: max_row_per_key(
                existing_df.unionByName(batch_df), ["team_id"], order_cols
            ),
            batch_id,
        )

    records = flatten(
        parse_ok_responses(responses), layouts.TEAMS, keep=ELEMENT_LINEAGE.names
    ).filter(text.is_present("team_id"))
    return for_each_batch(records, lake, "team_upserts", upsert_batch, trigger)


def hourly_health(lake: Lake) -> Table:
    """Return the table of response and failure counts per entity and hour."""
    return lake.table("fetch_health", HEALTH, partition_by=["fetch_date"])


def start_fetch_health(
    teams: DataFrame, standings: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Log each response's outcome and recompute the hourly ``fetch_health`` metrics for a batch's date partitions."""
    outcomes = lake.table("fetch_outcomes", OUTCOMES, partition_by=["fetch_date"])
    health = hourly_health(lake)
    status = F.col("status")

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        merged_outcomes = (
            outcomes.read(outcomes.partitions_of(batch_df))
            .unionByName(batch_df)
            .distinct()
        )
        counts = merged_outcomes.groupBy(*HOURLY_KEY.names).agg(
            F.count("*").alias("replies"),
            F.count_if(status.isNull()).alias("no_status"),
            F.count_if(status != HTTP_OK).alias("http_errors"),
            F.count_if((status == HTTP_OK) & ~F.col("good")).alias("bad_bodies"),
            F.count_if("late").alias("late_replies"),
        )
        run_concurrently(
            lake.spark,
            lambda: outcomes.append(batch_df.distinct(), batch_id),
            lambda: health.replace_partitions(counts, batch_id),
        )

    responses = validate_responses(
        union_labelled("entity", {"teams": teams, "standings": standings})
    ).withColumns(
        {
            "hour_start": times.hour_start("fetched_at"),
            "good": F.col("problem").isNull(),
            "late": F.col("stored_at")
            > F.col("fetched_at") + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS)),
            "fetch_date": F.to_date("fetched_at"),
        }
    )
    return for_each_batch(
        responses.select(*OUTCOMES.names), lake, "fetch_health", update_metrics, trigger
    )


def reply_pairs(lake: Lake) -> BucketedTable:
    """Return the table tracking, per league and run, which valid responses have arrived and whether both have."""
    return lake.bucketed("reply_pairs", PAIRS, ["league_id", "run_at"])


def start_pairing(
    teams: DataFrame, standings: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Record the first valid teams and standings responses for each league and run in ``reply_pairs``.

    A stream-stream outer join requires a watermark and emits unmatched rows only after it has passed.
    Merging both streams into the table reports each side immediately and waits indefinitely for a match.
    """
    table = reply_pairs(lake)
    streams = {"teams": teams, "standings": standings}
    has_teams = F.col("teams").isNotNull()
    has_standings = F.col("standings").isNotNull()
    readiness_cols = {
        "team_reply_id": F.col("teams.reply_id"),
        "standing_reply_id": F.col("standings.reply_id"),
        "state": F.when(~has_standings, "teams_only")
        .when(~has_teams, "standings_only")
        .otherwise("ready"),
        "ready_at": F.when(
            has_teams & has_standings,
            F.greatest("teams.stored_at", "standings.stored_at"),
        ),
    }

    def upsert_pairs(batch_df: DataFrame, batch_id: int) -> None:
        def merge_arrivals(existing_df: DataFrame) -> DataFrame:
            runs = union_all([existing_df, batch_df]).groupBy("league_id", "run_at")
            return runs.agg(
                *[F.min(entity).alias(entity) for entity in streams]
            ).withColumns(readiness_cols)

        table.update(batch_df, merge_arrivals, batch_id)

    arrivals = union_all(
        filter_array_responses(responses).select(
            "league_id", "run_at", F.struct(*ARRIVAL.names).alias(entity)
        )
        for entity, responses in streams.items()
    )
    return for_each_batch(arrivals, lake, "pairing", upsert_pairs, trigger)


def stream_ingest_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Flatten incoming standings responses into an append-only table, writing each response exactly once."""
    lake = Lake(spark, output)
    start_standings_ingest(
        stream_table(lake, data_dir, "standing_replies", batches), lake
    ).awaitTermination()
    return standings_log(lake).read().drop("fetch_date")


def stream_upsert_teams(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Upsert the latest record per team from incoming responses. Late data never overwrites newer values."""
    lake = Lake(spark, output)
    start_team_upserts(
        stream_table(lake, data_dir, "team_replies", batches), lake
    ).awaitTermination()
    return current_teams(lake).read().drop("element_index")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Count provider 2's responses, failures by type and late-arriving responses per fetch hour."""
    lake = Lake(spark, output)
    start_fetch_health(
        *_open_reply_streams(lake, data_dir, batches), lake
    ).awaitTermination()
    return hourly_health(lake).read().drop("fetch_date")


def stream_pair_branches(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Match the teams and standings streams by league and run to detect when a league is ready for the gold layer."""
    lake = Lake(spark, output)
    start_pairing(
        *_open_reply_streams(lake, data_dir, batches), lake
    ).awaitTermination()
    return reply_pairs(lake).read().select(*READINESS.names)


def _open_reply_streams(lake: Lake, data_dir: str, batches: int) -> list[DataFrame]:
    return run_concurrently(
        lake.spark,
        lambda: stream_table(lake, data_dir, "team_replies", batches),
        lambda: stream_table(lake, data_dir, "standing_replies", batches),
    )
