"""Fetch, flatten and store each provider's data for a single run.

Steps are idempotent: each stores its result under the run id and is skipped if that result exists.
Rerunning with the same run time therefore resumes the run without refetching. The exception is a
run rejected as an empty load, which writes no snapshot and fetches again on retry.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import layouts, schemas
from feedlake.functions import times
from feedlake.operators.frames import union_labelled
from feedlake.operators.payloads import parse_ok_responses, flatten
from feedlake.plans.cleaning import CURRENT_SEASON
from feedlake.session import run_concurrently
from feedlake.sinks.archive import Archive
from feedlake.sinks.lake import Lake
from feedlake.sinks.snapshots import Snapshots
from feedlake.sinks.table import Table
from feedlake.sources import endpoints, requests
from feedlake.sources.endpoints import Endpoint
from feedlake.sources.fetch import OUTCOME, Transport, fetch_final_replies
from feedlake.sources.https import HttpsTransport, configured_providers
from feedlake.sources.stored_replies import LatestReplyTransport
from feedlake.sources.tables import load_table

log = logging.getLogger(__name__)

PROVIDER_2_ENTITIES = {
    "teams": (endpoints.TEAMS, layouts.TEAMS, schemas.TEAMS),
    "standings": (endpoints.STANDINGS, layouts.STANDINGS, schemas.STANDINGS),
}


class EmptyLoadError(RuntimeError):
    """Raised when an empty load would overwrite a non-empty table, which usually indicates a provider outage."""


class StaleRunError(RuntimeError):
    """Raised when a run would overwrite tables written by a later run."""


@dataclass(frozen=True)
class Run:
    """Ingestion run context: transport, target lake, start time, and whether it may overwrite later runs."""

    transport: Transport
    lake: Lake
    run_at: datetime
    rollback: bool = False

    @property
    def id(self) -> str:
        return times.run_id(self.run_at)

    def check_order(self) -> None:
        if not self.rollback:
            reject_stale_run(
                self.id,
                [self.lake.table(f"raw_{entity}") for entity in PROVIDER_2_ENTITIES],
            )


def reject_stale_run(run_id: str, tables: Iterable[Table]) -> None:
    for table in tables:
        if (loaded_run_id := table.version().progress or "") > run_id:
            raise StaleRunError(
                f"{table.path} holds run {loaded_run_id}; ask for a rollback to replace it with run {run_id}"
            )


def reject_empty_load(run_id: str, df: DataFrame, table: Table) -> DataFrame:
    """Return ``df``, or raise ``EmptyLoadError`` if it is empty and the table has rows from another run."""
    if (
        table.exists()
        and table.version().progress != run_id
        and df.isEmpty()
        and not table.read().isEmpty()
    ):
        raise EmptyLoadError(
            f"run {run_id} has no rows for {table.path}; allow an empty load to go on anyway"
        )
    return df


def choose_transport(
    spark: SparkSession,
    data_dir: str,
    replies: str | None,
    until: datetime | None = None,
) -> Transport:
    """Return the transport selected by the ``replies`` option.

    ``None`` replays the response tables in ``data_dir``, and 'live' calls the provider APIs. Any other
    value is an archive directory, from which responses fetched up to ``until`` are replayed.
    """
    if replies is None:
        return LatestReplyTransport.in_folder(spark, data_dir)
    if replies == "live":
        return HttpsTransport(configured_providers(spark))
    return LatestReplyTransport(Archive(Lake(spark, replies)).replies, until)


def start_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    run_at: datetime | None,
    replies: str | None,
    rollback: bool = False,
) -> Run:
    """Create a run and attach its lake to the session, so that Spark SQL can query its tables by name."""
    transport = choose_transport(spark, data_dir, replies, run_at)
    return Run(
        transport, Lake(spark, output).attach(), run_at or times.utc_now(), rollback
    )


def leagues_to_fetch(
    spark: SparkSession, data_dir: str, leagues: Sequence[str]
) -> DataFrame:
    """Return the given leagues, defaulting to the ``league_requests`` table in ``data_dir``."""
    return (
        requests.parse_league_specs(spark, leagues)
        if leagues
        else load_table(spark, data_dir, "league_requests")
    )


def stored_replies(lake: Lake, endpoint: Endpoint) -> Snapshots:
    """Return the endpoint's store of request outcomes per run. ``problem`` flags missing or invalid responses."""
    schema = schemas.record(endpoint.request_schema, OUTCOME)
    return lake.snapshots(f"replies/{endpoint.name}", endpoint.provider, schema)


def fetch_once(
    run: Run, endpoint: Endpoint, requests_df: DataFrame, refetch: bool = False
) -> DataFrame:
    """Return the run's stored responses, fetching them if missing or if ``refetch`` is set. Log failure counts."""
    store = stored_replies(run.lake, endpoint)
    if refetch:
        store.rewrite(run.id, fetch_final_replies(requests_df, endpoint, run.transport))
    responses = store.ensure(
        run.id, lambda: fetch_final_replies(requests_df, endpoint, run.transport)
    )
    if failure_counts := dict(
        responses.dropna(subset=["problem"]).groupBy("problem").count().collect()
    ):
        log.warning(
            "requests of run %s without a usable reply: %s; see %s",
            run.id,
            failure_counts,
            store.files.path,
        )
    return responses


def get_or_create_snapshot(
    run: Run,
    store: Snapshots,
    first_endpoint: Endpoint,
    load: Callable[[bool], DataFrame],
    protected: Table | None,
) -> DataFrame:
    """Return the run's snapshot, creating it with ``load`` if it doesn't exist.

    ``load`` fetches from ``first_endpoint`` and possibly further endpoints. Responses from a previous
    attempt are reused if they yield any rows; otherwise ``load`` is called with ``True`` to refetch.
    An empty snapshot is rejected if the ``protected`` table has rows from another run.
    """

    def build_snapshot() -> DataFrame:
        is_resumed = run.id in stored_replies(run.lake, first_endpoint).run_ids()
        df = load(False)
        if is_resumed and df.isEmpty():
            df = load(True)
        return reject_empty_load(run.id, df, protected) if protected else df

    return store.ensure(run.id, build_snapshot)


def replace_raw_tables(
    lake: Lake,
    run_id: str,
    dfs_by_entity: dict[str, DataFrame],
    allow_empty: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite each ``raw_<entity>`` table in order. Nothing is written if any input is rejected as empty."""
    tables = {
        entity: lake.table(f"raw_{entity}", schemas.TABLES[f"raw_{entity}"])
        for entity in dfs_by_entity
    }
    if not allow_empty:
        for entity, table in tables.items():
            reject_empty_load(run_id, dfs_by_entity[entity], table)
    for entity, table in tables.items():
        table.replace(dfs_by_entity[entity], progress=run_id)
    return {entity: table.read() for entity, table in tables.items()}


def ingest_provider_2(
    run: Run, league_requests: DataFrame, allow_empty: bool = False
) -> dict[str, DataFrame]:
    """Write the run's two snapshots concurrently, load the raw tables from them, and return the tables by entity."""
    run.check_order()
    leagues = requests.get_tracked_leagues(league_requests)

    def ingest_entity(entity: str) -> DataFrame:
        endpoint, layout, schema = PROVIDER_2_ENTITIES[entity]
        return get_or_create_snapshot(
            run,
            run.lake.snapshots(entity, endpoint.provider, schema),
            endpoint,
            lambda refetch: flatten(
                parse_ok_responses(fetch_once(run, endpoint, leagues, refetch)), layout
            ),
            protected=None if allow_empty else run.lake.table(f"raw_{entity}"),
        )

    snapshots = run_concurrently(
        run.lake.spark,
        *[functools.partial(ingest_entity, entity) for entity in PROVIDER_2_ENTITIES],
    )
    return replace_raw_tables(
        run.lake, run.id, dict(zip(PROVIDER_2_ENTITIES, snapshots)), allow_empty
    )


def ingest_provider_1(
    run: Run, league_requests: DataFrame, season: int, allow_empty: bool = True
) -> DataFrame:
    """Look up the tracked leagues, fetch their standings for a season, and return the run's snapshot."""
    response_store = stored_replies(run.lake, endpoints.SEASON_TABLE)
    if (
        run.id in response_store.run_ids()
        and not response_store.read(run.id).filter(F.col("season") != season).isEmpty()
    ):
        raise ValueError(
            f"run {run.id} has fetched another season; give season {season} a run time of its own"
        )

    def load_standings(refetch: bool) -> DataFrame:
        search_responses = fetch_once(
            run,
            endpoints.LEAGUES,
            requests.build_search_requests(league_requests),
            refetch,
        )
        matched_seasons = requests.get_matched_seasons(
            requests.get_exact_search_matches(search_responses), [season]
        )
        season_responses = fetch_once(
            run,
            endpoints.SEASON_TABLE,
            requests.build_unpaged_requests(matched_seasons),
            refetch,
        )
        joined = season_responses.join(matched_seasons, ["league_id", "season"])
        standings = flatten(
            parse_ok_responses(joined), layouts.SEASON_STANDINGS, keep=["matches"]
        )
        # A league with multiple search matches is fetched once, but its rows are emitted once per match.
        return standings.withColumn("match", F.explode(F.sequence(F.lit(1), "matches")))

    store = run.lake.snapshots(
        "standings", schemas.PROVIDER_1, schemas.SEASON_STANDINGS
    )
    return get_or_create_snapshot(
        run,
        store,
        endpoints.LEAGUES,
        load_standings,
        protected=None if allow_empty else store.files,
    )


def ingest_teams_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime | None = None,
    replies: str | None = None,
    leagues: Sequence[str] = (),
    allow_empty: bool = False,
    rollback: bool = False,
) -> DataFrame:
    """Ingest provider 2: add teams and standings snapshots, and overwrite both raw tables.

    Return the union of both tables, labelled by ``entity``. A league with an invalid response has
    no rows in this run.
    """
    run = start_run(spark, data_dir, output, run_at, replies, rollback)
    return union_labelled(
        "entity",
        ingest_provider_2(run, leagues_to_fetch(spark, data_dir, leagues), allow_empty),
    )


def ingest_season_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime | None = None,
    replies: str | None = None,
    leagues: Sequence[str] = (),
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Ingest provider 1: find each tracked league by name and country, and snapshot its standings for a season."""
    run = start_run(spark, data_dir, output, run_at, replies)
    return ingest_provider_1(run, leagues_to_fetch(spark, data_dir, leagues), season)
