"""Populate the reply tables from the live provider APIs."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import times
from feedlake.operators.frames import union_labelled
from feedlake.operators.joins import lookup
from feedlake.schemas import REPLY_TABLES
from feedlake.scratch import materialize
from feedlake.sinks.lake import Lake
from feedlake.sources.endpoints import SEASON_TABLE, Endpoint
from feedlake.sources.fetch import Transport, fetch_all_attempts
from feedlake.sources.https import HttpsTransport, configured_providers
from feedlake.sources.requests import build_endpoint_requests, build_paged_requests
from feedlake.sources.tables import load_table

log = logging.getLogger(__name__)


def fetch_live_providers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_at: datetime | None = None,
    concurrency: int = 8,
    timeout_seconds: float = 30.0,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Send all listed requests over HTTPS, retry failures once, and append every attempt to the reply tables.

    Returns one row per attempt, without its body. Requests to a provider with no host or API key
    configured are skipped: they are reported as unanswered, with that reason, and not stored.
    Rerunning with the same ``run_at`` sends only the requests not yet stored for that run.
    """
    providers = configured_providers(
        spark, timeout_seconds=timeout_seconds, pause_seconds=pause_seconds
    )
    for provider in providers:
        if not provider.host:
            log.warning(
                "no host is set for %s, so none of its requests will be sent",
                provider.name,
            )
    seasons = load_table(spark, data_dir, "season_requests")
    requests = build_endpoint_requests(
        load_table(spark, data_dir, "league_requests"), seasons
    )
    requests[SEASON_TABLE] = requests[SEASON_TABLE].unionByName(
        build_paged_requests(seasons)
    )
    transport = HttpsTransport(providers, concurrency)
    return collect_replies(
        requests, transport, Lake(spark, output), run_at or times.utc_now()
    )


def collect_replies(
    requests: dict[Endpoint, DataFrame],
    transport: Transport,
    lake: Lake,
    run_at: datetime,
) -> DataFrame:
    """Fetch endpoints sequentially, so requests to a provider never exceed the transport's concurrency limit."""
    attempts = {}
    for endpoint, requests_df in requests.items():
        table = lake.table(endpoint.reply_table, REPLY_TABLES[endpoint.reply_table])
        completed_df = (
            table.read()
            .filter(F.col("run_at") == times.moment(run_at))
            .select(*endpoint.parameters)
            .distinct()
        )
        pending_df = lookup(requests_df, completed_df, endpoint.parameters, "left_anti")
        replies = materialize(
            fetch_all_attempts(pending_df, endpoint, transport), "replies"
        )
        sent_df = replies.dropna(subset=["reply_id"])
        if not sent_df.isEmpty():
            table.append(
                sent_df.withColumns(
                    {
                        "run_at": times.moment(run_at),
                        "stored_at": times.moment(times.utc_now()),
                    }
                )
            )
        attempts[endpoint.name] = replies.select(
            "url", "attempt", "status", "problem", "error"
        )
    return union_labelled("endpoint", attempts)
