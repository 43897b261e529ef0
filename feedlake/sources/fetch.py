"""Execute a DataFrame of requests through a pluggable transport.

Because evaluation is lazy, every action resends the requests. Materialize the returned DataFrames once
and run all downstream transformations on the stored result.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.frames import max_row_per_key, union_all
from feedlake.operators.payloads import validate_responses
from feedlake.schemas import INT, LONG, TEXT, TIME, record
from feedlake.scratch import materialize
from feedlake.sources.endpoints import Endpoint

REPLY = record(reply_id=LONG, fetched_at=TIME, status=INT, body=TEXT, error=TEXT)
OUTCOME = record(REPLY, url=TEXT, attempt=INT, problem=TEXT)


class Transport(Protocol):
    """Interface for fetching replies from a live provider or from storage."""

    max_attempts: int

    def send(self, endpoint: Endpoint, requests: DataFrame, attempt: int) -> DataFrame:
        """Add the ``REPLY`` columns to each distinct request. ``reply_id`` is null if there is no reply."""


def fetch_final_replies(
    requests: DataFrame, endpoint: Endpoint, transport: Transport
) -> DataFrame:
    """Return each request with its final attempt's ``OUTCOME`` columns. ``problem`` is null for valid replies."""
    attempt_dfs = _fetch_with_retries(requests, endpoint, transport)
    result_df = attempt_dfs.pop()
    has_reply = F.col("reply_id").isNotNull()
    for previous_df in reversed(attempt_dfs):
        # Shuffle only the retried requests when selecting the latest reply.
        retried_df = previous_df.filter(F.col("problem").isNotNull()).unionByName(
            result_df.filter(has_reply)
        )
        succeeded_df = previous_df.filter(F.col("problem").isNull())
        result_df = succeeded_df.unionByName(
            max_row_per_key(retried_df, requests.columns, ["attempt"])
        )
    return result_df


def fetch_all_attempts(
    requests: DataFrame, endpoint: Endpoint, transport: Transport
) -> DataFrame:
    """Return one row per request attempt, with the same columns as ``fetch_final_replies``."""
    return union_all(_fetch_with_retries(requests, endpoint, transport))


def _fetch_with_retries(
    requests: DataFrame, endpoint: Endpoint, transport: Transport
) -> list[DataFrame]:
    attempt_dfs, pending_df = [], requests
    problem = F.when(F.col("reply_id").isNull(), "unanswered").otherwise(
        F.col("problem")
    )
    for attempt in range(1, transport.max_attempts + 1):
        replies = (
            validate_responses(
                transport.send(endpoint, pending_df, attempt), endpoint.body_type
            )
            .withColumns(
                {"url": endpoint.url(), "attempt": F.lit(attempt), "problem": problem}
            )
            .select(*requests.columns, *OUTCOME.names)
        )
        if attempt < transport.max_attempts:
            replies = materialize(replies, "attempt")
            pending_df = replies.filter(F.col("problem").isNotNull()).select(
                *requests.columns
            )
        attempt_dfs.append(replies)
    return attempt_dfs
