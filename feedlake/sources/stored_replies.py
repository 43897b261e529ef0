"""Deduplicate and select stored replies, and serve them in place of live API calls."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import times
from feedlake.operators.frames import max_row_per_key
from feedlake.operators.joins import lookup
from feedlake.operators.payloads import filter_array_responses
from feedlake.operators.ranking import top_n_per_group
from feedlake.sources.endpoints import Endpoint
from feedlake.sources.fetch import REPLY
from feedlake.sources.tables import load_table

# Replies can share a timestamp, so reply_id is the tiebreaker.
REPLY_ORDER = ("fetched_at", "reply_id")


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate replies by ``reply_id``.

    Where possible, extract the required fields from the bodies first to reduce shuffle size.
    """
    return replies.dropDuplicates(["reply_id"])


def get_latest_replies(
    replies: DataFrame, keys: Sequence[str] = ("league_id",)
) -> DataFrame:
    """Return the latest reply for each request key, whether or not it succeeded."""
    return max_row_per_key(replies, keys, REPLY_ORDER)


def get_latest_valid_replies(
    replies: DataFrame, keys: Sequence[str] = ("league_id",)
) -> DataFrame:
    """Return the latest reply with status 200 and a JSON array body for each request key."""
    return get_latest_replies(filter_array_responses(replies), keys)


class LatestReplyTransport:
    """Transport that returns the latest stored reply for each request, as of fetch time ``until`` if given.

    ``read`` loads a reply table by name.
    """

    max_attempts = 1

    def __init__(self, read: Callable[[str], DataFrame], until: datetime | None = None):
        self._read = read
        self._until = until

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> LatestReplyTransport:
        return cls(functools.partial(load_table, spark, data_dir))

    def send(self, endpoint: Endpoint, requests: DataFrame, attempt: int) -> DataFrame:
        replies = self._read(endpoint.reply_table)
        if self._until:
            replies = replies.filter(F.col("fetched_at") <= times.moment(self._until))
        # A struct key makes the join null-safe for parameters such as the page of an unpaged request.
        join_key = (
            F.struct(*endpoint.parameters)
            .cast(endpoint.request_schema)
            .alias("_request")
        )
        latest_df = get_latest_replies(
            replies.select(join_key, *REPLY.names), ["_request"]
        )
        # Use a sort-merge join: broadcasting would concentrate all reply bodies in the few request partitions.
        return (
            requests.select("*", join_key)
            .join(latest_df.hint("merge"), "_request", "left")
            .drop("_request")
        )


class ReplayTransport:
    """Transport that replays past runs: attempt n returns the n-th stored reply for the request and ``run_at``."""

    max_attempts = 2

    def __init__(self, replies: DataFrame):
        self._replies = replies

    def send(self, endpoint: Endpoint, requests: DataFrame, attempt: int) -> DataFrame:
        replies = self._replies
        keys = [*endpoint.parameters, "run_at"]
        ranked_df = top_n_per_group(
            replies.select(*keys, *REPLY_ORDER).distinct(), keys, REPLY_ORDER, attempt
        )
        attempt_reply_ids = ranked_df.filter(F.col("place") == attempt).select(
            *keys, "reply_id"
        )
        deduplicated_df = deduplicate_replies(replies.select(*REPLY.names)).hint(
            "merge"
        )
        return lookup(
            lookup(requests, attempt_reply_ids, keys, "left"),
            deduplicated_df,
            ["reply_id"],
            "left",
        )
