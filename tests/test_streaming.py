"""Tests that streaming jobs match batch results regardless of arrival order, micro-batching or failures."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from feedlake.streaming.replies import (
    stream_fetch_health,
    stream_ingest_standings,
    stream_pair_branches,
    stream_upsert_teams,
)
from feedlake.streaming.standings import live_gold, stream_gold, stream_position_changes
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_file_mtimes,
    make_reply,
    write_tables,
)

STREAMED_TABLES = ("team_replies", "standing_replies", "standing_snapshots")
STREAMING_JOBS = (
    stream_ingest_standings,
    stream_upsert_teams,
    stream_fetch_health,
    stream_pair_branches,
    stream_gold,
    stream_position_changes,
)


def test_gold_is_published_per_batch_and_not_rewritten_without_new_data(
    spark, lake, messy_dir
):
    stream_gold(spark, messy_dir, output=lake.root, batches=2)
    assert len(list(Path(lake.root, "progress/gold/commits").glob("[0-9]*"))) == 2
    assert live_gold(lake).files.version().progress == 1

    mtimes_before = get_file_mtimes(lake.path("live_gold"))
    assert_matches_sql(
        stream_gold(spark, messy_dir, output=lake.root), stream_gold, messy_dir
    )
    assert get_file_mtimes(lake.path("live_gold")) == mtimes_before


def test_invalid_replies_and_elements_are_written_to_rejects_once(
    spark, lake, tmp_path
):
    replies = [
        make_reply(1, '[{"team_id": 1}, null]'),
        make_reply(2, None, status=None, error="timed out"),
    ] * 2
    stream_ingest_standings(
        spark,
        write_tables(tmp_path / "data", standing_replies=replies),
        output=lake.root,
    )
    rejects_df = (
        lake.table("streamed_rejects")
        .read()
        .select("reply_id", "element_index", "reason", "error")
    )
    assert to_multiset(rejects_df) == to_multiset(
        [(1, 2, "null_element", None), (2, 0, "request_failed", "timed out")]
    )
