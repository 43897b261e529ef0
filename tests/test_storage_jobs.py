"""Tests for storage job outputs and rerun behavior."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from feedlake import schemas
from feedlake.operators.conform import MissingColumns
from feedlake.plans.flattening.inspection import filter_objects
from feedlake.plans.flattening.loose_files import replay_reply_files
from feedlake.plans.flattening.rejects import reject_log
from feedlake.plans.storage.archive import Archive
from feedlake.plans.storage.incremental import (
    LAST_POSITIONS,
    incremental_current_standings,
    load_new_positions,
    merge_upsert,
    replace_fetched_leagues,
)
from feedlake.plans.storage.loads import (
    TYPED_STANDINGS,
    append_team_loads,
    conform_schema,
    load_conformed,
    sink_table_overwrite,
)
from feedlake.plans.storage.season_gaps import backfill_season_tables
from feedlake.plans.storage.snapshots import (
    backfill_daily_snapshots,
    compact_snapshots,
    get_latest_daily_runs,
)
from feedlake.sources.tables import load_table
from tests.support import (
    FAILURE_MESSAGE,
    START,
    at,
    to_multiset,
    failing_writes,
    make_df,
    make_reply,
    to_tuples,
    write_tables,
)


def make_standings_body(*rows: tuple) -> str:
    return json.dumps([dict(zip(schemas.STANDINGS.names, row)) for row in rows])


def test_archive_returns_deduplicated_reply_tables(spark, lake, messy_dir):
    archive = Archive(lake)
    tables = {name: load_table(spark, messy_dir, name) for name in schemas.REPLY_TABLES}
    archive.add({"team_replies": tables["team_replies"].filter("status = 200")})
    archive.add(tables)
    for name, replies_df in tables.items():
        assert to_multiset(archive.replies(name)) == to_multiset(
            set(to_tuples(replies_df))
        )
    assert Path(lake.root, "archive/source=team_replies/fetch_date=2023-03-10").is_dir()


def test_reject_log_writes_accepted_elements(spark, lake, messy_dir):
    reject_log(spark, messy_dir, output=lake.root)
    key_cols = ["entity", "reply_id", "element_index"]
    assert to_multiset(
        lake.table("accepted_elements").read().select(key_cols)
    ) == to_multiset(filter_objects(spark, messy_dir).select(key_cols))


def test_merge_quarantines_invalid_keys_recovers_from_failure_and_is_idempotent(
    spark, lake, tmp_path
):
    existing_rows = [
        ("1", "a", "9"),
        ("1", "a", "8"),
        ("1", "b", "7"),
        (None, None, None),
    ]
    body = make_standings_body(
        ("1", "a", "1"),
        ("1", "a", "1"),
        ("1", "b", "2"),
        ("1", "b", "3"),
        ("1", "c", "4"),
        ("1", None, "5"),
    )
    data_dir = write_tables(
        tmp_path / "data",
        raw_standings=existing_rows,
        standing_replies=[make_reply(1, body)],
    )
    with failing_writes("merged_standings", after=1), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        merge_upsert(spark, data_dir, output=lake.root)
    assert to_multiset(load_table(spark, lake.root, "merged_standings")) == to_multiset(
        existing_rows
    )

    for expected_action in ("inserted", "updated"):
        assert to_multiset(
            merge_upsert(spark, data_dir, output=lake.root)
        ) == to_multiset(
            [
                ("1", "a", "1", "updated"),
                ("1", "b", "7", "kept"),
                ("1", "c", "4", expected_action),
                (None, None, None, "kept"),
            ]
        )
    assert to_multiset(lake.table("merge_quarantine").read()) == to_multiset(
        [
            ("1", "b", "2", "conflicting_key"),
            ("1", "b", "3", "conflicting_key"),
            ("1", "None", "5", "missing_key"),
        ]
    )


def test_leagues_with_failed_or_empty_replies_are_skipped(spark, lake, tmp_path):
    body = make_standings_body(("x", "new", "1"))
    data_dir = write_tables(
        tmp_path / "data",
        raw_standings=[(league, "old", "1") for league in "123"],
        standing_replies=[
            make_reply(1, body),
            make_reply(2, "[null]", league_id=2),
            make_reply(3, body, league_id=3, status=500),
        ],
    )
    refreshed_df = replace_fetched_leagues(spark, data_dir, output=lake.root)
    assert to_multiset(refreshed_df) == to_multiset(
        [("1", "new", "1", True), ("2", "old", "1", False), ("3", "old", "1", False)]
    )
    assert to_multiset(
        lake.table("leagues_held_back").read().select("league_id", "problem")
    ) == to_multiset([(2, "no_standings"), (3, "http_error")])


def test_incremental_load_reads_only_new_rows_and_keeps_latest_positions(spark, lake):
    table = lake.bucketed("t", LAST_POSITIONS, ["league_id"])
    schema = schemas.TABLES["standing_snapshots"].toDDL()
    load_new_positions(table, make_df(spark, schema, [("1", "a", "3", at(10), at(20))]))
    rows = [
        ("1", "already passed", "1", at(0), at(5)),
        ("1", "a", "9", at(0), at(30)),
        ("1", "b", "1", at(10), at(20)),
    ]
    load_new_positions(table, make_df(spark, schema, rows))
    assert to_multiset(table.read()) == to_multiset(
        [("1", "a", 3, at(0), at(10)), ("1", "b", 1, at(10), at(10))]
    )


def test_row_at_watermark_is_loaded_without_newer_rows(spark, lake, tmp_path):
    rows = []
    for team in "ab":
        rows.append(("1", team, "1", START, START))
        data_dir = write_tables(tmp_path / "data", standing_snapshots=rows)
        assert incremental_current_standings(
            spark, data_dir, output=lake.root
        ).count() == len(rows)


def test_backfill_clears_stale_rows_for_day_with_only_empty_replies(
    spark, lake, tmp_path
):
    first_day_reply = make_reply(1, make_standings_body(("1", "a", "1")))
    for body, daily_count, raw_count in [
        (make_standings_body(("1", "b", "1")), 2, 1),
        ("[]", 1, 0),
    ]:
        data_dir = write_tables(
            tmp_path / "data",
            standing_replies=[first_day_reply, make_reply(2, body, run_at=at(24 * 60))],
        )
        for last_day in (None, START.date()):
            assert (
                backfill_daily_snapshots(
                    spark, data_dir, output=lake.root, last_day=last_day
                ).count()
                == daily_count
            )
            assert lake.table("raw_standings").read().count() == raw_count


def test_seasons_with_invalid_or_missing_pages_are_skipped_and_reported(
    spark, lake, tmp_path
):
    page = json.dumps({"response": [{"table": [{"rank": 1}]}]})
    replies = [
        (1, 1, page),
        (1, 2, page),
        (2, 1, page),
        (2, 2, "{}"),
        (3, 1, page),
        (4, 1, page),
        (4, 2, page),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        season_standings=[{"league_id": 4, "season": 2011}],
        season_requests=[(league, 2011, 2) for league in (1, 2, 3, 4)],
        season_replies=[
            make_reply(i, body, league_id=n, season=2011, page=p)
            for i, (n, p, body) in enumerate(replies)
        ],
    )
    history_df = backfill_season_tables(spark, data_dir, output=lake.root)
    assert to_multiset(history_df.select("league_id", "backfilled")) == to_multiset(
        [(4, False), (1, True), (1, True)]
    )
    assert to_multiset(
        lake.table("season_pages_held_back")
        .read()
        .select("league_id", "page", "problem")
    ) == to_multiset([(2, 2, "no_response_array"), (3, 2, "unanswered")])


def test_single_day_backfill_rewrites_one_partition_and_keeps_latest_day_in_raw(
    spark, lake, messy_dir
):
    daily_rows = to_multiset(
        backfill_daily_snapshots(spark, messy_dir, output=lake.root)
    )
    dirs_before = set(lake.table("daily_standings").folders())
    day = date(2023, 3, 11)
    assert (
        to_multiset(
            backfill_daily_snapshots(
                spark, messy_dir, output=lake.root, first_day=day, last_day=day
            )
        )
        == daily_rows
    )
    assert [
        f"run_date={day}" in path
        for path in dirs_before - set(lake.table("daily_standings").folders())
    ] == [True]
    assert to_multiset(lake.table("raw_standings").read()) == to_multiset(
        row[1:] for row in daily_rows.elements() if row[0] == date(2023, 3, 13)
    )


def test_snapshot_compaction_is_idempotent(spark, messy_dir):
    compacted_df = compact_snapshots(spark, messy_dir).drop("run_month")
    assert to_multiset(get_latest_daily_runs(compacted_df)) == to_multiset(compacted_df)


def test_nonconforming_rows_are_quarantined_with_raw_values(spark, lake, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        standing_snapshots=[
            ("07", "None", "1", START, START),
            ("1", " 3", "2.0", START, START),
        ],
    )
    with pytest.raises(MissingColumns):
        load_conformed(
            load_table(spark, data_dir, "raw_standings"),
            TYPED_STANDINGS,
            lake,
            "typed_standings",
        )
    assert not Path(lake.root).exists()

    conform_schema(spark, data_dir, output=lake.root)
    assert to_tuples(lake.table("typed_standings").read()) == [(START, 7, None, 1)]
    assert to_tuples(lake.table("typed_standings_quarantine").read()) == [
        (START, "1", " 3", "2.0", "team_id")
    ]


def test_appended_loads_support_point_in_time_rollback(spark, lake):
    schema = schemas.TABLES["team_snapshots"].toDDL()
    append_team_loads(
        lake,
        [
            make_df(spark, schema, [("1", name, "", "", datetime(2023, month, 1))])
            for month, name in [(1, "A"), (2, "B")]
        ],
    )
    for as_of, name in [(datetime.max, "B"), (datetime(2023, 1, 31), "A")]:
        assert to_tuples(
            sink_table_overwrite(spark, lake.root, output=lake.root, moment=as_of)
        ) == [("1", name, "", "")]


def test_reply_files_preserve_bodies_and_invalid_files_are_reported(
    spark, lake, tmp_path
):
    bodies = {1: '[\r\n{"team_key": "é"}\n]', 2: "", 3: "<html>", -4: "{}"}
    data_dir = write_tables(
        tmp_path / "data",
        team_replies=[
            make_reply(abs(n), body, league_id=n) for n, body in bodies.items()
        ],
    )
    reply_dir = tmp_path / "loose files"
    assert to_tuples(
        replay_reply_files(spark, data_dir, output=lake.root, folder=str(reply_dir))
    ) == [(1, "é", "", "", "")]
    assert {file.name: file.read_bytes() for file in reply_dir.iterdir()} == {
        f"{n}.json": body.encode() for n, body in bodies.items()
    }
    assert to_multiset(lake.table("unusable_files").read()) == to_multiset(
        [
            ("2.json", 2, "malformed_json"),
            ("3.json", 3, "malformed_json"),
            ("-4.json", -4, "not_array"),
        ]
    )

    (reply_dir / "notes.txt").write_text('[{"team_key": "ignored"}]')
    assert (
        replay_reply_files(spark, data_dir, folder=str(reply_dir), export=False).count()
        == 1
    )
    with pytest.raises(FileExistsError):
        replay_reply_files(spark, data_dir, folder=str(reply_dir))
