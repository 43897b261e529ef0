"""Tests for ingestion, refresh and SQL models: reruns, failures and empty loads."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from feedlake import schemas
from feedlake.jobs import JOBS
from feedlake.plans.models import providers
from feedlake.plans.models.gold import gold_clean
from feedlake.plans.models.sql_models import (
    Model,
    ctas_replace,
    run_models,
    silver_teams,
    sql_model,
)
from feedlake.plans.refresh.ingestion import (
    StaleRunError,
    EmptyLoadError,
    Run,
    ingest_provider_2,
    ingest_season_standings,
    ingest_teams_standings,
)
from feedlake.plans.refresh.layers import (
    GOLD_TABLE,
    refresh,
    refresh_both_providers,
    refresh_layers,
)
from feedlake.plans.storage.archive import raw_archive
from feedlake.plans.storage.snapshots import sink_fanout
from feedlake.sinks.lake import Lake
from feedlake.sinks.table import TableNotFoundError
from feedlake.sources.stored_replies import LatestReplyTransport
from feedlake.sources.tables import load_table
from tests.support import (
    FAILURE_MESSAGE,
    START,
    at,
    to_multiset,
    failing_writes,
    get_file_mtimes,
    make_reply,
    to_tuples,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


class RecordingTransport:
    max_attempts = 1

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.asked = []

    def send(self, endpoint, requests, attempt):
        self.asked.append(endpoint.name)
        return LatestReplyTransport.in_folder(
            requests.sparkSession, self.data_dir
        ).send(endpoint, requests, attempt)


def write_single_league_tables(directory: Path, team_name: str, position: str) -> str:
    league_match = {"league": {"id": 39, "name": "Top"}, "country": {"name": "Norland"}}
    standings = [
        {"rank": 3, "team": {"id": 500, "name": "ALDER"}},
        {"rank": 4, "team": {"id": 7, "name": "Other"}},
    ]
    seasons = {"response": [{"league_id": 39, "season": 2022, "table": standings}]}
    return write_tables(
        directory,
        league_requests=[(1, "Top", "Norland"), (2, None, None)],
        team_replies=[
            make_reply(1, json.dumps([{"team_key": "7", "team_name": team_name}]))
        ],
        standing_replies=[
            make_reply(
                1,
                json.dumps(
                    [
                        {
                            "league_id": 1,
                            "team_id": 7,
                            "overall_league_position": position,
                        }
                    ]
                ),
            )
        ],
        league_replies=[
            make_reply(
                1,
                json.dumps({"response": [league_match, league_match]}),
                league_name="Top",
                country_name="Norland",
            )
        ],
        season_replies=[make_reply(1, json.dumps(seasons), league_id=39, season=2022)],
        team_crosswalk=[(500, "7", START)],
    )


def expected_gold(team_name: str, position: str) -> list[tuple]:
    return [("7", team_name, "", "", "1", "7", position)]


@pytest.fixture
def monday(tmp_path) -> str:
    return write_single_league_tables(tmp_path / "monday", "Alder", "2")


@pytest.fixture
def tuesday(tmp_path) -> str:
    return write_single_league_tables(tmp_path / "tuesday", "Alder FC", "1")


def test_each_run_appends_snapshots_and_overwrites_tables(
    spark, lake, monday, tuesday, caplog
):
    for data_dir, run_at in [(monday, START), (tuesday, at(MINUTES_PER_DAY))]:
        transport = RecordingTransport(data_dir)
        raw_tables = ingest_provider_2(
            Run(transport, lake, run_at), load_table(spark, data_dir, "league_requests")
        )
        assert sorted(transport.asked) == ["standings", "teams"]
    assert to_tuples(raw_tables["standings"]) == [("1", "7", "1")]
    assert to_multiset(
        lake.snapshots("standings", "API2", schemas.STANDINGS).history()
    ) == to_multiset(
        [("20230522-060000", "1", "7", "2"), ("20230523-060000", "1", "7", "1")]
    )
    assert "'unanswered': 1" in caplog.text


def test_duplicate_league_match_duplicates_rows_in_each_snapshot(spark, lake, monday):
    for run_at in (START, at(MINUTES_PER_DAY)):
        snapshot_df = ingest_season_standings(
            spark, monday, output=lake.root, run_at=run_at
        )
    assert to_multiset(snapshot_df.select("rank", "team_id")) == to_multiset(
        [(3, 500), (4, 7)] * 2
    )
    assert (
        lake.snapshots("standings", "API1", schemas.SEASON_STANDINGS).history().count()
        == 8
    )


def test_resuming_run_with_different_season_raises(spark, lake, monday):
    ingest_season_standings(spark, monday, output=lake.root, run_at=START)
    with pytest.raises(ValueError, match="another season"):
        ingest_season_standings(
            spark, monday, output=lake.root, run_at=START, season=2021
        )


def test_empty_load_overwrites_tables_only_with_allow_empty(
    spark, lake, monday, tmp_path
):
    outage_dir = write_tables(
        tmp_path / "outage",
        league_requests=[(1, None, None)],
        team_replies=[make_reply(1, '[{"team_key": "8"}]')],
        standing_replies=[make_reply(1, '{"error": 404}')],
    )
    ingest_teams_standings(spark, monday, output=lake.root, run_at=START)
    with pytest.raises(EmptyLoadError, match="standings"):
        ingest_teams_standings(
            spark, outage_dir, output=lake.root, run_at=at(MINUTES_PER_DAY)
        )
    assert to_tuples(lake.table("raw_teams").read()) == [("7", "Alder", "", "")]

    loaded_df = ingest_teams_standings(
        spark,
        outage_dir,
        output=lake.root,
        run_at=at(MINUTES_PER_DAY),
        allow_empty=True,
    )
    assert to_tuples(loaded_df.select("entity", "team_id")) == [("teams", "8")]


@pytest.mark.parametrize("table", ["raw_standings", "silver_teams", GOLD_TABLE])
def test_stage_is_retried_after_transient_failure(spark, lake, monday, table):
    transport = RecordingTransport(monday)
    with failing_writes(table):
        gold_df = refresh(
            Run(transport, lake, START), load_table(spark, monday, "league_requests")
        )
    assert (
        to_tuples(gold_df) == expected_gold("Alder", "2") and len(transport.asked) == 2
    )


def test_failed_refresh_leaves_complete_tables_and_resumes_without_refetching(
    spark, lake, monday, tuesday
):
    refresh_layers(spark, monday, output=lake.root, run_at=START)
    with failing_writes("raw_standings", times=2), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        refresh_layers(spark, tuesday, output=lake.root, run_at=at(MINUTES_PER_DAY))
    assert to_tuples(lake.table("raw_teams").read()) == [("7", "Alder FC", "", "")]
    assert to_tuples(lake.table("raw_standings").read()) == [("1", "7", "2")]
    assert to_tuples(lake.table("silver_teams").read()) == [("7", "Alder", "", "")]
    assert to_tuples(lake.table(GOLD_TABLE).read()) == expected_gold("Alder", "2")

    transport = RecordingTransport(tuesday)
    requests_df = load_table(spark, tuesday, "league_requests")
    assert to_tuples(
        refresh(Run(transport, lake, at(MINUTES_PER_DAY)), requests_df)
    ) == expected_gold("Alder FC", "1")
    mtimes_after_resume = get_file_mtimes(lake.root)
    assert to_tuples(
        refresh(Run(transport, lake, at(MINUTES_PER_DAY)), requests_df)
    ) == expected_gold("Alder FC", "1")
    assert transport.asked == [] and get_file_mtimes(lake.root) == mtimes_after_resume
    assert lake.snapshots("teams", "API2", schemas.TEAMS).history().count() == 2


@pytest.mark.parametrize(
    "job", [ingest_teams_standings, refresh_layers, refresh_both_providers, sink_fanout]
)
def test_stale_run_is_rejected_unless_rollback_is_set(
    spark, lake, monday, tuesday, job
):
    job(spark, tuesday, output=lake.root, run_at=at(MINUTES_PER_DAY))
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(StaleRunError):
        job(spark, monday, output=lake.root, run_at=START)
    assert get_file_mtimes(lake.root) == mtimes_before
    positions = {
        row[-1]
        for row in to_tuples(
            job(spark, monday, output=lake.root, run_at=START, rollback=True)
        )
    }
    assert "2" in positions and "1" not in positions


@pytest.mark.parametrize(
    "table, down",
    [("raw_standings", "standing_replies"), ("standings/API1", "league_replies")],
)
def test_outage_leaves_gold_unchanged_and_rerun_succeeds(
    spark, lake, monday, tuesday, table, down
):
    gold_before = to_multiset(
        refresh_both_providers(spark, monday, output=lake.root, run_at=START)
    )
    tables = {
        name: load_table(spark, tuesday, name).toArrow().to_pylist()
        for name in schemas.TABLES
    }
    outage_dir = write_tables(
        Path(tuesday + "-outage"),
        **tables | {down: [r | {"status": 503} for r in tables[down]]},
    )
    with pytest.raises(EmptyLoadError, match=table):
        refresh_both_providers(
            spark, outage_dir, output=lake.root, run_at=at(MINUTES_PER_DAY)
        )
    assert to_multiset(spark.sql("SELECT * FROM gold_all_providers")) == gold_before

    gold_df = refresh_both_providers(
        spark, tuesday, output=lake.root, run_at=at(MINUTES_PER_DAY)
    )
    assert to_multiset(row[-3:] for row in to_tuples(gold_df)) == to_multiset(
        [("API2", "1", "1"), ("API1", "39", "3")]
    )


def test_sql_and_analytics_jobs_read_output_of_successive_refreshes(
    spark, lake, monday, tuesday
):
    for data_dir, run_at, name in [
        (monday, START, "Alder"),
        (tuesday, at(MINUTES_PER_DAY), "Alder FC"),
    ]:
        refresh_both_providers(spark, data_dir, output=lake.root, run_at=run_at)
        assert to_tuples(spark.sql("SELECT team_name FROM raw_teams")) == [(name,)]
    new_session = Lake(spark.newSession(), lake.root).attach().spark
    history_df = new_session.sql("SELECT team_name, run_at FROM team_snapshots")
    assert to_multiset(history_df) == to_multiset(
        [("Alder", START), ("Alder FC", at(MINUTES_PER_DAY))]
    )
    assert new_session.table("season_standings").count() == 4

    expected_counts = {
        "team_history": 2,
        "snapshot_changes": 1,
        "all_time_table": 0,
        "union_teams": 3,
        "league_freshness": 4,
    }
    assert {
        name: JOBS[name](spark, lake.root).count() for name in expected_counts
    } == expected_counts

    Lake(spark).attach()
    assert not spark.catalog.tableExists("silver_teams")


def test_leagues_argument_bypasses_request_table(spark, monday):
    Path(monday, "league_requests.parquet").write_text("not a table")
    assert to_tuples(refresh_layers(spark, monday, leagues=["1"])) == expected_gold(
        "Alder", "2"
    )
    assert (
        ingest_season_standings(spark, monday, leagues=["1:Top:Norland"]).count() == 4
    )


def test_model_reads_session_temp_views(spark, lake, monday):
    spark.range(3).createOrReplaceTempView("numbers")
    model = Model(
        "both", "SELECT * FROM IDENTIFIER(:n) JOIN numbers USING (id)", {"n": "numbers"}
    )
    assert run_models([model], lake, monday).first().row_count == 3


def test_refresh_output_can_be_used_as_data_dir(spark, lake, monday):
    refresh_layers(spark, monday, output=lake.root)
    assert to_tuples(gold_clean(spark, lake.root)) == [
        ("7", "Alder", None, None, "1", 2)
    ]


def test_past_refresh_is_replayed_from_archive(spark, lake, monday, tmp_path):
    next_day_dir = write_tables(
        tmp_path / "later",
        team_replies=[
            make_reply(MINUTES_PER_DAY, '[{"team_key": 7, "team_name": "Renamed"}]')
        ],
    )
    with pytest.raises(TableNotFoundError):
        refresh_layers(spark, monday, replies=lake.root)
    for data_dir in (monday, next_day_dir):
        raw_archive(spark, data_dir, output=lake.root)
    for run_at, name in [(at(60), "Alder"), (None, "Renamed")]:
        assert to_tuples(
            refresh_layers(spark, monday, replies=lake.root, run_at=run_at)
        ) == expected_gold(name, "2")


def test_full_refresh_combines_both_providers(spark, lake, monday):
    gold_df = refresh_both_providers(spark, monday, output=lake.root)
    assert to_multiset(gold_df) == to_multiset(
        [
            ("7", "Alder", None, None, "API2", "1", "2"),
            ("7", "Alder", None, None, "API1", "39", "3"),
        ]
    )
    assert to_multiset(lake.table("consolidated_teams").read()) == to_multiset(
        [("API2", "7", "Alder", None, None, 3), ("API1", "7", "Other", None, None, 2)]
    )
    assert [
        lake.table(name).read().count()
        for name in ("silver_all_teams", "silver_all_standings")
    ] == [3, 5]


def test_failed_model_leaves_target_table_unchanged(spark, lake, messy_dir, monday):
    rows_before = to_multiset(silver_teams(spark, messy_dir, output=lake.root))
    with failing_writes("silver_teams"), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        silver_teams(spark, monday, output=lake.root)
    assert to_multiset(lake.table("silver_teams").read()) == rows_before


def test_sql_file_model_overwrites_table_schema(spark, lake, monday, tmp_path):
    sql_file = tmp_path / "count.sql"
    sql_file.write_text("SELECT count(*) AS leagues FROM IDENTIFIER(:listed)")
    model_kwargs = {"sql_file": str(sql_file), "tables": ["listed=league_requests"]}
    ctas_replace(spark, monday, output=lake.root, target="t")
    ctas_replace(spark, monday, output=lake.root, target="t", **model_kwargs)
    assert (
        to_tuples(lake.table("t").read())
        == to_tuples(sql_model(spark, monday, **model_kwargs))
        == [(2,)]
    )


CHAINED_MODELS = [
    Model(
        "ids",
        "SELECT league_id * 10 AS id FROM IDENTIFIER(:source)",
        {"source": "league_requests"},
        target="ids",
    ),
    Model(
        "total",
        "SELECT sum(id) AS total, '{a}' AS note FROM IDENTIFIER(:ids)",
        {"ids": "ids"},
        target="total",
    ),
]


def test_model_is_retried_and_feeds_downstream_model(spark, lake, monday):
    with failing_writes("ids"):
        assert to_tuples(run_models(CHAINED_MODELS, lake, monday)) == [
            (1, "ids", 2, 1, True),
            (2, "total", 1, 2, True),
        ]
    assert to_tuples(lake.table("total").read()) == [(30, "{a}")]
    assert spark.catalog.listTables(pattern="feedlake_*") == []


def test_exhausted_retries_stop_downstream_models(lake, monday):
    with failing_writes("ids", times=2), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        run_models(CHAINED_MODELS, lake, monday)
    assert not lake.table("total").exists()
