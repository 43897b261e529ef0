"""Test HTTPS fetching on the executors using a fake connection."""

from __future__ import annotations

import functools
import json
import time
from email.utils import formatdate

import pytest
from pyspark import cloudpickle

from feedlake.plans.fetching.live import collect_replies, fetch_live_providers
from feedlake.schemas import PROVIDER_2
from feedlake.sources.endpoints import TEAMS
from feedlake.sources.fetch import fetch_final_replies
from feedlake.sources.https import KEY_PARAMETERS, HttpsTransport, configured_providers
from feedlake.sources.https_client import (
    KEY_HEADER,
    MAX_WAIT_SECONDS,
    Client,
    Provider,
    parse_retry_after,
)
from feedlake.sources.requests import PAGES_PER_BLOCK, build_paged_requests
from feedlake.sources.tables import load_table
from tests import fake_provider
from tests.fake_provider import API_KEY, API_KEY_ENV_VAR, FakeConnection
from tests.support import START, to_multiset, make_df, to_tuples, write_tables

cloudpickle.register_pickle_by_value(fake_provider)


@pytest.fixture
def provider(tmp_path) -> Provider:
    connect = functools.partial(FakeConnection, str(tmp_path))
    return Provider(
        PROVIDER_2,
        "feed.example",
        API_KEY_ENV_VAR,
        KEY_PARAMETERS[PROVIDER_2],
        timeout_seconds=5,
        connect=connect,
    )


@pytest.fixture
def calls(tmp_path):
    return lambda: [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]


def make_leagues(spark, league_ids):
    return make_df(spark, "league_id long", zip(league_ids))


def test_retries_failures_once_and_stores_attempts_with_api_key_redacted(
    spark, lake, provider, calls
):
    attempts_df = collect_replies(
        {TEAMS: make_leagues(spark, [1, 2, 3, 4])},
        HttpsTransport([provider]),
        lake,
        START,
    )
    stored_df = load_table(spark, lake.root, "team_replies")
    assert to_multiset(stored_df.select("league_id", "status")) == to_multiset(
        [(1, 200), (2, 503), (2, 200), *[(3, None), (4, 403)] * 2]
    )
    assert (
        len(calls())
        == attempts_df.count()
        == len(set(to_tuples(stored_df.select("reply_id"))))
        == 7
    )
    assert "made-up" not in repr(to_tuples(stored_df) + to_tuples(attempts_df))
    assert stored_df.filter("error LIKE 'TimeoutError%APIkey=[redacted]'").count() == 2


def test_requests_include_api_key_and_respect_connection_limit(spark, provider, calls):
    responses_df = fetch_final_replies(
        make_leagues(spark, range(10, 210)),
        TEAMS,
        HttpsTransport([provider], concurrency=3),
    )
    assert to_multiset(responses_df.select("attempt", "problem")) == to_multiset(
        [(1, None)] * 200
    )
    calls_by_url = {call["url"]: call for call in calls()}
    call = calls_by_url["/?action=get_teams&league_id=10&APIkey=made-up%20key%2F123"]
    assert (call["method"], call["host"], call["timeout"], call["headers"]) == (
        "GET",
        "feed.example",
        5,
        {KEY_HEADER: API_KEY},
    )
    assert (
        len(calls()) == 200
        and len({call["connection"] for call in calls_by_url.values()}) == 3
    )


def test_no_request_is_sent_without_api_key(provider, calls, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    assert (
        Client(provider).get("/?x=1")["error"]
        == f"not sent: {API_KEY_ENV_VAR} is not set"
    )
    assert calls() == []


def test_requests_to_provider_without_host_are_reported_but_not_stored(
    spark, lake, tmp_path
):
    assert [provider.host for provider in configured_providers(spark)] == [None, None]
    data_dir = write_tables(tmp_path / "data", season_requests=[(39, 2022, 1)])
    assert set(
        to_tuples(
            fetch_live_providers(spark, data_dir, output=lake.root).select(
                "url", "problem", "error"
            )
        )
    ) == {
        (
            f"/standings?league=39&season=2022{page}",
            "unanswered",
            "not sent: no host is set for API1",
        )
        for page in ("", "&page=1")
    }
    assert lake.names() == []


def test_rerun_skips_requests_with_stored_responses(spark, lake, provider, calls):
    for league_ids in ([10, 11], [10, 11, 12]):
        collect_replies(
            {TEAMS: make_leagues(spark, league_ids)},
            HttpsTransport([provider]),
            lake,
            START,
        )
    assert len(calls()) == load_table(spark, lake.root, "team_replies").count() == 3


def test_client_respects_retry_after_header(provider, monkeypatch):
    sleep_durations = []
    monkeypatch.setenv(API_KEY_ENV_VAR, API_KEY)
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    assert (
        Client(provider).get("/?league_id=5")["status"] == 429
        and sum(sleep_durations) == 7
    )
    assert parse_retry_after(
        formatdate(time.time() + 60, usegmt=True)
    ) == pytest.approx(60, abs=2)
    assert [parse_retry_after(header) for header in ("", "soon", "-1", "99999")] == [
        0,
        0,
        0,
        MAX_WAIT_SECONDS,
    ]


def test_pagination_requests_each_page_once(spark):
    last_page = 2 * PAGES_PER_BLOCK + 1
    season_requests_df = make_df(
        spark,
        "league_id long, season long, pages int",
        [(1, 2022, 2), (1, 2022, last_page), (2, 2022, 0), (3, 2022, None)],
    )
    assert to_multiset(build_paged_requests(season_requests_df)) == to_multiset(
        (1, 2022, page) for page in range(1, last_page + 1)
    )
