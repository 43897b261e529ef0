"""Job registry, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlake.plans.fetching.live import fetch_live_providers
from feedlake.plans.fetching.provider_1 import (
    dependent_fetch,
    resolve_league,
    source_leagues,
    source_paged,
    source_season_standings,
)
from feedlake.plans.fetching.provider_2 import (
    fetch_with_retry,
    source_standings,
    source_teams,
)
from feedlake.plans.fetching.request_lists import request_urls, seed_requests
from feedlake.plans.flattening.entities import (
    extract_fields,
    flat_map_records,
    flatten_season_standings,
    flatten_standings,
    flatten_teams,
    flatten_teams_wide,
)
from feedlake.plans.flattening.inspection import (
    explode_array,
    explode_envelope,
    filter_not_null,
    filter_objects,
    parse_payloads,
    stringify_fields,
)
from feedlake.plans.flattening.loose_files import replay_reply_files
from feedlake.plans.flattening.rejects import reject_log
from feedlake.plans.history.positions import (
    leader_spells,
    snapshot_changes,
    weekly_position_trend,
)
from feedlake.plans.history.teams import gold_as_of, gold_history, team_history
from feedlake.plans.learning.clusters import cluster_leagues
from feedlake.plans.learning.forecasts import (
    predict_bottom_three,
    predict_season_points,
)
from feedlake.plans.learning.ratings import team_ratings
from feedlake.plans.matching.learned import learn_team_links
from feedlake.plans.matching.links import provider_reconciliation, team_identity_groups
from feedlake.plans.matching.names import approx_duplicate_teams, crosswalk_candidates
from feedlake.plans.models.gold import gold_clean, gold_teams_standings, venue_table
from feedlake.plans.models.providers import (
    consolidate_teams,
    gold_all_providers,
    union_standings,
    union_teams,
)
from feedlake.plans.models.sql_models import (
    ctas_replace,
    run_sql_models,
    silver_standings,
    silver_teams,
    sql_model,
)
from feedlake.plans.quality.feeds import (
    changed_replies,
    fetch_outages,
    league_freshness,
    payload_schema_drift,
)
from feedlake.plans.quality.tables import (
    gold_join_audit,
    league_table_check,
    missing_season_tables,
    raw_column_profile,
    season_rank_check,
)
from feedlake.plans.refresh.ingestion import (
    ingest_season_standings,
    ingest_teams_standings,
)
from feedlake.plans.refresh.layers import refresh_both_providers, refresh_layers
from feedlake.plans.refresh.named_tables import publish_named_tables
from feedlake.plans.reports.capacity import (
    approx_distinct_teams,
    approx_hot_keys,
    approx_reply_quantiles,
)
from feedlake.plans.reports.countries import country_founding_rollup, oldest_teams
from feedlake.plans.reports.seasons import (
    all_time_table,
    league_moves,
    league_season_summary,
    league_tiers,
)
from feedlake.plans.storage.archive import raw_archive
from feedlake.plans.storage.incremental import (
    incremental_current_standings,
    merge_upsert,
    replace_fetched_leagues,
)
from feedlake.plans.storage.loads import (
    conform_schema,
    export_gold_csv,
    scan_table,
    sink_partitioned,
    sink_table_overwrite,
)
from feedlake.plans.storage.season_gaps import backfill_season_tables
from feedlake.plans.storage.snapshots import (
    backfill_daily_snapshots,
    compact_snapshots,
    sink_fanout,
    sink_parquet_snapshot,
)
from feedlake.streaming.replies import (
    stream_fetch_health,
    stream_ingest_standings,
    stream_pair_branches,
    stream_upsert_teams,
)
from feedlake.streaming.standings import stream_gold, stream_position_changes

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        ingest_teams_standings,
        ingest_season_standings,
        refresh_layers,
        refresh_both_providers,
        publish_named_tables,
        backfill_season_tables,
        gold_teams_standings,
        gold_clean,
        venue_table,
        union_teams,
        union_standings,
        consolidate_teams,
        gold_all_providers,
        silver_teams,
        silver_standings,
        sql_model,
        ctas_replace,
        run_sql_models,
        fetch_live_providers,
        source_leagues,
        source_season_standings,
        dependent_fetch,
        source_paged,
        resolve_league,
        source_teams,
        source_standings,
        fetch_with_retry,
        seed_requests,
        request_urls,
        flatten_teams,
        flatten_standings,
        extract_fields,
        flatten_season_standings,
        flatten_teams_wide,
        flat_map_records,
        parse_payloads,
        explode_array,
        filter_not_null,
        filter_objects,
        explode_envelope,
        stringify_fields,
        replay_reply_files,
        reject_log,
        raw_archive,
        merge_upsert,
        replace_fetched_leagues,
        incremental_current_standings,
        scan_table,
        sink_table_overwrite,
        sink_partitioned,
        conform_schema,
        export_gold_csv,
        sink_parquet_snapshot,
        sink_fanout,
        backfill_daily_snapshots,
        compact_snapshots,
        payload_schema_drift,
        league_freshness,
        fetch_outages,
        changed_replies,
        raw_column_profile,
        gold_join_audit,
        league_table_check,
        season_rank_check,
        missing_season_tables,
        snapshot_changes,
        leader_spells,
        weekly_position_trend,
        gold_as_of,
        gold_history,
        team_history,
        approx_distinct_teams,
        approx_reply_quantiles,
        approx_hot_keys,
        country_founding_rollup,
        oldest_teams,
        all_time_table,
        league_season_summary,
        league_moves,
        league_tiers,
        learn_team_links,
        provider_reconciliation,
        team_identity_groups,
        crosswalk_candidates,
        approx_duplicate_teams,
        cluster_leagues,
        predict_season_points,
        predict_bottom_three,
        team_ratings,
        stream_ingest_standings,
        stream_upsert_teams,
        stream_fetch_health,
        stream_pair_branches,
        stream_gold,
        stream_position_changes,
    )
}
