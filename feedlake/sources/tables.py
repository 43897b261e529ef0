"""Load tables from a data directory."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedlake import schemas
from feedlake.filesystem import Folder, escape_glob
from feedlake.operators.frames import empty_df
from feedlake.schemas import PROVIDER_1, PROVIDER_2
from feedlake.session import configure_session
from feedlake.sinks.bucketed import open_table
from feedlake.sinks.table import Table
from feedlake.sources import endpoints


class RunHistory(NamedTuple):
    """A view over per-run ingestion output, defined by a source directory and a SQL query on ``{runs}``."""

    folder: str
    sql: str


_RUN_AT_SQL = "to_timestamp_ntz(run_id, 'yyyyMMdd-HHmmss')"
_SNAPSHOTS_SQL = (
    f"SELECT *, {_RUN_AT_SQL} AS run_at, {_RUN_AT_SQL} AS stored_at FROM {{runs}}"
)
_REPLIES_SQL = f"SELECT *, {_RUN_AT_SQL} AS run_at, fetched_at AS stored_at FROM {{runs}} WHERE reply_id IS NOT NULL"
_LATEST_SEASON_TABLES_SQL = """
    SELECT * FROM {runs} AS entry
    LEFT SEMI JOIN (SELECT league_id, season, max(run_id) AS run_id FROM {runs} GROUP BY ALL) AS newest
        ON entry.league_id <=> newest.league_id AND entry.season <=> newest.season AND entry.run_id = newest.run_id
"""
_LATEST_TRACKED_LEAGUES_SQL = """
    SELECT league_id, string(NULL) AS league_name, string(NULL) AS country_name
    FROM {runs} WHERE run_id = (SELECT max(run_id) FROM {runs})
"""

RUN_HISTORIES = {
    "team_snapshots": RunHistory(f"teams/{PROVIDER_2}", _SNAPSHOTS_SQL),
    "standing_snapshots": RunHistory(f"standings/{PROVIDER_2}", _SNAPSHOTS_SQL),
    "season_standings": RunHistory(
        f"standings/{PROVIDER_1}", _LATEST_SEASON_TABLES_SQL
    ),
    "league_requests": RunHistory(
        f"replies/{endpoints.TEAMS.name}/{PROVIDER_2}", _LATEST_TRACKED_LEAGUES_SQL
    ),
    **{
        e.reply_table: RunHistory(f"replies/{e.name}/{e.provider}", _REPLIES_SQL)
        for e in endpoints.ENDPOINTS
    },
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<name>.parquet``, falling back to the published table ``name`` and then its ``RUN_HISTORIES`` entry.

    This lets one job's output directory serve as the next job's input. Known tables are read with
    their declared schema, which also avoids schema inference from the Parquet footers.
    """
    schema = schemas.TABLES.get(name)
    folder = Folder(configure_session(spark), data_dir)
    if folder.exists(f"{name}.parquet"):
        return spark.read.load(
            escape_glob(f"{folder.uri}/{name}.parquet"), "parquet", schema
        )
    path, sql = _resolve_published_table(spark, folder, name)
    df = _apply_sql(open_table(spark, path).read(), sql)
    return df.select(*schema.names) if schema else df


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def load_new_parts(
    spark: SparkSession, data_dir: str, name: str, seen: Collection[str]
) -> tuple[DataFrame, set[str]]:
    """Load a known table incrementally, returning the rows of parts not in ``seen`` and the IDs of all parts.

    A part is a load directory of a published table or one version of a single file. Row-level arrival
    timestamps are ignored. A modified file is reread in full, so rows may be returned more than once.
    """
    schema = schemas.TABLES[name]
    folder = Folder(configure_session(spark), data_dir)
    if folder.exists(f"{name}.parquet"):
        fingerprint = folder.state(f"{name}.parquet")
        return (
            empty_df(spark, schema)
            if fingerprint in seen
            else load_table(spark, data_dir, name)
        ), {fingerprint}
    path, sql = _resolve_published_table(spark, folder, name)
    table = Table.open(spark, path)
    load_dirs = set(table.version().folders)
    return (
        _apply_sql(table.read_loads(load_dirs.difference(seen)), sql).select(
            *schema.names
        ),
        load_dirs,
    )


def _resolve_published_table(
    spark: SparkSession, folder: Folder, name: str
) -> tuple[str, str | None]:
    history = RUN_HISTORIES.get(name)
    if (
        history
        and folder.exists(history.folder)
        and not Table(spark, f"{folder.uri}/{name}").exists()
    ):
        return f"{folder.uri}/{history.folder}", history.sql
    return f"{folder.uri}/{name}", None


def _apply_sql(df: DataFrame, sql: str | None) -> DataFrame:
    return df.sparkSession.sql(sql, runs=df) if sql else df
