"""Helpers shared by the tests."""

from __future__ import annotations

import contextlib
import inspect
import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlake import schemas
from feedlake.sinks.table import Table

START = datetime(2023, 5, 22, 6)
FAILURE_MESSAGE = "failure staged by a test"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_reply(
    reply_id: int,
    body: str | None,
    *,
    league_id: int = 1,
    status: int | None = 200,
    **overrides,
) -> dict:
    """Build a row for any reply table. ``fetched_at`` defaults to ``reply_id`` minutes after ``START``."""
    timestamps = {
        "run_at": START,
        "fetched_at": at(reply_id),
        "stored_at": at(reply_id + 1),
    }
    return {
        "reply_id": reply_id,
        "league_id": league_id,
        "status": status,
        "body": body,
        **timestamps,
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(schemas.TABLES[name])
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_arrow(data).columns)))


def to_multiset(data: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    return Counter(to_tuples(data) if isinstance(data, DataFrame | pa.Table) else data)


def sql_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def expected_rows(job: Callable, data_dir: str) -> pa.Table:
    return run_sql(sql_file(job).read_text(encoding="utf-8"), data_dir)


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Callable, data_dir: str
) -> None:
    """Assert that columns, types and rows match the job's reference SQL. Floats are compared with a tolerance."""
    actual = to_arrow(result)
    expected = expected_rows(job, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_counts = to_multiset(actual.select(exact_columns))
    expected_counts = to_multiset(expected.select(exact_columns))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(unexpected rows, missing rows)"

    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in set(actual.column_names) - set(exact_columns):
        assert_close(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        )


def assert_close(
    actual: Sequence[float], expected: Sequence[float], tolerance: float = 1e-9
) -> None:
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected, strict=True)
        if not math.isclose(a, b, abs_tol=tolerance)
    ]
    assert mismatches[:5] == []


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan after adaptive query execution. The DataFrame must already have been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def final_plan(df: DataFrame) -> str:
    df.collect()
    return executed_plan(df)


@contextlib.contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", patched_init):
        yield plans


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Append a row that raises an error when evaluated, causing a task to fail at execution time."""
    first_field = df.schema[0]
    error = F.raise_error(
        F.concat(F.lit(FAILURE_MESSAGE), F.col("id").cast("string"))
    ).cast(first_field.dataType)
    return df.unionByName(
        df.sparkSession.range(1).select(error.alias(first_field.name)),
        allowMissingColumns=True,
    )


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextlib.contextmanager
def session_settings(spark, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            spark.conf.set(name, value)


@contextlib.contextmanager
def failing_writes(
    table_name: str, *, times: int = 1, after: int = 0
) -> Iterator[None]:
    """Allow the first ``after`` writes to a table, then inject a task failure into the next ``times`` writes."""
    original_write = Table._write
    call_counter = itertools.count()

    def patched_write(table: Table, df: DataFrame, *args) -> list[str]:
        should_fail = (
            table.path.endswith(f"/{table_name}")
            and after <= next(call_counter) < after + times
        )
        return original_write(
            table, inject_task_failure(df) if should_fail else df, *args
        )

    with mock.patch.object(Table, "_write", patched_write):
        yield
