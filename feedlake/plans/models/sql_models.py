"""Run SQL models: SELECT statements over named tables, optionally materialized to a target table."""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.filesystem import Folder
from feedlake.operators.frames import task_count
from feedlake.retry import retry_once
from feedlake.schemas import BOOLEAN, INT, LONG, TEXT, record
from feedlake.sinks.lake import Lake
from feedlake.sinks.table import Progress, TableNotFoundError
from feedlake.sources.tables import load_table

GOLD_INPUTS = ("teams=raw_teams", "standings=raw_standings")
MODEL_REPORT = record(
    step=INT, model=TEXT, row_count=LONG, column_count=INT, published=BOOLEAN
)


@dataclass(frozen=True)
class Model:
    """A SQL query with its input bindings and an optional target table.

    ``sql`` references its inputs as ``IDENTIFIER(:parameter)``, and ``tables`` maps those parameters to tables.
    The query can also read any session table by name, and use ``:tasks`` for the number of shuffle tasks.
    """

    name: str
    sql: str
    tables: Mapping[str, str]
    target: str | None = None


def load_packaged_model(name: str, target: str | None = None, **tables: str) -> Model:
    """Load a model from the package's ``spark_sql/`` directory."""
    sql = (
        resources.files(__package__)
        .joinpath("spark_sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return Model(name, sql, tables, target)


def silver_models() -> list[Model]:
    """Return the two models that copy the raw tables to silver."""
    return [
        load_packaged_model("teams", "silver_teams", teams="raw_teams"),
        load_packaged_model("standings", "silver_standings", standings="raw_standings"),
    ]


def run_model(
    model: Model,
    lake: Lake,
    data_dir: str | None = None,
    progress: Progress | None = None,
) -> DataFrame:
    """Run a model and return its result, read back from the target table if it has one.

    Input tables are resolved from the lake first, so that the output of earlier models is visible,
    then from ``data_dir``, and finally from the session catalog.
    """
    spark = lake.spark
    views = {parameter: f"feedlake_{uuid.uuid4().hex}" for parameter in model.tables}
    try:
        for parameter, name in model.tables.items():
            source_dir = (
                lake.root if data_dir is None or lake.table(name).exists() else data_dir
            )
            _resolve_table(spark, source_dir, name).createTempView(views[parameter])
        result = spark.sql(model.sql, args={"tasks": task_count(spark), **views})
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    return lake.publish(model.target, result, progress) if model.target else result


def run_models(
    models: Sequence[Model], lake: Lake, data_dir: str | None = None
) -> DataFrame:
    """Run models in order and return one report row per model. Abort if a model fails after one retry."""

    def run_and_collect_metrics(step: int, model: Model) -> dict:
        result = run_model(model, lake, data_dir)
        metrics = (
            step,
            model.name,
            result.count(),
            len(result.columns),
            model.target is not None,
        )
        return dict(zip(MODEL_REPORT.names, metrics))

    report = [
        retry_once(
            f"model {model.name}",
            functools.partial(run_and_collect_metrics, step, model),
        )
        for step, model in enumerate(models, start=1)
    ]
    return lake.spark.createDataFrame(
        pa.Table.from_pylist(report, to_arrow_schema(MODEL_REPORT))
    )


def silver_teams(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: str = "raw_teams",
    target: str = "silver_teams",
) -> DataFrame:
    """Overwrite the silver teams table with an unmodified copy of the raw teams."""
    return run_model(
        load_packaged_model("teams", target, teams=source),
        Lake(spark, output),
        data_dir,
    )


def silver_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    source: str = "raw_standings",
    target: str = "silver_standings",
) -> DataFrame:
    """Overwrite the silver standings table with an unmodified copy of the raw standings."""
    return run_model(
        load_packaged_model("standings", target, standings=source),
        Lake(spark, output),
        data_dir,
    )


def sql_model(
    spark: SparkSession,
    data_dir: str,
    *,
    sql_file: str | None = None,
    tables: Sequence[str] = GOLD_INPUTS,
) -> DataFrame:
    """Run the SELECT in ``sql_file`` (the gold model by default) without writing its result.

    ``tables`` binds each query parameter to a table, as ``parameter=table``.
    """
    return run_model(
        _model_from_options(spark, sql_file, tables), Lake(spark, data_dir)
    )


def ctas_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target: str = "gold_teams_standings",
    sql_file: str | None = None,
    tables: Sequence[str] = GOLD_INPUTS,
) -> DataFrame:
    """Overwrite the target table's data and schema with the result of a SELECT (the gold model by default).

    ``tables`` binds each query parameter to a table, as ``parameter=table``.
    """
    return run_model(
        _model_from_options(spark, sql_file, tables, target),
        Lake(spark, output),
        data_dir,
    )


def run_sql_models(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild both silver tables, run the gold model on them, and report row and column counts per model."""
    gold_model = load_packaged_model(
        "teams_standings", teams="silver_teams", standings="silver_standings"
    )
    return run_models([*silver_models(), gold_model], Lake(spark, output), data_dir)


def _resolve_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        return load_table(spark, data_dir, name)
    except TableNotFoundError:
        if spark.catalog.tableExists(name):
            return spark.table(name)
        raise


def _model_from_options(
    spark: SparkSession,
    sql_file: str | None,
    bindings: Sequence[str],
    target: str | None = None,
) -> Model:
    tables = {
        parameter: table or parameter
        for parameter, _, table in (pair.partition("=") for pair in bindings)
    }
    if sql_file is None:
        return load_packaged_model("teams_standings", target, **tables)
    folder, name = posixpath.split(sql_file)
    return Model(name, Folder(spark, folder or ".").read_text(name), tables, target)
