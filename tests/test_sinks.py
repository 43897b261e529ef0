"""Tests for table publishing, snapshots, bucketing, logs and exports."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake import schemas, scratch
from feedlake.operators.conform import MissingColumns
from feedlake.schemas import INT, TEXT, record
from feedlake.sinks import bucketed
from feedlake.sinks.csv_export import CsvExport
from feedlake.sinks.snapshots import SnapshotExistsError
from feedlake.sinks.table import Table, TableNotFoundError
from feedlake.sources.tables import load_table
from tests.support import (
    FAILURE_MESSAGE,
    to_multiset,
    inject_task_failure,
    get_file_mtimes,
    final_plan,
    make_df,
    session_settings,
)

PAIRS = record(k=INT, v=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "k int, v string", rows)


def test_unwritten_table_reads_empty_with_schema_and_raises_without(lake):
    assert lake.table("t", PAIRS).read().count() == 0
    with pytest.raises(TableNotFoundError):
        lake.table("t").read()


def test_replace_changes_rows_and_schema_without_affecting_existing_readers(
    spark, lake, pairs
):
    original_df = lake.publish("t", pairs((1, "a")))
    lake.publish("t", original_df.select(F.upper("v").alias("shout")))
    assert load_table(spark, lake.root, "t").toArrow().to_pylist() == [{"shout": "A"}]
    assert to_multiset(original_df) == to_multiset([(1, "a")])
    assert len(lake.table("t").superseded()) == 1


@pytest.mark.parametrize("partition_by", [(), ("k",)])
@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, Table.replace_partitions]
)
def test_failed_write_leaves_table_unchanged(lake, pairs, write, partition_by):
    table = lake.table("t", PAIRS, partition_by)
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        write(table, inject_task_failure(pairs((1, "b"), (2, "c"))))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    table.append(pairs((3, "d")))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (3, "d")])


def test_append_resolves_columns_by_name_and_rejects_missing_columns(
    spark, lake, pairs
):
    table = lake.table("t", PAIRS)
    table.append(make_df(spark, "v string, extra int, k int", [("a", 0, 1)]))
    for table_handle in (table, lake.table("t")):
        with pytest.raises(MissingColumns, match="v"):
            table_handle.append(pairs((2, "b")).drop("v"))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])


def test_append_rejects_mismatched_partitioning(lake, pairs):
    lake.table("t", partition_by=["k"]).append(pairs((1, "a")))
    with pytest.raises(ValueError, match="partitioned by"):
        lake.table("t").append(pairs((2, "b")))


def test_append_skips_already_committed_batches(lake, pairs):
    table = lake.table("t", PAIRS)
    for batch_id in (0, 0, 1, 0):
        table.append(pairs((batch_id, "a")), progress=batch_id)
    table.compact()
    table.append(pairs((1, "again")), progress=1)
    assert to_multiset(table.read()) == to_multiset([(0, "a"), (1, "a")])
    assert len(table.folders()) == 1


def test_concurrent_write_conflict_rejects_second_commit(lake, pairs, monkeypatch):
    slow_writer = lake.table("t")
    original_write = slow_writer._write
    monkeypatch.setattr(
        slow_writer,
        "_write",
        lambda *args: lake.table("t").replace(pairs((1, "fast")))
        or original_write(*args),
    )
    with pytest.raises(FileExistsError):
        slow_writer.replace(pairs((2, "slow")))
    assert to_multiset(slow_writer.read()) == to_multiset([(1, "fast")])


def test_replace_partitions_overwrites_only_incoming_partitions(spark, tmp_path, pairs):
    table_dir = tmp_path / "odd [name] 100%"
    table = Table(spark, str(table_dir), PAIRS, partition_by=["k"])
    table.replace(pairs((1, "a"), (2, "b"), (None, "c")))
    mtimes_before = get_file_mtimes(table_dir / "k=1")
    table.replace_partitions(pairs((2, "new"), (3, "added")))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "a"), (2, "new"), (3, "added"), (None, "c")]
    )
    assert get_file_mtimes(table_dir / "k=1") == mtimes_before != {}
    assert "PartitionFilters: [isnotnull(k" in final_plan(table.read().filter("k = 3"))


def test_upsert_rewrites_bucket_only_past_compaction_threshold(
    spark, lake, pairs, monkeypatch
):
    monkeypatch.setattr(bucketed, "MAX_LOADS_PER_BUCKET", 3)
    table = lake.bucketed("t", PAIRS, ["k"], buckets=6)
    table.replace(pairs(*[(k, "old") for k in (*range(40), 7)]))
    dirs_before = set(table.files.folders())
    for value, expected_rewrites in [("a", 0), ("b", 0), ("c", 1)]:
        updates_df = pairs((7, value))
        lake.bucketed("t", PAIRS, ["k"], buckets=99).upsert(
            updates_df, keys=updates_df.select("k")
        )
        assert to_multiset(load_table(spark, lake.root, "t")) == to_multiset(
            (k, value if k == 7 else "old") for k in range(40)
        )
        assert len(dirs_before - set(table.files.folders())) == expected_rewrites
    assert (
        len(table.files.folders()) == 6
        and len(table.rows_of(updates_df.select("k")).inputFiles()) == 1
    )


def test_buckets_are_split_as_table_grows(lake, pairs, monkeypatch):
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 300)
    table = lake.bucketed("t", PAIRS, ["k"])
    rows = [(k, "old") for k in range(40)]
    table.replace(pairs(*rows))
    table.upsert(pairs((0, "new")), keys=pairs((0, ""), (1, "")).select("k"))
    assert len(table.files.partitions()) > 2 and to_multiset(
        table.read()
    ) == to_multiset([(0, "new"), *rows[2:]])


def test_update_can_delete_all_rows_in_bucket(lake, pairs):
    table = lake.bucketed("t", PAIRS, ["k"])
    table.replace(pairs((1, "a")))
    table.update(pairs((1, "a")), lambda existing_df: existing_df.filter("k <> 1"))
    assert table.read().count() == 0


def test_snapshots_are_immutable_and_visible_only_after_commit(spark, lake):
    standings_df = make_df(spark, schemas.STANDINGS.toDDL(), [("1", "", None)])
    snapshots = lake.snapshots("standings", "API2", schemas.STANDINGS)
    snapshots.write("20230101-060000", standings_df)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        snapshots.write("20230102-060000", inject_task_failure(standings_df))
    assert snapshots.run_ids() == ["20230101-060000"]
    with pytest.raises(SnapshotExistsError):
        snapshots.write("20230101-060000", standings_df)
    with pytest.raises(SnapshotExistsError):
        snapshots.write_runs(
            standings_df.withColumn("run_id", F.lit("20230101-060000"))
        )

    snapshots.write_runs(standings_df.withColumn("run_id", F.lit("20230102-060000")))
    assert to_multiset(snapshots.history()) == to_multiset(
        [("20230101-060000", "1", "", None), ("20230102-060000", "1", "", None)]
    )
    files = list(Path(lake.root).glob("standings/API2/run_id=*/*/*.parquet"))
    assert files and all(
        pq.read_schema(file).names == schemas.STANDINGS.names for file in files
    )


CELLS = st.none() | st.text(st.sampled_from(',"\\\t\r\n #\0﻿Naé😀'), max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CELLS, CELLS), min_size=30))
@example(
    [
        (None, None),
        ("", ""),
        ("a", "b"),
        ('""', "\\N"),
        ("None", "null"),
        ("007", "x" * 100_000),
    ]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    export_dir = tmp_path_factory.mktemp("csv")
    export = CsvExport(spark, str(export_dir), "export", record(a=TEXT, b=TEXT))
    export.replace(make_df(spark, "a string, b string", rows))
    assert to_multiset(export.read()) == to_multiset(rows)

    parsed_rows = []
    for file in export_dir.glob("*/*.csv"):
        with file.open(encoding="utf-8", newline="") as stream:
            header, *records = csv.reader(stream)
        assert header == ["a", "b"]
        parsed_rows += map(tuple, records)
    assert to_multiset(parsed_rows) == to_multiset((a or "", b or "") for a, b in rows)


def test_spark_csv_reader_sees_only_latest_successful_export(spark, tmp_path, pairs):
    export = CsvExport(spark, str(tmp_path), "export", PAIRS)
    export.replace(pairs((1, "a")))
    export.replace(pairs((2, "b")))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        export.replace(inject_task_failure(pairs((3, "c"))))
    assert to_multiset(
        spark.read.csv(export.path, header=True, recursiveFileLookup=True)
    ) == to_multiset([("2", "b")])


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, pairs):
    with session_settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        },
    ):
        materialized_df = scratch.materialize(pairs((1, "a")))
    assert all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    ) and to_multiset(materialized_df) == to_multiset([(1, "a")])


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_dir(cluster_session, "step")
