"""Tests for keyed tables, journals and shared storage."""

import random
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from flowgauge.operators.spans import MAX_TIME_RANGES, TimeRangeSet, span_of
from flowgauge.session import create_local_df
from flowgauge.settings import SettingsError
from flowgauge.sinks import keyed
from flowgauge.sinks.journal import Journal
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.storage import new_scratch_dir, get_shared_dir
from tests.builders import BASE_EPOCH, timestamp_at, collect_sorted_rows

SCHEMA = "time TIMESTAMP, version INT, note STRING"
SPEC = TableSpec("notes", SCHEMA, ("time",))


def _list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def _make_sequential_rows(spark, n_rows, step=1):
    ids_df = spark.range(0, n_rows * step, step)
    return ids_df.selectExpr(
        "timestamp_seconds(id) AS time", f"{step} AS version", "'' AS note"
    )


def test_upsert_replaces_entire_rows(spark, tmp_path):
    table = KeyedTable(spark, SPEC, str(tmp_path / "it's 100% [odd]"))
    assert table.read().dtypes == [
        ("time", "timestamp"),
        ("version", "int"),
        ("note", "string"),
    ]
    table.upsert(
        create_local_df(
            spark,
            [(timestamp_at(-1), 5, "a"), (timestamp_at(0), 5, "b"), (None, 5, "c")],
            SCHEMA,
        )
    )
    table.upsert(
        create_local_df(spark, [(timestamp_at(0), 1, None), (None, 2, "d")], SCHEMA)
    )
    table.upsert(create_local_df(spark, [], SCHEMA))
    assert collect_sorted_rows(table.read()) == [
        (None, 2, "d"),
        (timestamp_at(-1), 5, "a"),
        (timestamp_at(0), 1, None),
    ]


def test_small_upsert_writes_only_changed_rows_and_preserves_reader_snapshots(
    spark, tmp_path
):
    table = KeyedTable(spark, SPEC, str(tmp_path))
    table.upsert(_make_sequential_rows(spark, 200_000))
    snapshot_df = spark.table(table.name)
    files_before = _list_parquet_files(tmp_path)
    table.upsert(_make_sequential_rows(spark, 200, step=999))
    assert files_before < _list_parquet_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in _list_parquet_files(tmp_path) - files_before
        )
        == 200
    )
    assert collect_sorted_rows(snapshot_df.groupBy("version").count()) == [(1, 200_000)]
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (1, 199_800),
        (999, 200),
    ]


def test_compaction_preserves_rows_and_limits_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MERGED_AT_ONCE", 3)
    rng, expected, dir_counts = random.Random(1), {}, []
    for commit in range(1, 11):
        rows = [
            (timestamp_at(key), commit, "", rng.random() < 0.3)
            for key in rng.sample(range(12), 5)
        ]
        table = KeyedTable(spark, SPEC, str(tmp_path))
        upserted_df = table.upsert(
            create_local_df(spark, rows, f"{SCHEMA}, withdrawn BOOLEAN")
        )
        expected |= {row[0]: row for row in rows}
        active_rows = sorted(row[:3] for row in expected.values() if not row[3])
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(table.read(lit(True)))
            == active_rows
        )
        assert collect_sorted_rows(upserted_df) == [
            row for row in active_rows if row[1] == commit
        ]
        dir_counts.append(
            len({path.rpartition("/")[0] for path in table.read().inputFiles()})
        )
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]


def test_upsert_keeps_highest_version(spark, tmp_path):
    table = KeyedTable(spark, replace(SPEC, version="version"), str(tmp_path))
    table.upsert(
        create_local_df(
            spark, [(timestamp_at(0), 5, "kept"), (timestamp_at(0), 4, "lost")], SCHEMA
        )
    )
    table.upsert(create_local_df(spark, [(timestamp_at(0), 3, "late")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(timestamp_at(0), 5, "kept")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, SPEC, str(tmp_path))
    table.upsert(create_local_df(spark, [(timestamp_at(0), 1, "safe")], SCHEMA))
    failing_df = table.read().withColumn("note", raise_error("task lost"))
    with pytest.raises(Exception, match="task lost"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [(timestamp_at(0), 1, "safe")]


def test_uncommitted_rows_are_never_visible(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("failure made up for the test")

    def upsert(*row):
        KeyedTable(spark, SPEC, str(tmp_path)).upsert(
            create_local_df(spark, [row], SCHEMA)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed, "make_folder", fail_commit)
        upsert(timestamp_at(0), 1, "lost")
    other_table = KeyedTable(spark, SPEC, str(tmp_path), "another_catalog")
    other_table.upsert(create_local_df(spark, [], SCHEMA))
    assert collect_sorted_rows(other_table.read()) == []
    upsert(timestamp_at(1), 1, "kept")
    assert collect_sorted_rows(other_table.read()) == [(timestamp_at(1), 1, "kept")]


def test_missing_replica_table_is_created_before_first_write(spark, tmp_path):
    table = KeyedTable(spark, SPEC, str(tmp_path), copy_to="spark_catalog.brand_new")
    assert spark.table("brand_new.notes").dtypes == table.read().dtypes
    table.upsert(create_local_df(spark, [(timestamp_at(0), 1, "a")], SCHEMA))
    assert collect_sorted_rows(spark.table("brand_new.notes")) == [
        (timestamp_at(0), 1, "a")
    ]


def test_upserted_rows_are_replicated_by_column_name(spark, tmp_path):
    spark.sql("CREATE DATABASE elsewhere")
    spark.sql("CREATE TABLE elsewhere.notes (note STRING, time TIMESTAMP) USING json")
    table = KeyedTable(spark, SPEC, str(tmp_path), copy_to="spark_catalog.elsewhere")
    for row in [(timestamp_at(0), 1, "a"), (timestamp_at(1), 1, "b")]:
        table.upsert(create_local_df(spark, [row], SCHEMA))
    assert collect_sorted_rows(spark.table("elsewhere.notes")) == [
        ("a", timestamp_at(0)),
        ("b", timestamp_at(1)),
    ]


def test_rows_persist_across_catalog_namespaces(spark, tmp_path):
    for namespace, row in {
        "before": (timestamp_at(0), 1, "a"),
        "after": (timestamp_at(1), 1, "b"),
    }.items():
        KeyedTable(spark, SPEC, str(tmp_path), namespace).upsert(
            create_local_df(spark, [row], SCHEMA)
        )
    assert collect_sorted_rows(spark.sql("SELECT note FROM after.notes")) == [
        ("a",),
        ("b",),
    ]
    with pytest.raises(SettingsError, match="not stored in"):
        KeyedTable(spark, SPEC, str(tmp_path / "elsewhere"), "after")


def test_journal_overwrites_retried_batch_and_prunes_by_time_range(spark, tmp_path):
    journal = Journal(
        spark, str(tmp_path / "journal"), SCHEMA, "time", period_seconds=60
    )
    assert journal.span_of(create_local_df(spark, [], SCHEMA)) is None
    for batch_id, seconds in [(1, (-70, 10, 130)), (2, (-75, 135)), (2, (-75, 135))]:
        batch_df = create_local_df(
            spark, [(timestamp_at(second), batch_id, "") for second in seconds], SCHEMA
        )
        time_ranges = journal.span_of(batch_df)
        journal.append(batch_df, batch_id, time_ranges)

    time_ranges = time_ranges.widen(5, 5)
    assert [row[0] for row in collect_sorted_rows(journal.read(time_ranges))] == [
        timestamp_at(-75),
        timestamp_at(-70),
        timestamp_at(130),
        timestamp_at(135),
    ]
    assert [
        row[0] for row in collect_sorted_rows(journal.read(time_ranges, before_batch=2))
    ] == [timestamp_at(-70), timestamp_at(130)]
    assert not any(
        f"period={BASE_EPOCH // 60}/" in path
        for path in journal.read(time_ranges).inputFiles()
    )
    assert journal.extent(before_batch=2) == (BASE_EPOCH - 70, BASE_EPOCH + 130)
    assert journal.extent(before_batch=1) is None


def test_widen_extends_time_ranges_and_merges_adjacent_ranges():
    time_ranges = TimeRangeSet(((65, 70), (80, 90), (600, 650)))
    assert time_ranges.widen(before=5) == TimeRangeSet(((60, 70), (75, 90), (595, 650)))
    assert time_ranges.widen(after=10) == TimeRangeSet(((65, 100), (600, 660)))


def test_large_backlog_time_ranges_are_capped_and_cover_all_rows(spark):
    backlog_df = _make_sequential_rows(spark, 5_000, step=500)
    time_ranges = span_of(backlog_df, "time", cell_seconds=120)
    assert len(time_ranges.stretches) <= MAX_TIME_RANGES
    assert backlog_df.filter(time_ranges.holds(col("time"))).count() == 5_000


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark, "x")
    assert new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
