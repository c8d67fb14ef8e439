"""Tests for monitor restarts, custom intervals and wall-clock mode."""

import datetime as dt
import os
import time
from dataclasses import replace

from flowgauge.schema import MESSAGES_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import POPULARITY
from flowgauge.sources.topics import FolderTopic
from flowgauge.streaming.monitor import AddressTracker, Monitor, WallClockMonitor
from tests.builders import timestamp_at, make_message, collect_sorted_rows, write_table
from tests.failures import fail_after_next_batch

PADDING = ("", "", "", 0, 0, 0)
UNTRACKED_FIELDS = (None,) * 4


def _publish(tmp_path, name, *rows):
    write_table(tmp_path / "topic" / f"{name}.parquet", MESSAGES_SCHEMA, list(rows))
    return FolderTopic(str(tmp_path / "topic"))


def test_monitor_upserts_processed_intervals_and_preserves_older_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    existing_rows = [
        (timestamp_at(second), "old", "", "", 99, 0, 0) for second in (-60, 0)
    ]
    table = KeyedTable(spark, POPULARITY, output, "traffic")
    table.upsert(create_local_df(spark, existing_rows, POPULARITY.columns))
    monitor = Monitor(spark, output, interval_seconds=5, namespace="traffic")
    monitor.catch_up(
        _publish(
            tmp_path, "unreadable", (0, 0, 0, timestamp_at(-30), None, "heartbeat")
        )
    )
    monitor.catch_up(_publish(tmp_path, "first", make_message(1, 4.999, src_ip="a")))
    monitor.catch_up(_publish(tmp_path, "second", make_message(2, 10, src_ip=None)))
    assert collect_sorted_rows(spark.table("traffic.popularity")) == [
        existing_rows[0],
        (timestamp_at(0), "a", "", "", 1, 0, 0),
        (timestamp_at(5), *PADDING),
        (timestamp_at(10), None, "", "", 1, 0, 0),
    ]


def test_restart_reads_only_new_messages(spark, tmp_path):
    output = str(tmp_path / "out")
    Monitor(spark, output).catch_up(
        _publish(tmp_path, "first", make_message(1, 0), make_message(2, 0))
    )
    query = Monitor(spark, output).start(
        _publish(tmp_path, "second", make_message(3, 1)), None
    )
    query.awaitTermination()
    assert [(batch.batchId, batch.numInputRows) for batch in query.recentProgress] == [
        (1, 1)
    ]


def test_late_rows_are_processed_even_from_month_old_file(spark, tmp_path):
    job = AddressTracker(spark, str(tmp_path / "out"), TRACKED_ADDRESS)
    job.catch_up(_publish(tmp_path, "first", make_message(1, 0), make_message(2, 600)))
    _publish(tmp_path, "restored", make_message(3, 0, total_fwd_packet=5))
    os.utime(tmp_path / "topic" / "restored.parquet", (time.time() - 30 * 86_400,) * 2)
    job.catch_up(_publish(tmp_path, "second", make_message(4, 590, total_fwd_packet=7)))
    assert collect_sorted_rows(job.results().select("time", "max")) == [
        (timestamp_at(0), 5),
        (timestamp_at(590), 7),
        (timestamp_at(600), 1),
    ]


def test_tracker_logs_each_interval_and_empty_batches(spark, tmp_path, caplog):
    job = AddressTracker(spark, str(tmp_path / "out"), TRACKED_ADDRESS)
    job.catch_up(
        _publish(
            tmp_path,
            "first",
            make_message(1, 0),
            make_message(2, 2, total_fwd_packet=7),
        )
    )
    topic = _publish(tmp_path, "second", make_message(3, 4, src_ip="other"))
    job.catch_up(topic).catch_up(topic)
    first, second, *remaining_logs = caplog.messages
    assert "max=1.0" in first and "max=7.0" in second
    assert remaining_logs == ["ip_tracker: no flows in this batch", "No new messages"]


def test_running_job_logs_when_idle(spark, tmp_path, caplog, pool):
    session = spark.newSession()
    job = AddressTracker(session, str(tmp_path / "out"), TRACKED_ADDRESS)
    future = pool.submit(job.follow, _publish(tmp_path, "first", make_message(1, 0)), 1)
    deadline = time.monotonic() + 120
    while "No new messages" not in caplog.messages and time.monotonic() < deadline:
        time.sleep(0.1)
    for query in session.streams.active:
        query.stop()
    assert future.result() is job
    assert "max=1.0" in caplog.messages[0] and caplog.messages[1] == "No new messages"


def test_wall_clock_monitor_writes_one_row_per_non_empty_batch(spark, tmp_path):
    _publish(tmp_path, "first", make_message(1, 0, src_ip="a"))
    os.utime(tmp_path / "topic" / "first.parquet", (time.time() - 60,) * 2)
    topic = _publish(
        tmp_path,
        "second",
        make_message(2, 0, src_ip="b"),
        make_message(3, 0, src_ip="b"),
    )
    job = WallClockMonitor(spark, str(tmp_path / "out"), TRACKED_ADDRESS)
    rows = collect_sorted_rows(
        job.catch_up(replace(topic, max_files_per_batch=1), every_seconds=1).results()
    )
    assert [(row[1], row[4]) for row in rows[:3]] == [("a", 1), ("b", 2), ("", 0)]


def test_wall_clock_monitor_uses_processing_time_and_pads_idle_batches(spark, tmp_path):
    topic = _publish(
        tmp_path,
        "all",
        make_message(1, 0),
        make_message(2, 900, total_fwd_packet=3),
        make_message(3, 5, src_ip=None),
    )
    started_at = dt.datetime.now(dt.UTC)
    job = WallClockMonitor(spark, str(tmp_path / "out"), TRACKED_ADDRESS).catch_up(
        topic
    )
    active_row, *idle_rows = collect_sorted_rows(job.results())
    assert active_row[1:] == (TRACKED_ADDRESS, None, "", 2, 1, 0, 3, 1, 2, 1)
    assert idle_rows and all(row[1:] == PADDING + UNTRACKED_FIELDS for row in idle_rows)
    assert started_at <= active_row[0] < idle_rows[-1][0] <= dt.datetime.now(dt.UTC)


def test_retried_wall_clock_batch_keeps_original_timestamp(spark, tmp_path):
    def make_job():
        return WallClockMonitor(spark, str(tmp_path / "out"), TRACKED_ADDRESS)

    topic = _publish(tmp_path, "all", make_message(1, 0))
    fail_after_next_batch(make_job(), topic)
    rows_before_retry = collect_sorted_rows(make_job().results())
    assert (
        collect_sorted_rows(make_job().catch_up(topic).results().filter("value1 > 0"))
        == rows_before_retry
    )
    assert len(rows_before_retry) == 1
