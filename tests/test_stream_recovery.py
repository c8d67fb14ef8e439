"""Tests that streaming jobs handle out-of-order delivery, restarts and replayed batches."""

import random

import pytest

from flowgauge.ml.models import load_model
from flowgauge.plans import sql
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sources.tables import TABLE_SCHEMAS, read_table, table_path
from flowgauge.sources.topics import FolderTopic
from flowgauge.streaming import traffic
from flowgauge.streaming.alerts import TunnelAlerts
from flowgauge.streaming.archive import MessageArchive
from flowgauge.streaming.classifier import (
    IntervalAccuracy,
    Predictions,
    VersionAccuracy,
)
from flowgauge.streaming.monitor import AddressTracker, Monitor, PopularityMirror
from flowgauge.streaming.newcomers import NewSources
from flowgauge.streaming.replies import ReplyMatcher
from flowgauge.streaming.sessions import SourceSessions
from tests.awkward_data import generate_edge_case_rows
from tests.builders import timestamp_at, write_table
from tests.compare import assert_tables_equal, run_sql
from tests.failures import fail_after_next_batch


def _get_tracked_address(spark, data_dir):
    return TRACKED_ADDRESS


def _get_model_path(spark, data_dir):
    return table_path(data_dir, "saved_models")


def _load_saved_model(spark, data_dir):
    return load_model(spark, _get_model_path(spark, data_dir))


def _make_table_reader(table_name):
    return lambda spark, data_dir: read_table(spark, data_dir, table_name)


# Maps each reference SQL statement to its job class and factories for the job's extra arguments.
JOBS = {
    "stream_tunnel_alerts": (TunnelAlerts, _load_saved_model),
    "stream_monitor_restart": (Monitor, _get_tracked_address),
    "stream_reply_matching": (ReplyMatcher,),
    "stream_source_sessions": (SourceSessions,),
    "stream_new_sources": (NewSources, _make_table_reader("flows")),
    "stream_address_tracker": (AddressTracker, _get_tracked_address),
    "stream_classifier": (IntervalAccuracy, _load_saved_model),
    "stream_model_switch": (VersionAccuracy, _get_model_path),
    "stream_predictions_restart": (Predictions, _load_saved_model),
    "stream_source_totals": (traffic.SourceTotals,),
    "stream_event_time_stats": (traffic.EventTimeStats,),
    "stream_watchlist_tracker": (
        traffic.WatchlistTracker,
        _make_table_reader("report_requests"),
    ),
    "stream_sliding_top_sources": (traffic.SlidingTopSources,),
    "stream_drop_redeliveries": (traffic.DistinctTraffic,),
    "stream_message_archive": (MessageArchive,),
    "popularity_upsert": (PopularityMirror,),
}


def _deliveries(table_name):
    """Split rows into batches, with later rows falling before, within and after the first batch."""
    rng = random.Random(7)
    time_index = 3 if table_name == "flow_messages" else 1
    batches = [[], [], []]
    for row in generate_edge_case_rows(table_name):
        event_time = row[time_index]
        weights = [
            timestamp_at(-30) <= event_time < timestamp_at(30),
            1,
            event_time >= timestamp_at(0),
        ]
        rng.choices(batches, weights)[0].append(row)
    return batches


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, tmp_path_factory, pool, selected):
    def run_with_restart(name, work_dir):
        job_class, *arg_factories = JOBS[name]
        table_name = (
            "popularity_writes" if job_class is PopularityMirror else "flow_messages"
        )
        topic = FolderTopic(str(work_dir / "topic"), TABLE_SCHEMAS[table_name])

        def create_job():
            job_args = (factory(spark, awkward_dir) for factory in arg_factories)
            return job_class(spark, str(work_dir / "out"), *job_args)

        first_batch, second_batch, third_batch = _deliveries(table_name)
        write_table(
            work_dir / "topic" / "1.parquet", TABLE_SCHEMAS[table_name], first_batch
        )
        job = create_job().catch_up(topic)
        write_table(
            work_dir / "topic" / "2.parquet", TABLE_SCHEMAS[table_name], second_batch
        )
        fail_after_next_batch(job, topic)
        write_table(
            work_dir / "topic" / "3.parquet", TABLE_SCHEMAS[table_name], third_batch
        )
        return create_job().catch_up(topic).results().toArrow()

    work_dirs = {name: tmp_path_factory.mktemp(name) for name in selected("name")}
    return {
        name: pool.submit(run_with_restart, name, work_dir)
        for name, work_dir in work_dirs.items()
    }


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_matches_batch_query(outcomes, awkward_dir, name):
    actual = outcomes[name].result()
    expected = run_sql(sql.load_statement(name), awkward_dir)
    if name == "stream_message_archive":
        expected = expected.drop_columns("n_features")
        actual = actual.select(expected.column_names)
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
