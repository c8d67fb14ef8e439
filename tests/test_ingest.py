"""Test that loads and table maintenance are idempotent and can resume after a failure."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from flowgauge.ingest import csv_load, tracker, typed_flows
from flowgauge.ingest.address_stats import AddressStats
from flowgauge.schema import (
    FLOW_COLUMNS,
    HEADERS,
    MESSAGES_SCHEMA,
    TRACKER_WRITES_SCHEMA,
)
from flowgauge.session import create_local_df
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import IP_TRACKER
from flowgauge.sources.deliveries import split_into_batches
from flowgauge.sources.lines import read_lines
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    csv_line,
    make_flow,
    make_flows_df,
    make_message,
    collect_sorted_rows,
)


def _write_csv(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(HEADERS), *lines]) + "\n")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for name, n_lines in {"long.txt": 400, "short.txt": 3}.items():
        (tmp_path / name).write_text("\n".join(map(str, range(1, n_lines + 1))))
    lines = read_lines(session, str(tmp_path)).collect()
    assert len({line.line_id for line in lines}) == 403
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_full_load_writes_all_columns_and_is_idempotent(spark, tmp_path):
    record = make_flow(label2='Video, "live"', idle_min=None, dst_ip=" back\\slash ")
    # The last two lines are intentionally malformed.
    _write_csv(
        tmp_path / "in" / "a.csv", csv_line(record), "", "status: ok", '"cut off'
    )
    load = csv_load.FullLoad(spark, str(tmp_path / "out"))
    for _ in range(2):
        load.run_on_files(str(tmp_path / "in"))
    valid_df = load.flows().filter("status = 'ok'").select(*FLOW_COLUMNS)
    assert collect_sorted_rows(valid_df) == [tuple(record.values())]
    assert load.flows().count() == 3
    assert collect_sorted_rows(
        load.quarantine().select("line_no", "status", "line_text")
    ) == [
        (4, "short", "status: ok"),
        (5, "broken", '"cut off'),
    ]


def test_each_file_is_loaded_exactly_once_despite_failed_run(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("failure made up for the test")

    landing_dir = str(tmp_path / "in")
    load = csv_load.IncrementalLoad(spark, str(tmp_path / "out"))
    _write_csv(tmp_path / "in" / "a.csv", csv_line(make_flow(src_ip="a")), "too short")
    load.run_on_files(landing_dir)
    _write_csv(
        tmp_path / "in" / "b.csv", csv_line(make_flow(src_ip="b", total_fwd_packet="7"))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(csv_load, "replace_partitions", fail)
        load.run_on_files(landing_dir)
    assert collect_sorted_rows(load.flows().select("src_ip")) == [("a",)]

    for _ in range(2):
        load.run_on_files(landing_dir)
    assert collect_sorted_rows(load.flows().select("src_ip")) == [("a",), ("b",)]
    assert collect_sorted_rows(load.quarantine().select("line_text")) == [
        ("too short",)
    ]
    assert [row[1:] for row in collect_sorted_rows(load.log())] == [
        (3, 1, 1, 1, 1.0),
        (2, 1, 1, 0, 7.0),
    ]


def test_overwriting_day_partition_preserves_other_partitions(spark, tmp_path):
    def write_flows(*flow_times):
        flows_df = make_flows_df(
            spark, [make_flow(flow_time=str(time)) for time in flow_times]
        )
        typed_flows.write_day_partitions(typed_flows.to_typed(flows_df), str(tmp_path))

    write_flows(BASE_EPOCH - 0.25, BASE_EPOCH, BASE_EPOCH + 1, "no time")
    write_flows(BASE_EPOCH + 5)
    stored_df = typed_flows.read_typed_flows(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df.select("day", "flow_time")) == [
        (None, None),
        (dt.date(2016, 2, 23), timestamp_at(-0.25)),
        (dt.date(2016, 2, 24), timestamp_at(5)),
    ]


def test_stats_merge_is_idempotent_per_batch(spark, tmp_path):
    def make_batch(**packets_by_source):
        records = [
            make_flow(src_ip=source, total_fwd_packet=n)
            for source, n in packets_by_source.items()
        ]
        return make_flows_df(spark, records)

    stats = AddressStats(spark, str(tmp_path))
    assert stats.merge(make_batch(a="1", b="1"), "2016/02/23 a+b:%")
    assert stats.merge(make_batch(a="3", c="n/a"), "007")
    assert not stats.merge(make_batch(a="1", b="1"), "2016/02/23 a+b:%")
    assert not stats.merge(make_batch(a="3", c="n/a"), "007")
    assert collect_sorted_rows(stats.read()) == [
        ("a", 2, 2, 3, 1, 2, 1, "updated"),
        ("b", 1, 1, 1, 1, 1, 0, "kept"),
        ("c", 1, 0, None, None, None, None, "inserted"),
    ]


def test_tracker_upserts_and_backfills_are_idempotent(spark, tmp_path):
    table = KeyedTable(spark, IP_TRACKER, str(tmp_path))
    seconds = [-0.001, 0.5, 1.999, 2]
    writes = [
        (write_id, timestamp_at(second), "old", 9, 9, 9, 9)
        for write_id, second in enumerate(seconds)
    ]
    messages_df = create_local_df(
        spark, [make_message(1, 1, total_fwd_packet=4)], MESSAGES_SCHEMA
    )
    for _ in range(2):
        tracker.apply_writes(
            table, create_local_df(spark, writes, TRACKER_WRITES_SCHEMA)
        )
    for _ in range(2):
        tracker.backfill(table, messages_df, TRACKED_ADDRESS)
    assert collect_sorted_rows(table.read()) == [
        (timestamp_at(-0.001), "old", 9, 9, 9, 9),
        (timestamp_at(0), TRACKED_ADDRESS, 4, 4, 4, 0),
        (timestamp_at(2), "old", 9, 9, 9, 9),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([4, 1, 3, 2], [[1, 2], [3, 4]]),
        ([1, 9, 9, 9, 9], [[1], [9, 9, 9, 9]]),
        ([5, 5], [[5, 5]]),
        ([], [[]]),
    ],
)
def test_each_row_is_assigned_to_exactly_one_batch(spark, values, expected):
    df = create_local_df(spark, [(value,) for value in values], "id BIGINT")
    batches = split_into_batches(df, 2, order=col("id"))
    assert [
        [value for (value,) in collect_sorted_rows(batch_df)] for batch_df in batches
    ] == expected
