"""Tests for flow replays and the topics they publish to."""

import json
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from flowgauge.plans import sql, streams
from flowgauge.schema import FLOW_COLUMNS, FLOWS_SCHEMA, HEADERS, MESSAGES_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.settings import SettingsError
from flowgauge.sources.flows import read_flows
from flowgauge.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from flowgauge.streaming.replay import PacedReplay, publish_flows
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    csv_line,
    make_flow,
    make_flows_df,
    collect_sorted_rows,
)
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def flows(spark):
    sparse_ids_df = make_flows_df(spark, [make_flow()] * 250).withColumn(
        "flow_id", 1_000 - 3 * col("flow_id")
    )
    return sparse_ids_df.repartition(3)


def test_messages_are_strict_json_with_every_key(spark, tmp_path):
    record = make_flow(
        src_ip=' "é\\\n', dst_ip=None, label1="", flow_time="1.5e3", idle_min="Infinity"
    )
    topic = FolderTopic(str(tmp_path))
    assert (
        publish_flows(make_flows_df(spark, [record | {"idle_max": " 0.1 "}]), topic)
        == 1
    )
    message = topic.read(spark).first()
    assert message.message_key == "1"
    assert json.loads(message.payload) == dict.fromkeys(HEADERS, 1) | {
        "Src IP": ' "é\\\n',
        "Dst IP": None,
        "Timestamp": 1_500,
        "Idle Max": 0.1,
        "Idle Min": None,
        "Label1": "",
        "Label2": "P2P",
    }


def test_resumed_replay_matches_uninterrupted_replay(spark, flows, tmp_path):
    complete_topic, stopped_topic, gapped_topic = (
        FolderTopic(str(tmp_path / name)) for name in "abc"
    )
    PacedReplay(flows, complete_topic, rate=40, start_epoch=BASE_EPOCH).send(wait=False)
    PacedReplay(flows, stopped_topic, rate=40, start_epoch=BASE_EPOCH).send(
        wait=False, stop_after=130
    )
    assert stopped_topic.read(spark).count() == 130
    gapped_topic.publish(
        complete_topic.read(spark).filter(
            "shard_offset < 20 OR shard_offset BETWEEN 90 AND 110"
        )
    )

    expected = collect_sorted_rows(complete_topic.read(spark))
    assert sorted(row[2:5] for row in expected) == [
        (n + 1, timestamp_at(n / 40), str(250 + 3 * n)) for n in range(250)
    ]
    for topic in (stopped_topic, gapped_topic):
        resumed = PacedReplay(flows, topic, rate=40, start_epoch=BASE_EPOCH)
        resumed.send(wait=False)
        assert collect_sorted_rows(topic.read(spark)) == expected
        reports = collect_sorted_rows(resumed.progress_reports())
        assert reports == [(100, 250, 547, 2_475), (200, 250, 847, 4_975)]


@pytest.mark.parametrize(("rate", "n_sent"), [(5, 12), (90, 250)])
def test_rate_limited_replay_publishes_every_second_and_never_early(
    flows, tmp_path, caplog, rate, n_sent
):
    batches = []

    class SpyTopic(FolderTopic):
        def publish(self, messages):
            sent_at = time.monotonic()
            offset = col("shard_offset")
            batches.append(
                (sent_at, *messages.agg(F.min(offset), F.max(offset)).first())
            )
            super().publish(messages)

    replay = PacedReplay(flows, SpyTopic(str(tmp_path)), rate)
    started_at = time.monotonic()
    replay.send(stop_after=n_sent)
    assert [batch[1:] for batch in batches] == [
        (1, rate),
        (rate + 1, 2 * rate),
        (2 * rate + 1, n_sent),
    ]
    assert all(
        sent_at - started_at >= (last_offset - 1) / rate
        for sent_at, _, last_offset in batches
    )
    assert caplog.messages == ["Sent 100/250", "Sent 200/250"][: n_sent // 100]


def test_csv_replay_resumes_with_different_split_size(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, durations in {"a.csv": range(1, 101), "b.csv": range(101, 501)}.items():
        lines = (csv_line(make_flow(flow_duration=duration)) for duration in durations)
        (tmp_path / "in" / name).write_text("\n".join([",".join(HEADERS), *lines]))
    topic = FolderTopic(str(tmp_path / "topic"))
    for split_size, stop_after in {"128m": 250, "7k": None}.items():
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
        PacedReplay(read_flows(session, str(tmp_path / "in")), topic).send(
            False, stop_after
        )
    messages = collect_sorted_rows(
        topic.read(spark).select("shard_offset", "message_key", "payload")
    )
    actual = [
        (offset, int(key), json.loads(payload)["Flow Duration"])
        for offset, key, payload in messages
    ]
    assert actual == [(n, n, n) for n in range(1, 501)]


def test_replays_on_shared_topic_have_unique_message_ids(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    first_df, second_df = (
        make_flows_df(spark, [make_flow(src_ip=source)] * 100) for source in "ab"
    )
    for flows_df, name in [
        (first_df, ""),
        (second_df, ""),
        (first_df, "copy"),
        (first_df, ""),
    ]:
        PacedReplay(flows_df, topic, name=name).send(wait=False)
    for _ in range(2):
        publish_flows(first_df, topic)
    assert topic.read(spark).agg(count("*"), count_distinct("message_id")).first() == (
        500,
        500,
    )


@pytest.mark.parametrize("ids", [[], [9, None, 4, 4, -(2**62), 4, None]])
def test_resumed_replay_on_dedicated_topic_matches_shared_topic(
    spread_spark, tmp_path, ids
):
    # Synthetic flows: one all-null, one with empty strings and one with unparseable numbers.
    records = {
        None: dict.fromkeys(FLOW_COLUMNS),
        9: dict.fromkeys(FLOW_COLUMNS, ""),
        4: make_flow(src_ip=None, total_fwd_packet="many", idle_min="NaN"),
    }
    rows = [(flow_id, *records.get(flow_id, make_flow()).values()) for flow_id in ids]
    flows_df = create_local_df(spread_spark, rows, FLOWS_SCHEMA)
    shared_topic, dedicated_topic = (FolderTopic(str(tmp_path / name)) for name in "ab")
    PacedReplay(flows_df, shared_topic).send(wait=False)
    for stop_after in (3, None):
        PacedReplay(flows_df, dedicated_topic, shared_topic=False).send(
            wait=False, stop_after=stop_after
        )

    columns = ["shard_offset", "received_at", "message_key", "payload"]
    actual_df = dedicated_topic.read(spread_spark)
    expected_df = shared_topic.read(spread_spark)
    assert collect_sorted_rows(actual_df.select(columns)) == collect_sorted_rows(
        expected_df.select(columns)
    )
    assert actual_df.select("message_id").distinct().count() == len(ids)


@pytest.mark.parametrize("data", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_csv_replay_classifies_each_record_exactly_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = streams.csv_replay_to_classifier(spark, data_dir).toArrow()
    assert len(actual["message_id"].unique()) == actual.num_rows
    expected = run_sql(sql.load_statement("_record_predictions"), data_dir)
    assert_tables_equal(actual.drop_columns("message_id"), expected)


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:9092,b:9092/flows") == KafkaTopic(
        "a:9092,b:9092", "flows"
    )
    assert open_topic("hdfs://store/topic") == FolderTopic("hdfs://store/topic")
    with pytest.raises(SettingsError, match="kafka_topic"):
        open_topic("kafka://a:9092")


def test_kafka_round_trip_preserves_message_id_and_timestamp(spark):
    sent_df = to_kafka(
        create_local_df(
            spark,
            [(7, 0, 7, timestamp_at(0.000_001), "key", '{"é":1}')],
            MESSAGES_SCHEMA,
        )
    )
    broker_columns = {
        "partition": lit(2),
        "offset": lit(5),
        "timestamp": lit(timestamp_at(60)),
    }
    binary_columns = {name: col(name).cast("binary") for name in ("key", "value")}
    records_df = sent_df.withColumns(broker_columns | binary_columns)
    headerless_df = records_df.withColumn(
        "headers", lit(None).cast(sent_df.schema["headers"].dataType)
    )
    assert collect_sorted_rows(from_kafka(records_df.union(headerless_df))) == [
        (-(2**49) - 6, 2, 5, timestamp_at(60), "key", '{"é":1}'),
        (7, 2, 5, timestamp_at(0.000_001), "key", '{"é":1}'),
    ]
