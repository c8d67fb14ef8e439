"""Plans that run each streaming job until it has processed all stored messages."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, map_values, size, unix_seconds

from flowgauge import jobs
from flowgauge.functions.flows import feature_columns
from flowgauge.functions.numbers import count_non_null, floor_div
from flowgauge.functions.times import DAY
from flowgauge.ml import logistic
from flowgauge.ml.examples import usable_flows
from flowgauge.ml.models import load_model, save_model
from flowgauge.schema import POPULARITY_WRITES_SCHEMA
from flowgauge.settings import INTERVAL_SECONDS, TRACKED_ADDRESS
from flowgauge.sources.deliveries import split_into_batches
from flowgauge.sources.tables import read_table, table_path
from flowgauge.sources.topics import FolderTopic
from flowgauge.storage import cached, new_scratch_dir
from flowgauge.streaming import traffic
from flowgauge.streaming.alerts import TunnelAlerts
from flowgauge.streaming.archive import MessageArchive
from flowgauge.streaming.base import StreamJob
from flowgauge.streaming.classifier import Predictions, VersionAccuracy
from flowgauge.streaming.learning import OnlineLearner
from flowgauge.streaming.monitor import Monitor, PopularityMirror, WallClockMonitor
from flowgauge.streaming.newcomers import NewSources
from flowgauge.streaming.replay import PacedReplay
from flowgauge.streaming.replies import ReplyMatcher
from flowgauge.streaming.sessions import SourceSessions


def _get_messages_path(data_dir: str) -> str:
    return table_path(data_dir, "flow_messages")


def _get_models_path(data_dir: str) -> str:
    return table_path(data_dir, "saved_models")


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, *job_args
) -> DataFrame:
    job = job_class(spark, new_scratch_dir(spark, job_class.name), *job_args)
    return jobs.consume(job, _get_messages_path(data_dir)).results()


def _publish_in_batches(
    spark: SparkSession, data_dir: str, n_deliveries: int
) -> Iterator[str]:
    """Publish the stored messages to a new topic in batches, yielding its location after each."""
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "flow_messages"), n_deliveries
    ):
        topic.publish(batch_df)
        yield topic.location


def flow_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flows as JSON messages, then read them back and return the parsed fields."""
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    jobs.replay(spark, table_path(data_dir, "flows"), topic.location)
    fields = col("fields")
    n_keys = size(fields)
    return (
        topic.read(spark)
        .withColumn("fields", from_json("payload", "MAP<STRING, STRING>"))
        .select(
            col("message_key").cast("bigint").alias("flow_id"),
            n_keys.alias("n_keys"),
            (n_keys - count_non_null(map_values(fields))).alias("n_nulls"),
            fields["Src IP"].alias("src_ip"),
            fields["Dst IP"].alias("dst_ip"),
            fields["Timestamp"].cast("double").alias("flow_time"),
            fields["Total Fwd Packet"].cast("double").alias("total_fwd_packet"),
            fields["Flow Bytes/s"].cast("double").alias("flow_bytes_s"),
            fields["Label1"].alias("label1"),
            fields["Label2"].alias("label2"),
        )
    )


def paced_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an ordered replay halfway, resume it and return its progress reports."""
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    replay = PacedReplay(read_table(spark, data_dir, "flows"), topic)
    replay.send(wait=False, stop_after=replay.n_total // 2)
    replay.send(wait=False)
    return replay.progress_reports()


def replay_to_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on a paced replay of the historical flows and return its output."""
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    PacedReplay(read_table(spark, data_dir, "flows"), topic, shared_topic=False).send(
        wait=False
    )
    # An unthrottled batch spans a wide range of scheduled times, so partition the journal by day.
    monitor = Monitor(
        spark, new_scratch_dir(spark, "monitor"), TRACKED_ADDRESS, period_seconds=DAY
    )
    results_df = monitor.catch_up(topic).results()
    return results_df.join(monitor.message_counts(), "time").select(
        floor_div(unix_seconds("time"), INTERVAL_SECONDS).alias("interval_no"),
        col("n_messages").cast("int"),
        *results_df.drop("time").columns,
    )


def stream_address_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked address's packet statistics for each 2-second window it was active in."""
    output_dir = new_scratch_dir(spark, "monitor")
    return jobs.track_address(
        spark, _get_messages_path(data_dir), output_dir, TRACKED_ADDRESS
    ).results()


def stream_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sources per 2-second window, including empty windows."""
    output_dir = new_scratch_dir(spark, "monitor")
    return jobs.track_popularity(
        spark, _get_messages_path(data_dir), output_dir
    ).results()


def stream_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the monitor halfway through the messages and return the rows of both its tables."""
    output_dir = new_scratch_dir(spark, "monitor")
    for source in _publish_in_batches(spark, data_dir, n_deliveries=2):
        monitor = jobs.monitor(spark, source, output_dir, TRACKED_ADDRESS)
    return monitor.results()


def live_clock_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the wall-clock monitor until it writes its first idle row and return its output."""
    return _run_stream_job(WallClockMonitor, spark, data_dir, TRACKED_ADDRESS)


def popularity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed write log into ``popularity`` and return the resulting table."""
    writes_topic = FolderTopic(
        table_path(data_dir, "popularity_writes"), POPULARITY_WRITES_SCHEMA
    )
    return (
        PopularityMirror(spark, new_scratch_dir(spark, "popularity"))
        .catch_up(writes_topic)
        .results()
    )


def stream_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the messages and return the routing status and decoded fields of each delivery."""
    return _run_stream_job(MessageArchive, spark, data_dir).select(
        "message_id",
        "status",
        "src_ip",
        "dst_ip",
        "flow_time",
        "total_fwd_packet",
        "flow_bytes_s",
        "label1",
        "label2",
        count_non_null(feature_columns()).alias("n_features"),
    )


def stream_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts and packet statistics per source."""
    return _run_stream_job(traffic.SourceTotals, spark, data_dir)


def stream_event_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packet statistics per traffic type and event-time minute, separating late data."""
    return _run_stream_job(traffic.EventTimeStats, spark, data_dir)


def stream_approx_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct source count and 95th percentile packet count for each minute."""
    return _run_stream_job(traffic.MinuteEstimates, spark, data_dir)


def stream_watchlist_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packet statistics per 2-second window for each address in the report requests."""
    watchlist_df = read_table(spark, data_dir, "report_requests")
    return _run_stream_job(traffic.WatchlistTracker, spark, data_dir, watchlist_df)


def stream_sliding_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sources over a one-minute window that slides every 10 seconds."""
    return _run_stream_job(traffic.SlidingTopSources, spark, data_dir)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplicated traffic and redelivery counts per 2-second window."""
    return _run_stream_job(traffic.DistinctTraffic, spark, data_dir)


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's messages using a 30-second inactivity gap."""
    return _run_stream_job(SourceSessions, spark, data_dir)


def stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message to its first reply within 10 seconds to identify unanswered traffic."""
    return _run_stream_job(ReplyMatcher, spark, data_dir)


def stream_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources in the stream that never sent a flow in the historical data."""
    return _run_stream_job(
        NewSources, spark, data_dir, read_table(spark, data_dir, "flows")
    )


def stream_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current classifier's predictions and accuracy per 2-second window."""
    output_dir = new_scratch_dir(spark, "classifier")
    return jobs.classify(
        spark, _get_messages_path(data_dir), output_dir, _get_models_path(data_dir)
    ).results()


def interval_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where re-indexing labels by frequency in each interval would invert the accuracy."""
    output_dir = new_scratch_dir(spark, "classifier")
    job = jobs.classify(
        spark, _get_messages_path(data_dir), output_dir, _get_models_path(data_dir)
    )
    return job.under_frequency_index()


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the model active at the time; return running accuracy per version."""
    return _run_stream_job(VersionAccuracy, spark, data_dir, _get_models_path(data_dir))


def stream_predictions_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the classifier halfway through the stream and return one prediction per message."""
    output_dir = new_scratch_dir(spark, "predictions")
    for source in _publish_in_batches(spark, data_dir, n_deliveries=2):
        job = jobs.consume(
            Predictions(
                spark, output_dir, load_model(spark, _get_models_path(data_dir))
            ),
            source,
        )
    return job.results()


def stream_tunnel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each run of three or more consecutive flagged messages from one source."""
    return _run_stream_job(
        TunnelAlerts, spark, data_dir, load_model(spark, _get_models_path(data_dir))
    )


def train_then_classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the flows, save and reload it, then score the message stream."""
    model_location = new_scratch_dir(spark, "models")
    examples_df = usable_flows(read_table(spark, data_dir, "flows"))
    with cached(examples_df.select("label", "features")) as train_df:
        save_model(spark, logistic.fit(train_df), model_location)
    return _run_stream_job(
        Predictions, spark, data_dir, load_model(spark, model_location)
    ).drop("received_at")


def csv_replay_to_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every CSV record across separate replays, one of which is stopped and resumed."""
    base_dir = new_scratch_dir(spark, "exports")
    locations = f"{base_dir}/topic", _get_models_path(data_dir), f"{base_dir}/tables"
    export_dfs = split_into_batches(
        read_table(spark, data_dir, "capture_lines"), 2, F.hash("file_name")
    )
    jobs.classify_exports(spark, export_dfs[0], *locations, stop_after=1)
    for lines_df in export_dfs:
        job = jobs.classify_exports(spark, lines_df, *locations)
    return job.results()


def stream_online_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-batch accuracy of an online model that scores each batch, then trains on it."""
    initial_model = load_model(spark, _get_models_path(data_dir))
    learner = OnlineLearner(spark, new_scratch_dir(spark, "learner"), initial_model)
    for source in _publish_in_batches(spark, data_dir, n_deliveries=3):
        jobs.consume(learner, source)
    return learner.results()
