"""Streaming traffic metrics by source, traffic type and time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx, when

from flowgauge.functions.sketches import distinct_estimate, distinct_sketch
from flowgauge.functions.times import MINUTE, interval_start, valid_epoch
from flowgauge.operators.stats import (
    PACKET_STATS_SCHEMA,
    PARTIAL_STATS_SCHEMA,
    build_stats_aggs,
    merge_stats,
    build_partial_stats_aggs,
    total,
)
from flowgauge.operators.topk import get_top_k_per_group
from flowgauge.settings import INTERVAL_SECONDS, SettingsError
from flowgauge.sinks.keyed import TableSpec
from flowgauge.sources.messages import decode, decode_all
from flowgauge.storage import spool
from flowgauge.streaming.base import (
    JournalledTable,
    RunningAggregate,
    arrival_interval,
    arrival_window,
    with_window_start,
)

# Keeps the relative rank error of approximate percentiles below 0.1%.
_PERCENTILE_ACCURACY = 1_000


class SourceTotals(RunningAggregate):
    """Running counts and packet statistics for every source since the stream began."""

    name = "source_totals"

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "src_ip STRING, n_messages BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, "
            + PACKET_STATS_SCHEMA
        )
        spec = TableSpec(self.name, schema, ("src_ip",))
        super().__init__(spark, output, spec)

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return (
            decode(messages, "src_ip", "packets")
            .groupBy("src_ip")
            .agg(
                count("*").alias("n_messages"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
                *build_stats_aggs("packets"),
            )
        )


class EventTimeStats(RunningAggregate):
    """Packet statistics per traffic type and event-time minute.

    A message is late if it reached the topic more than ``allowed_delay_seconds`` after its event
    time. Late messages are counted separately. Unlike a watermark, this rule is evaluated per
    message, so one flow with a future timestamp cannot make all others late.
    """

    name = "event_time_stats"

    def __init__(
        self, spark: SparkSession, output: str, allowed_delay_seconds: int = 600
    ) -> None:
        schema = (
            "minute_start TIMESTAMP, label2 STRING, n_on_time BIGINT, n_late BIGINT, "
            + PACKET_STATS_SCHEMA
        )
        spec = TableSpec(self.name, schema, ("minute_start", "label2"))
        super().__init__(spark, output, spec)
        self.allowed_delay_seconds = allowed_delay_seconds

    def aggregate(self, messages: DataFrame) -> DataFrame:
        event_time = col("flow_time")
        is_late = (
            col("received_at").cast("double") - event_time > self.allowed_delay_seconds
        )
        return (
            decode(messages, "flow_time", "label2", "packets")
            .filter(valid_epoch(event_time).isNotNull())
            .groupBy(interval_start(event_time, MINUTE).alias("minute_start"), "label2")
            .agg(
                count_if(~is_late).alias("n_on_time"),
                count_if(is_late).alias("n_late"),
                *build_stats_aggs(when(~is_late, col("packets"))),
            )
        )


class MinuteEstimates(RunningAggregate):
    """Approximate distinct source count and 95th percentile of packets per minute."""

    name = "minute_estimates"

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = (
            "minute_start TIMESTAMP, n_messages BIGINT, approx_sources BIGINT, "
            "approx_p95_packets DOUBLE"
        )
        spec = TableSpec(self.name, schema, ("minute_start",))
        super().__init__(spark, output, spec)

    def aggregate(self, messages: DataFrame) -> DataFrame:
        by_minute = decode(messages, "src_ip", "packets").groupBy(
            arrival_window(MINUTE)
        )
        estimates = by_minute.agg(
            count("*").alias("n_messages"),
            distinct_estimate(distinct_sketch(col("src_ip"))).alias("approx_sources"),
            percentile_approx("packets", 0.95, _PERCENTILE_ACCURACY).alias(
                "approx_p95_packets"
            ),
        )
        return with_window_start(estimates, "minute_start")


class WatchlistTracker(JournalledTable):
    """Counts and packet statistics per interval for every ``ip_address`` in a watchlist.

    Each batch is aggregated before the watchlist join, so a hot key cannot skew the join.
    """

    name = "watchlist_tracker"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        watchlist: DataFrame,
        interval_seconds: int = INTERVAL_SECONDS,
    ) -> None:
        key_schema = "time TIMESTAMP, ip_address STRING"
        schema = f"{key_schema}, n_messages BIGINT, {PACKET_STATS_SCHEMA}"
        spec = TableSpec(self.name, schema, ("time", "ip_address"))
        super().__init__(
            spark, output, spec, entries=f"{key_schema}, {PARTIAL_STATS_SCHEMA}"
        )
        self.watched = spool(
            watchlist.select("ip_address").dropna().distinct(), self.state_folder
        )
        self.interval_seconds = interval_seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "src_ip", "packets").withColumnRenamed(
            "src_ip", "ip_address"
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        grouped = batch.groupBy(arrival_interval(self.interval_seconds), "ip_address")
        return grouped.agg(*build_partial_stats_aggs()).join(
            self.watched, "ip_address", "left_semi"
        )

    def rebuild(self, entries: DataFrame) -> DataFrame:
        merged = merge_stats(entries, ["time", "ip_address"])
        return merged.withColumnRenamed("n_flows", "n_messages")


class SlidingTopSources(JournalledTable):
    """Top three sources by message count in each sliding window.

    Messages are pre-aggregated into panes of one slide interval, so only the pane counts are
    replicated across overlapping windows.
    """

    name = "sliding_top_sources"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 60,
        slide_seconds: int = 10,
    ) -> None:
        if window_seconds % slide_seconds:
            raise SettingsError("the window must be a multiple of the slide")
        schema = (
            "window_start TIMESTAMP, position INT, src_ip STRING, n_messages BIGINT"
        )
        spec = TableSpec(self.name, schema, ("window_start", "position"))
        journal_schema = "time TIMESTAMP, src_ip STRING, count BIGINT"
        super().__init__(
            spark,
            output,
            spec,
            journal_schema,
            reach_seconds=window_seconds - slide_seconds,
        )
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "src_ip")

    def summarise(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(arrival_interval(self.slide_seconds), "src_ip").count()

    def rebuild(self, entries: DataFrame) -> DataFrame:
        window = F.window(
            "time", f"{self.window_seconds} seconds", f"{self.slide_seconds} seconds"
        )
        windowed_df = entries.groupBy(window, "src_ip").agg(
            F.sum("count").alias("n_messages")
        )
        counts = with_window_start(windowed_df, "window_start")
        return get_top_k_per_group(counts, ["window_start"], "src_ip", "n_messages")


class DistinctTraffic(JournalledTable):
    """Message and packet totals per interval, with redelivered messages deduplicated."""

    name = "distinct_traffic"

    def __init__(
        self, spark: SparkSession, output: str, interval_seconds: int = INTERVAL_SECONDS
    ) -> None:
        schema = "time TIMESTAMP, n_messages BIGINT, n_redelivered BIGINT, total_packets DOUBLE"
        journal_schema = (
            "time TIMESTAMP, message_id BIGINT, packets DOUBLE, count BIGINT"
        )
        spec = TableSpec(self.name, schema, ("time",))
        super().__init__(spark, output, spec, journal_schema)
        self.interval_seconds = interval_seconds

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_all(messages, "packets").select(
            "message_id", "received_at", "packets"
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        interval = arrival_interval(self.interval_seconds)
        return batch.groupBy(interval, "message_id", "packets").count()

    def rebuild(self, entries: DataFrame) -> DataFrame:
        by_message = entries.groupBy("time", "message_id", "packets")
        return (
            by_message.agg(F.sum("count").alias("n_deliveries"))
            .groupBy("time")
            .agg(
                count("*").alias("n_messages"),
                F.sum(col("n_deliveries") - 1).alias("n_redelivered"),
                total("packets").alias("total_packets"),
            )
        )
