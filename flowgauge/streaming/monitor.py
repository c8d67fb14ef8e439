"""Traffic monitoring: per-interval top sources and packet statistics for a tracked address."""

from dataclasses import replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_seconds, when

from flowgauge.operators.spans import TimeRangeSet
from flowgauge.operators.stats import (
    PACKET_STATS,
    PARTIAL_STATS_SCHEMA,
    STATS,
    build_stats_aggs,
    merge_stats,
    build_partial_stats_aggs,
)
from flowgauge.operators.topk import build_top_k_pivot_aggs, get_top_k_per_group
from flowgauge.reporting import log, log_rows
from flowgauge.session import create_local_df, run_concurrently
from flowgauge.settings import INTERVAL_SECONDS, require, require_positive
from flowgauge.sinks.journal import PERIOD_SECONDS, Journal
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import IP_TRACKER, POPULARITY
from flowgauge.sources.messages import decode, decode_for_source
from flowgauge.sources.topics import Topic
from flowgauge.storage import cached
from flowgauge.streaming.base import (
    RunningAggregate,
    StreamJob,
    arrival_interval,
    arrival_window,
    with_window_start,
)

_POLL_SECONDS = 0.05


def _stats_to_tracker_rows(stats: DataFrame, address: str) -> DataFrame:
    stat_cols = (
        col(stat).cast("float").alias(name) for stat, name in zip(PACKET_STATS, STATS)
    )
    non_null_df = stats.dropna(subset="max_packets")
    return non_null_df.select("time", lit(address).alias("ip_address"), *stat_cols)


def build_tracker_rows(
    messages: DataFrame, address: str, interval_seconds: int
) -> DataFrame:
    """Build one ``ip_tracker`` row per interval with a non-null packet count from ``address``."""
    flows = decode_for_source(messages, address, "packets")
    stats = flows.groupBy(arrival_window(interval_seconds)).agg(
        *build_stats_aggs("packets")
    )
    return _stats_to_tracker_rows(with_window_start(stats, "time"), address)


def _count_by_source(
    decoded_df: DataFrame, time_col: Column, address: str | None
) -> DataFrame:
    """Count messages by time and source, with packet statistics for the tracked address only."""
    tracked_packets = when(col("src_ip") == address, col("packets"))
    return decoded_df.groupBy(time_col, "src_ip").agg(
        *build_partial_stats_aggs(tracked_packets)
    )


def build_popularity_rows(counts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build ``popularity`` rows from counts by time and source, gap-filling empty ``intervals``."""
    top_sources = get_top_k_per_group(counts, ["time"], "src_ip", "n_flows")
    filled_df = top_sources.unionByName(intervals, allowMissingColumns=True)
    return filled_df.groupBy("time").agg(*build_top_k_pivot_aggs("src_ip", "n_flows"))


def _join_monitor_tables(
    popularity: KeyedTable, tracker: KeyedTable | None
) -> DataFrame:
    df = popularity.read()
    return df.join(tracker.read().drop("ip_address"), "time", "left") if tracker else df


def _upsert_and_log(table: KeyedTable, df: DataFrame) -> None:
    if not log_rows(table.upsert(df).orderBy("time"), f"{table.spec.name}: "):
        log.info("%s: no flows in this batch", table.spec.name)


class AddressTracker(RunningAggregate):
    """Populates only ``ip_tracker``, which avoids parsing messages from other sources."""

    name = "address_tracker"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        address: str,
        interval_seconds: int = INTERVAL_SECONDS,
    ) -> None:
        require(output=output, address=address)
        require_positive(interval_seconds=interval_seconds)
        super().__init__(spark, output, IP_TRACKER)
        self.address = address
        self.interval_seconds = interval_seconds

    def aggregate(self, messages: DataFrame) -> DataFrame:
        return build_tracker_rows(messages, self.address, self.interval_seconds)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_and_log(self.table, batch_df)


class Monitor(StreamJob):
    """Populates ``popularity`` and, if ``address`` is set, ``ip_tracker`` in a single pass.

    Each batch is pre-aggregated to counts per interval and source and appended to a journal. The
    affected intervals are recomputed from it, so a late message updates its own interval. Empty
    intervals between the first and last message are gap-filled with a placeholder row.
    """

    name = "monitor"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        address: str | None = None,
        interval_seconds: int = INTERVAL_SECONDS,
        namespace: str | None = None,
        copy_to: str | None = None,
        period_seconds: int = PERIOD_SECONDS,
    ) -> None:
        super().__init__(spark, output)
        require_positive(interval_seconds=interval_seconds)
        self.address = address
        self.interval_seconds = interval_seconds
        self.popularity = KeyedTable(spark, POPULARITY, output, namespace, copy_to)
        self.tracker = (
            KeyedTable(spark, IP_TRACKER, output, namespace, copy_to)
            if address
            else None
        )
        schema = f"time TIMESTAMP, src_ip STRING, {PARTIAL_STATS_SCHEMA}"
        self.counts = Journal(
            spark, f"{self.state_folder}/counts", schema, "time", period_seconds
        )
        self._covered: tuple[int, int] | None = None

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "src_ip", "packets")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        interval = arrival_interval(self.interval_seconds)
        with cached(_count_by_source(batch_df, interval, self.address)) as new_counts:
            batch_span = self.counts.span_of(new_counts)
            if batch_span is None:
                log.info("Batch %d held no readable message", batch_id)
                return
            self._covered = self._covered or self.counts.extent(before_batch=batch_id)
            partials = (
                self.counts.read(batch_span, batch_id)
                .drop("batch")
                .unionByName(new_counts)
            )
            run_concurrently(
                self.spark,
                lambda: self.counts.append(new_counts, batch_id, batch_span),
                lambda: self._update_popularity(partials, batch_span),
                lambda: self._update_tracker(partials, batch_span),
            )
        bounds = (*(self._covered or ()), batch_span.start, batch_span.end - 1)
        self._covered = min(bounds), max(bounds)

    def results(self) -> DataFrame:
        """Return the popularity rows, left-joined to the tracker statistics if there are any."""
        return _join_monitor_tables(self.popularity, self.tracker)

    def message_counts(self) -> DataFrame:
        """Return the message count for each non-empty interval."""
        return (
            self.counts.read().groupBy("time").agg(F.sum("n_flows").alias("n_messages"))
        )

    def _update_tracker(self, partials: DataFrame, batch_span: TimeRangeSet) -> None:
        if self.tracker:
            stats = merge_stats(
                partials.filter(col("src_ip") == self.address), ["time"]
            )
            _upsert_and_log(self.tracker, _stats_to_tracker_rows(stats, self.address))

    def _update_popularity(self, partials: DataFrame, batch_span: TimeRangeSet) -> None:
        counts = partials.groupBy("time", "src_ip").agg(
            F.sum("n_flows").alias("n_flows")
        )
        new_ranges = self._newly_covered(batch_span)
        interval_starts = reduce(
            DataFrame.union,
            (
                self.spark.range(start, end, self.interval_seconds)
                for start, end in new_ranges
            ),
            create_local_df(self.spark, [], "id BIGINT"),
        )
        intervals = interval_starts.select(timestamp_seconds("id").alias("time"))
        _upsert_and_log(self.popularity, build_popularity_rows(counts, intervals))

    def _newly_covered(self, batch_span: TimeRangeSet) -> list[tuple[int, int]]:
        """Return the time ranges a batch adds before and after the range already covered."""
        if self._covered is None:
            return [(batch_span.start, batch_span.end)]
        first, last = self._covered
        new_ranges = [
            (batch_span.start, first),
            (last + self.interval_seconds, batch_span.end),
        ]
        return [(start, end) for start, end in new_ranges if start < end]


class WallClockMonitor(StreamJob):
    """Processing-time monitor that treats each batch as one interval, keyed by batch timestamp.

    Spark skips batches while a source is idle, so one heartbeat row is added to every batch. The
    batch timestamp is checkpointed, so a retried batch overwrites its own rows.
    """

    name = "wall_clock_monitor"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        address: str,
        namespace: str | None = None,
        copy_to: str | None = None,
    ) -> None:
        require(output=output, address=address)
        super().__init__(spark, output)
        self.address = address
        self.popularity = KeyedTable(spark, POPULARITY, output, namespace, copy_to)
        self.tracker = KeyedTable(spark, IP_TRACKER, output, namespace, copy_to)

    def prepare(self, messages: DataFrame) -> DataFrame:
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeats = (
            rate_reader.options(rowsPerBatch=1, numPartitions=1).load().select("value")
        )
        decoded_df = decode(messages, "src_ip", "packets")
        union_df = decoded_df.unionByName(heartbeats, allowMissingColumns=True)
        is_heartbeat = col("value").isNotNull().alias("is_heartbeat")
        return union_df.select(
            current_timestamp().alias("time"), is_heartbeat, "src_ip", "packets"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            intervals = batch_df.filter("is_heartbeat").select("time")
            counts = _count_by_source(
                batch_df.filter("NOT is_heartbeat"), col("time"), self.address
            )
            run_concurrently(
                self.spark,
                lambda: _upsert_and_log(
                    self.popularity, build_popularity_rows(counts, intervals)
                ),
                lambda: _upsert_and_log(
                    self.tracker, _stats_to_tracker_rows(counts, self.address)
                ),
            )

    def results(self) -> DataFrame:
        """Return the popularity rows, left-joined to the tracker statistics on ``time``."""
        return _join_monitor_tables(self.popularity, self.tracker)

    def catch_up(self, topic: Topic, every_seconds: int = INTERVAL_SECONDS) -> Self:
        """Run with a processing-time trigger until a batch contains only the heartbeat."""
        query = self.start(topic, every_seconds)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                progress = query.lastProgress
                if progress and progress.sources[0].numInputRows == 0:
                    break
        finally:
            query.stop()
        return self


class PopularityMirror(StreamJob):
    """Replicates ``popularity`` from a changelog, tolerating retried and out-of-order writes."""

    name = "popularity_mirror"

    def __init__(
        self, spark: SparkSession, output: str, namespace: str | None = None
    ) -> None:
        super().__init__(spark, output)
        schema = POPULARITY.columns.replace(
            "time TIMESTAMP", "time TIMESTAMP, write_id BIGINT"
        )
        versioned_spec = replace(POPULARITY, columns=schema, version="write_id")
        self.table = KeyedTable(spark, versioned_spec, output, namespace)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumnRenamed("written_at", "time")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def results(self) -> DataFrame:
        return self.table.read()
