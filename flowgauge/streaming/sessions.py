"""Sessionize messages per source IP using an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_seconds

from flowgauge.functions.times import MICROS_PER_SECOND, interval_start, micros_between
from flowgauge.operators.spans import span_of
from flowgauge.operators.stats import total
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.sources.messages import decode
from flowgauge.storage import cached
from flowgauge.streaming.base import StreamJob

SESSIONS = TableSpec(
    "source_sessions",
    "src_ip STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_messages BIGINT, "
    "total_packets DOUBLE",
    key=("started_at", "src_ip"),
)


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_key)
        .groupBy("src_ip", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_messages").alias("n_messages"),
            total("total_packets").alias("total_packets"),
        )
        .drop("group")
    )


def build_partial_sessions(decoded_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate messages by source and time bucket of ``gap_seconds``.

    A session boundary cannot fall between messages in the same bucket. Even a hot source is
    reduced to one row per bucket, so its rows can be sorted in a single task.
    """
    message_sessions = decoded_df.select(
        "src_ip",
        col("received_at").alias("started_at"),
        col("received_at").alias("ended_at"),
        lit(1).alias("n_messages"),
        col("packets").alias("total_packets"),
    )
    return _aggregate_sessions(
        message_sessions, interval_start(unix_seconds("started_at"), gap_seconds)
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_seconds`` apart."""
    source_window = Window.partitionBy("src_ip").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(max_prior_end, col("started_at"))
    flagged_df = sessions.withColumn(
        "opens", idle_micros > gap_seconds * MICROS_PER_SECOND
    )
    return _aggregate_sessions(flagged_df, count_if("opens").over(source_window))


class SourceSessions(StreamJob):
    """Incrementally maintains ``source_sessions``, including open sessions.

    Each batch deletes the sessions it may affect and upserts the merged result, so a late message
    can merge two sessions. The table is sorted by time, so even a very late message only requires
    reading the sessions around it.
    """

    name = "source_sessions"

    def __init__(self, spark: SparkSession, output: str, gap_seconds: int = 30) -> None:
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        self.table = KeyedTable(spark, SESSIONS, output)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "src_ip", "packets").dropna(subset="src_ip")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            build_partial_sessions(batch, self.gap_seconds)
        ) as partial_sessions:
            end_span = span_of(partial_sessions, "ended_at", self.gap_seconds)
            if end_span is None or self.table.ends_with(batch_id):
                return
            # A partial session starts less than one gap before its end, and can merge with
            # sessions up to one gap away on either side.
            read_span = end_span.widen(
                before=2 * self.gap_seconds, after=self.gap_seconds
            )
            candidates = self.table.read(
                read_span.overlaps(col("started_at"), col("ended_at"))
            )
            affected = candidates.join(partial_sessions, "src_ip", "left_semi")
            sessions = merge_sessions(
                affected.unionByName(partial_sessions), self.gap_seconds
            )
            tombstones = affected.withColumn("withdrawn", lit(True))
            self.table.upsert(
                sessions.unionByName(tombstones, allowMissingColumns=True), batch_id
            )

    def results(self) -> DataFrame:
        return self.table.read()
