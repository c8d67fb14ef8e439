"""Streaming detection of previously unseen source IPs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from flowgauge.operators.joins import build_pushdown_filter
from flowgauge.session import run_concurrently
from flowgauge.sinks.journal import Journal
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.sources.messages import decode
from flowgauge.storage import cached, spool
from flowgauge.streaming.base import StreamJob

_SEEN_MESSAGES_SCHEMA = "message_id BIGINT, received_at TIMESTAMP"
NEW_SOURCES = TableSpec(
    "new_sources",
    "src_ip STRING, first_seen TIMESTAMP, first_message_id BIGINT, first_dst_ip STRING, "
    "n_messages BIGINT",
    key=("src_ip",),
)


def _to_source_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "src_ip",
        col("received_at").alias("first_seen"),
        col("message_id").alias("first_message_id"),
        col("dst_ip").alias("first_dst_ip"),
        lit(1).alias("n_messages"),
    )


def _aggregate_by_source(source_records: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_seen", "first_message_id", "first_dst_ip"))
    return (
        source_records.groupBy("src_ip")
        .agg(earliest.alias("earliest"), F.sum("n_messages").alias("n_messages"))
        .select("src_ip", "earliest.*", "n_messages")
    )


class NewSources(StreamJob):
    """Upserts sources absent from ``history`` into ``new_sources``, counting each message once.

    Each batch is aggregated to one row per source before joining the history, so a hot key cannot
    skew the join. Known and new sources are stored sorted, so predicate pushdown reads only the
    pages containing the batch's sources.
    """

    name = "new_sources"

    def __init__(self, spark: SparkSession, output: str, history: DataFrame) -> None:
        super().__init__(spark, output)
        known_sources = history.select("src_ip").dropna().distinct()
        self.known = spool(known_sources.orderBy("src_ip"), self.state_folder)
        self.counted = Journal(
            spark, f"{self.state_folder}/counted", _SEEN_MESSAGES_SCHEMA, "received_at"
        )
        self.table = KeyedTable(spark, NEW_SOURCES, output)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "src_ip", "dst_ip").dropna(subset="src_ip")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduped_df:
            batch_span = self.counted.span_of(deduped_df)
            if batch_span is None:
                return
            unseen_df = self.counted.unseen(deduped_df, batch_id, batch_span)
            message_ids = unseen_df.select("message_id", "received_at")
            run_concurrently(
                self.spark,
                lambda: self.counted.append(message_ids, batch_id, batch_span),
                lambda: self._add(
                    unseen_df, build_pushdown_filter(deduped_df, "src_ip"), batch_id
                ),
            )

    def results(self) -> DataFrame:
        """Return one row per new source, with its earliest message and message count."""
        return self.table.read()

    def _add(self, messages: DataFrame, source_filter: Column, batch_id: int) -> None:
        if self.table.ends_with(batch_id):
            return
        batch_sources = _aggregate_by_source(_to_source_records(messages))
        new_sources = batch_sources.join(
            self.known.filter(source_filter), "src_ip", "left_anti"
        )
        existing_df = self.table.read(source_filter).join(
            batch_sources, "src_ip", "left_semi"
        )
        self.table.upsert(
            _aggregate_by_source(existing_df.unionByName(new_sources)), batch_id
        )
