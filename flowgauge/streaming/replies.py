"""Streaming job that matches each flow to the first reverse flow within a time window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from flowgauge.functions.numbers import floor_div
from flowgauge.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from flowgauge.operators.ordered import running_min, with_running_aggregates_by_slice
from flowgauge.operators.spans import span_of
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.sources.messages import decode
from flowgauge.storage import cached
from flowgauge.streaming.base import StreamJob

_MESSAGE_COLUMNS = ("message_id", "received_at", "src_ip", "dst_ip")
REPLIES = TableSpec(
    "replies",
    "message_id BIGINT, received_at TIMESTAMP, src_ip STRING, dst_ip STRING, "
    "reply STRUCT<received_at: TIMESTAMP, message_id: BIGINT>",
    key=("received_at", "message_id"),
)


def with_first_reply(messages: DataFrame, within_seconds: int) -> DataFrame:
    """Add each message's earliest ``reply`` as a struct of timestamp and ID, or null if none.

    The input must be deduplicated. A range join would be quadratic in the traffic of a busy address
    pair. Instead, requests and candidate replies are sorted into one sequence per pair, and a
    backward running minimum finds the next candidate for each request.
    """

    def build_role(requester_col: str, responder_col: str, is_request: bool) -> Column:
        endpoints = col(requester_col).alias("asker"), col(responder_col).alias(
            "answerer"
        )
        return struct(*endpoints, lit(is_request).alias("asks"))

    roles = array(
        build_role("src_ip", "dst_ip", is_request=True),
        build_role("dst_ip", "src_ip", is_request=False),
    )
    candidate = when(~col("asks"), struct("received_at", "message_id"))
    # Candidates sort first on timestamp ties, so only strictly later ones can match as replies.
    matched_df = with_running_aggregates_by_slice(
        messages.select("*", inline(roles)),
        partition_by=["asker", "answerer"],
        slice_by=unix_seconds("received_at"),
        order_by=["received_at", "asks", "message_id"],
        following=running_min(candidate, backward=True),
    )
    delay_micros = micros_between(col("received_at"), col("following.received_at"))
    reply = when(delay_micros <= within_seconds * MICROS_PER_SECOND, col("following"))
    return matched_df.filter("asks").select(*messages.columns, reply.alias("reply"))


class ReplyMatcher(StreamJob):
    """Upserts each message and its earliest reply into ``replies``; late data can update the reply.

    Each batch is matched against stored messages in the surrounding time range. Only new messages
    and those that gain a first or earlier reply are written.
    """

    name = "reply_matcher"

    def __init__(
        self, spark: SparkSession, output: str, within_seconds: int = 10
    ) -> None:
        super().__init__(spark, output)
        self.within_seconds = within_seconds
        self.table = KeyedTable(spark, REPLIES, output)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode(messages, "src_ip", "dst_ip").filter(
            col("src_ip") != col("dst_ip")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_span = span_of(batch_df, "received_at", MINUTE)
            if batch_span is None:
                return
            lookup_span = batch_span.widen(self.within_seconds, self.within_seconds)
            messages = (
                self.table.read(lookup_span.holds(col("received_at")))
                .withColumn("is_stored", lit(True))
                .unionByName(batch_df, allowMissingColumns=True)
                .groupBy(*_MESSAGE_COLUMNS)
                .agg(
                    F.min("reply").alias("stored"),
                    (count("is_stored") == 0).alias("is_new"),
                )
            )
            matched_df = with_first_reply(messages, self.within_seconds)
            has_earlier_reply = ~least("reply", "stored").eqNullSafe(col("stored"))
            self.table.upsert(matched_df.filter(col("is_new") | has_earlier_reply))

    def results(self) -> DataFrame:
        delay_micros = micros_between(col("received_at"), col("reply.received_at"))
        return self.table.read().select(
            "message_id",
            "src_ip",
            "dst_ip",
            col("reply.message_id").alias("reply_message_id"),
            floor_div(delay_micros, 1_000).alias("delay_ms"),
        )
