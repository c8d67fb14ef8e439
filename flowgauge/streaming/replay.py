"""Replay of stored flows to a topic, either in bulk or in order at a fixed rate.

A message ID is the message's sequence number XORed with a pseudorandom 63-bit replay ID. This lets
multiple replays share a topic while each can still identify the messages it has published.
"""

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_distinct,
    current_timestamp,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)

from flowgauge.functions.numbers import floor_div
from flowgauge.functions.times import MICROS_PER_SECOND
from flowgauge.ingest.csv_load import split_lines
from flowgauge.operators.ordered import (
    add_row_numbers,
    running_sum,
    with_running_aggregates_by_slice,
)
from flowgauge.operators.projection import array_to_columns
from flowgauge.reporting import log
from flowgauge.schema import FLOW_COLUMNS
from flowgauge.settings import MESSAGES_PER_SECOND, require_positive
from flowgauge.sources.messages import with_payload
from flowgauge.sources.topics import Topic
from flowgauge.storage import spool

PROGRESS_LOG_INTERVAL = 100
# Schema of the JSON message key of a replayed CSV record.
RECORD_LINEAGE_SCHEMA = "file_name STRING, sequence_no BIGINT"
_LINES_PER_SLICE = 50_000


def _compute_replay_id(*parts: object) -> int:
    return int.from_bytes(hashlib.sha256(repr(parts).encode()).digest()[:8]) >> 1


def _build_messages(
    flows: DataFrame,
    replay_id: Column,
    seq_no: Column,
    received_at: Column,
    key: Column,
) -> DataFrame:
    return with_payload(flows).select(
        seq_no.bitwiseXOR(replay_id).alias("message_id"),
        replay_id.cast("bigint").alias("shard_id"),
        seq_no.alias("shard_offset"),
        received_at.alias("received_at"),
        key.cast("string").alias("message_key"),
        "payload",
    )


def publish_flows(flows: DataFrame, topic: Topic) -> int:
    """Publish one JSON message per flow, keyed by ``flow_id``, and return the number sent.

    Each call uses a new replay ID, so republishing the same flows creates new messages.
    """
    flow_id = col("flow_id")
    replay_id = lit(_compute_replay_id(uuid.uuid4()))
    topic.publish(
        _build_messages(flows, replay_id, flow_id, current_timestamp(), flow_id)
    )
    n_sent = flows.count()
    log.info("Sent %d messages", n_sent)
    return n_sent


def publish_exports(
    lines: DataFrame, topic: Topic, stop_after: int | None = None
) -> int:
    """Publish well-formed CSV records that are not yet in the topic, and return the number sent.

    Each file's replay ID is derived from its name, so files can be sent in any grouping. A later
    run resumes one that was interrupted or limited to the first ``stop_after`` records per file.
    """
    valid_df = split_lines(lines).filter("status = 'ok'")
    numbered_df = with_running_aggregates_by_slice(
        spool(valid_df.select("file_name", "line_no", "line_id", "fields")),
        partition_by=["file_name"],
        slice_by=floor_div(col("line_no"), _LINES_PER_SLICE),
        order_by=["line_no", "line_id"],
        sequence_no=running_sum(lit(1)),
    )
    seq_no = col("sequence_no")
    replay_id = shiftrightunsigned(xxhash64("file_name"), 1)
    eligible_df = (
        numbered_df if stop_after is None else numbered_df.filter(seq_no <= stop_after)
    )
    sent_df = topic.read(lines.sparkSession).select("message_id")
    pending_df = spool(
        eligible_df.join(
            sent_df, seq_no.bitwiseXOR(replay_id) == sent_df.message_id, "left_anti"
        )
    )
    key_cols = ["file_name", "sequence_no"]
    records = pending_df.orderBy(key_cols).select(
        *key_cols, array_to_columns("fields", FLOW_COLUMNS)
    )
    key = to_json(struct(key_cols))
    # Publishing an empty DataFrame still creates the topic, so consumers can wait on it.
    if (n_sent := pending_df.count()) or sent_df.isEmpty():
        topic.publish(
            _build_messages(records, replay_id, seq_no, current_timestamp(), key)
        )
    log.info("Sent %d messages", n_sent)
    return n_sent


class PacedReplay:
    """Replays flows in ascending ``flow_id`` order at ``rate`` messages per second.

    A message's offset is its 1-based sequence number, and its timestamp is its scheduled send time
    relative to ``start_epoch``. The replay ID is derived from ``name`` and a hash of the flows. The
    topic itself acts as the checkpoint: sending again publishes only this replay's missing
    messages, so an interrupted replay resumes without gaps or duplicates.

    The content hash needs a full scan and only serves to distinguish replays sharing a topic. If no
    other replay writes to the topic, set ``shared_topic=False`` to derive the ID from ``name`` only.
    """

    def __init__(
        self,
        flows: DataFrame,
        topic: Topic,
        rate: int = MESSAGES_PER_SECOND,
        start_epoch: int = 0,
        name: str = "",
        shared_topic: bool = True,
    ) -> None:
        require_positive(rate=rate)
        self.spark = flows.sparkSession
        self.topic = topic
        self.rate = rate
        self.start_epoch = start_epoch
        self.numbered, self.n_total = add_row_numbers(flows, ["flow_id"], "number")
        self.identity = (
            _compute_replay_id(name, self._content_hash())
            if shared_topic
            else _compute_replay_id(name)
        )

    def send(self, wait: bool = True, stop_after: int | None = None) -> None:
        """Publish the unsent messages, up to sequence number ``stop_after`` if given.

        If ``wait`` is true, each one-second batch is published when its last message is due.
        Otherwise, all messages are published at once, timestamped with their scheduled times.
        """
        last_offset = (
            self.n_total if stop_after is None else min(stop_after, self.n_total)
        )
        seq_no = col("number")
        send_at = timestamp_micros(
            self.start_epoch * MICROS_PER_SECOND + self._due_micros()
        )
        flows = self._unsent().filter(seq_no <= last_offset)
        messages = _build_messages(
            flows, lit(self.identity), seq_no, send_at, col("flow_id")
        )
        if wait:
            self._send_when_due(messages, last_offset)
        else:
            self.topic.publish(messages)
            log.info("Sent %d/%d", last_offset, self.n_total)

    def progress_reports(self) -> DataFrame:
        """Return one progress row for every 100th message this replay has published."""
        seq_no = col("number")
        return (
            self._sent()
            .filter(seq_no % PROGRESS_LOG_INTERVAL == 0)
            .select(
                seq_no.alias("n_sent"),
                lit(self.n_total).cast("bigint").alias("n_total"),
                col("message_key").cast("bigint").alias("last_flow_id"),
                floor_div(self._due_micros(), 1_000).alias("due_ms"),
            )
        )

    def _content_hash(self) -> int | None:
        checksum = bit_xor(expr(f"xxhash64(number, array({', '.join(FLOW_COLUMNS)}))"))
        return self.numbered.agg(checksum).first()[0]

    def _due_micros(self) -> Column:
        return floor_div((col("number") - 1) * MICROS_PER_SECOND, self.rate)

    def _sent(self) -> DataFrame:
        seq_no = col("message_id").bitwiseXOR(self.identity)
        replay_messages = self.topic.read(self.spark).filter(
            seq_no.between(1, self.n_total)
        )
        return replay_messages.select(seq_no.alias("number"), "message_key")

    def _unsent(self) -> DataFrame:
        sent_df = self._sent()
        n_sent, max_seq_no = sent_df.agg(
            count_distinct("number"), F.max("number")
        ).first()
        if n_sent == (max_seq_no or 0):
            return self.numbered.filter(col("number") > n_sent)
        # A partially failed write left gaps in the sequence.
        return self.numbered.join(sent_df, "number", "left_anti").orderBy("number")

    def _send_when_due(self, messages: DataFrame, last_offset: int) -> None:
        # Messages are spooled in offset order, so each batch skips files outside its range.
        pending_df = spool(messages)
        (first_offset,) = pending_df.agg(F.min("shard_offset")).first()
        if first_offset is None:
            return
        start_time = time.monotonic()
        for low in range(first_offset, last_offset + 1, self.rate):
            high = min(low + self.rate - 1, last_offset)
            time.sleep(
                max(
                    0.0,
                    start_time + (high - first_offset) / self.rate - time.monotonic(),
                )
            )
            self.topic.publish(
                pending_df.filter(col("shard_offset").between(low, high))
            )
            for n_sent in range(
                -(-low // PROGRESS_LOG_INTERVAL) * PROGRESS_LOG_INTERVAL,
                high + 1,
                PROGRESS_LOG_INTERVAL,
            ):
                log.info("Sent %d/%d", n_sent, self.n_total)
