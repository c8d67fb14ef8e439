"""Archive the live stream as a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, transform, unix_seconds, when

from flowgauge.functions.numbers import all_finite, finite
from flowgauge.functions.times import utc_day
from flowgauge.operators.projection import array_to_columns
from flowgauge.schema import FEATURES, FLOAT_FEATURES_SCHEMA
from flowgauge.sources.messages import decode_all
from flowgauge.storage import cached, read_or_empty, replace_partitions
from flowgauge.streaming.base import StreamJob

_METADATA_COLUMNS = ("message_id", "shard_id", "shard_offset", "received_at")
_METADATA_SCHEMA = (
    "message_id BIGINT, shard_id BIGINT, shard_offset BIGINT, received_at TIMESTAMP"
)
_FIELDS_SCHEMA = (
    f"src_ip STRING, dst_ip STRING, flow_time DOUBLE, {FLOAT_FEATURES_SCHEMA}, "
    "label1 STRING, label2 STRING"
)


class MessageArchive(StreamJob):
    """Writes each delivered message to ``decoded_flows`` or quarantines it in ``rejected_messages``.

    Both tables are partitioned by arrival day and batch, so a retry overwrites its own partitions.
    """

    name = "message_archive"

    def prepare(self, messages: DataFrame) -> DataFrame:
        fields = ("src_ip", "dst_ip", "flow_time", "features", "label1", "label2")
        features = col("features")
        cleaned = when(all_finite(features), features).otherwise(
            transform(features, finite)
        )
        rejected_payload = when(~col("decoded"), col("payload"))
        decoded_df = decode_all(messages, *fields)
        return decoded_df.withColumns(
            {"features": cleaned, "payload": rejected_payload}
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        features = array_to_columns("features", FEATURES)
        fields = ("src_ip", "dst_ip", "flow_time", features, "label1", "label2")
        partition_cols = {
            "day": utc_day(unix_seconds("received_at")),
            "batch": lit(batch_id),
        }
        with cached(batch):
            tables = {
                "decoded_flows": batch.filter("decoded").select(
                    *_METADATA_COLUMNS, *fields
                ),
                "rejected_messages": batch.filter("NOT decoded").select(
                    *_METADATA_COLUMNS, "payload"
                ),
            }
            for name, df in tables.items():
                output_df = df.withColumns(partition_cols)
                replace_partitions(output_df, f"{self.output}/{name}", *partition_cols)

    def flows(self) -> DataFrame:
        """Return the decoded messages with their 81 typed fields."""
        return self._read("decoded_flows", _FIELDS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the messages that failed to decode, with shard, offset and raw payload."""
        return self._read("rejected_messages", "payload STRING")

    def results(self) -> DataFrame:
        """Return the union of both tables with a ``status`` of ``decoded`` or ``rejected``."""
        decoded_df = self.flows().withColumn("status", lit("decoded"))
        rejected_df = self.quarantine().withColumn("status", lit("rejected"))
        return decoded_df.unionByName(rejected_df, allowMissingColumns=True)

    def _read(self, name: str, columns: str) -> DataFrame:
        schema = f"{_METADATA_SCHEMA}, {columns}, day DATE, batch BIGINT"
        return read_or_empty(self.spark, f"{self.output}/{name}", schema).drop("batch")
