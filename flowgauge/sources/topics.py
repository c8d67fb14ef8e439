"""A common interface for message topics backed by a Parquet directory or Kafka."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)

from flowgauge.schema import MESSAGES_SCHEMA
from flowgauge.settings import SettingsError, require
from flowgauge.storage import exists, is_file, read_or_empty

_OFFSET_BITS = 48
# By default Spark ignores files a week older than the newest one, which can skip moved-in files.
_UNLIMITED_FILE_AGE = "365000d"


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages in parallel from the executors."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of incoming Parquet files, or by a single file.

    ``max_files_per_batch`` splits a backlog into several micro-batches without skipping files.
    """

    location: str
    columns: str = MESSAGES_SCHEMA
    max_files_per_batch: int = 2_000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""
        path = self.location
        if not exists(spark, path):
            raise SettingsError(
                f"no topic at {path}; create the folder or publish to it first"
            )
        if is_file(spark, path):
            # The file source requires a directory or a glob, so wrap the file name in a glob.
            parent_dir, separator, name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{name}}}"
        reader = spark.readStream.schema(self.columns).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch).parquet(
            path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far."""
        return read_or_empty(spark, self.location, self.columns)

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Files from failed tasks never become visible."""
        messages.write.mode("append").parquet(self.location)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    servers: str
    name: str
    max_messages_per_batch: int = 100_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all existing and future messages."""
        reader = spark.readStream.format("kafka").options(**self._read_options())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages still retained by the brokers."""
        return from_kafka(
            spark.read.format("kafka").options(**self._read_options()).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish at least once: task retries may send duplicates with the same ``message_id``."""
        writer = to_kafka(messages).write.format("kafka").option("topic", self.name)
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with ID and time in headers to keep duplicates identical."""

    def build_header(name: str, value: Column) -> Column:
        encoded = value.cast("string").cast("binary")
        return struct(lit(name).alias("key"), encoded.alias("value"))

    headers = array(
        build_header("message_id", col("message_id")),
        build_header("received_at", unix_micros("received_at")),
    )
    return messages.select(
        col("message_key").alias("key"),
        col("payload").alias("value"),
        headers.alias("headers"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from other producers lack the headers. They fall back to the broker timestamp and a
    negative ID derived from partition and offset, which cannot collide with replay IDs.
    """

    def get_header(name: str) -> Column:
        header = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return header["value"].cast("string").try_cast("bigint")

    shard_id = col("partition").cast("bigint")
    fallback_id = -1 - (shiftleft(shard_id, _OFFSET_BITS) + col("offset"))
    return records.select(
        coalesce(get_header("message_id"), fallback_id).alias("message_id"),
        shard_id.alias("shard_id"),
        col("offset").alias("shard_offset"),
        coalesce(timestamp_micros(get_header("received_at")), "timestamp").alias(
            "received_at"
        ),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def open_topic(uri: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, else a file-based topic."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(uri)
    name = parts.path.strip("/")
    require(kafka_servers=parts.netloc, kafka_topic=name)
    return KafkaTopic(parts.netloc, name)
