"""Base classes for streaming jobs: query startup, checkpointing and incremental table updates.

Every job includes late-arriving rows, so its state cannot simply expire. State that is no larger
than the result lives in Spark's state store (:class:`RunningAggregate`). State that grows with
message volume lives in a time-partitioned journal on shared storage (:class:`JournalledTable`).
"""

from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from flowgauge.functions.times import interval_start
from flowgauge.reporting import log
from flowgauge.session import run_concurrently
from flowgauge.settings import INTERVAL_SECONDS, require
from flowgauge.sinks.journal import Journal
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.sources.topics import Topic
from flowgauge.storage import cached

_IDLE_MESSAGE = "No new messages"


def arrival_window(seconds: int) -> Column:
    """Return a tumbling ``window`` over ``received_at`` for grouping a stream."""
    return window("received_at", f"{seconds} seconds")


def with_window_start(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the ``window`` column with its start timestamp."""
    return df.withColumn(output_col, col("window.start")).drop("window")


def arrival_interval(seconds: int) -> Column:
    """Return the start of each message's arrival interval, aliased as ``time``."""
    return interval_start(unix_seconds("received_at"), seconds).alias("time")


class StreamJob(ABC):
    """Base class for jobs that consume a topic and write tables and checkpoints under ``output``.

    A new job with the same output directory and settings resumes from the last checkpoint.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        require(output=output)
        self.spark = spark
        self.output = output
        self.state_folder = f"{output}/state/{self.name}"

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from :meth:`prepare`. Spark retries the same batch on failure."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Read the job's current results from its output tables."""

    def start(
        self, topic: Topic, every_seconds: int | None = INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or ``availableNow`` if given ``None``."""
        trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        return (
            self.prepare(topic.stream(self.spark))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.state_folder}/progress")
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, topic: Topic) -> Self:
        """Process the topic's backlog, then stop."""
        query = self.start(topic, every_seconds=None)
        query.awaitTermination()
        if not any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        ):
            log.info(_IDLE_MESSAGE)
        return self

    def follow(self, topic: Topic, every_seconds: int = INTERVAL_SECONDS) -> Self:
        """Process messages as they arrive until the query is stopped, logging when it is idle."""
        query = self.start(topic, every_seconds)
        while not query.awaitTermination(every_seconds):
            if query.lastProgress and not query.status["isDataAvailable"]:
                log.info(_IDLE_MESSAGE)
        return self


class RunningAggregate(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table after each batch.

    The rows hold totals rather than increments, so batch retries are idempotent.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(spark, spec, output)

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate a streaming or static DataFrame of messages into output rows."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return self.aggregate(messages)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def results(self) -> DataFrame:
        return self.table.read()


class JournalledTable(StreamJob):
    """Appends a summary of each batch to a journal and recomputes the affected output rows.

    The first key column is a timestamp. Each row depends on the journal entries from that
    timestamp through ``reach_seconds`` after it. ``entries`` is the journal's schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        spec: TableSpec,
        entries: str,
        reach_seconds: int = 0,
    ) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(spark, spec, output)
        self.journal = Journal(spark, f"{self.state_folder}/journal", entries, "time")
        self.reach_seconds = reach_seconds

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate a batch into journal entries at the coarsest grain the result allows."""

    @abstractmethod
    def rebuild(self, entries: DataFrame) -> DataFrame:
        """Recompute output rows from the given journal entries."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.summarise(batch_df)) as new_entries:
            batch_span = self.journal.span_of(new_entries)
            if batch_span is None:
                return
            affected_span = batch_span.widen(before=self.reach_seconds)
            existing_df = self.journal.read(
                affected_span.widen(after=self.reach_seconds), batch_id
            )
            rebuilt_df = self.rebuild(
                existing_df.drop("batch").unionByName(new_entries)
            )
            updates = rebuilt_df.filter(
                affected_span.holds(col(self.table.spec.key[0]))
            )
            run_concurrently(
                self.spark,
                lambda: self.journal.append(new_entries, batch_id, batch_span),
                lambda: self.table.upsert(updates),
            )

    def results(self) -> DataFrame:
        return self.table.read()
