"""Streaming jobs that classify messages with a saved model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    greatest,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from flowgauge.functions.flows import tunnel_label
from flowgauge.functions.numbers import percentage
from flowgauge.functions.times import MINUTE, interval_start
from flowgauge.ml.examples import is_usable, labelled_messages, usable_messages
from flowgauge.ml.models import LinearModel, load_model, read_model_table, row_margin
from flowgauge.operators.spans import span_of
from flowgauge.operators.stats import total
from flowgauge.reporting import log_rows
from flowgauge.settings import INTERVAL_SECONDS, require_positive
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.sources.messages import decode_all
from flowgauge.storage import cached
from flowgauge.streaming.base import (
    JournalledTable,
    RunningAggregate,
    StreamJob,
    arrival_interval,
    arrival_window,
    with_window_start,
)
from flowgauge.streaming.replay import RECORD_LINEAGE_SCHEMA

_PREDICTION_SCHEMA = "label INT, probability DOUBLE, prediction INT"


class IntervalAccuracy(RunningAggregate):
    """Writes and logs prediction counts and accuracy per interval after each batch."""

    name = "interval_accuracy"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: LinearModel,
        interval_seconds: int = INTERVAL_SECONDS,
    ) -> None:
        require_positive(interval_seconds=interval_seconds)
        schema = (
            "time TIMESTAMP, n_scored BIGINT, n_skipped BIGINT, n_correct BIGINT, "
            "accuracy_pct DOUBLE, n_positive BIGINT"
        )
        super().__init__(spark, output, TableSpec(self.name, schema, ("time",)))
        self.model = model
        self.interval_seconds = interval_seconds

    def aggregate(self, messages: DataFrame) -> DataFrame:
        label = col("label")
        prediction = col("prediction")
        counts = (
            labelled_messages(messages)
            .withColumn("prediction", when(is_usable(), self.model.prediction()))
            .groupBy(arrival_window(self.interval_seconds))
            .agg(
                count(prediction).alias("n_scored"),
                count_if(prediction.isNull()).alias("n_skipped"),
                count_if(prediction == label).alias("n_correct"),
                total(when(prediction.isNotNull(), label)).alias("n_positive"),
            )
        )
        accuracy = percentage(col("n_correct"), col("n_scored"))
        return with_window_start(counts, "time").withColumn("accuracy_pct", accuracy)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.table.upsert(batch_df)
        log_rows(upserted_df.select("time", "n_scored", "accuracy_pct").orderBy("time"))

    def results(self) -> DataFrame:
        return self.table.read().drop("n_positive")

    def under_frequency_index(self) -> DataFrame:
        """Return the accuracy each interval would report if it indexed its labels by frequency.

        The majority label would get index 0. If that is the tunnelled class, every correct
        prediction would count as incorrect, which is why scoring uses a fixed label encoding.
        """
        n_scored = col("n_scored")
        n_correct = col("n_correct")
        labels_swapped = 2 * col("n_positive") > n_scored
        n_matching = when(labels_swapped, n_scored - n_correct).otherwise(n_correct)
        return (
            self.table.read()
            .filter(n_scored > 0)
            .select(
                "time",
                n_scored,
                labels_swapped.cast("int").alias("first_label"),
                percentage(n_matching, n_scored).alias("indexed_accuracy_pct"),
                "accuracy_pct",
            )
        )


def get_effective_versions(
    models: DataFrame, start_epoch: int, end_epoch: int
) -> DataFrame:
    """Return the model versions in effect between two epoch seconds, exploded by minute ``time``.

    A version is effective from ``saved_at`` until ``replaced_at``. Of the versions saved before
    the range, only the latest is read.
    """
    start, end = (
        timestamp_seconds(lit(epoch)) for epoch in (start_epoch, end_epoch + 1)
    )
    saved_at = col("saved_at")
    sort_cols = ["saved_at", "model_id"]
    initial_version = (
        models.filter(saved_at <= start).orderBy(sort_cols, ascending=False).limit(1)
    )
    versions = initial_version.union(
        models.filter((saved_at > start) & (saved_at < end))
    )
    # A single-partition window is fine: the version count grows with time, not message volume.
    next_saved_at = lead(saved_at).over(
        Window.partitionBy(saved_at < end).orderBy(sort_cols)
    )
    bounds = greatest(saved_at, start), col("replaced_at")
    first_minute, last_minute = (
        interval_start(unix_seconds(bound), MINUTE) for bound in bounds
    )
    minutes = sequence(
        unix_seconds(first_minute), unix_seconds(last_minute), lit(MINUTE)
    )
    return (
        versions.withColumn("replaced_at", coalesce(next_saved_at, end))
        .withColumn("time", explode(minutes))
        .withColumn("time", timestamp_seconds("time"))
    )


class VersionAccuracy(JournalledTable):
    """Tracks accuracy per model version and minute using a point-in-time join to the model table.

    The model table is reloaded for every batch, so new versions take effect without a restart.
    Each message is scored by the version in effect at its arrival time, not its processing time.
    """

    name = "version_accuracy"

    def __init__(self, spark: SparkSession, output: str, model_location: str) -> None:
        count_ddl = "n_scored BIGINT, n_correct BIGINT"
        schema = f"model_id BIGINT, minute_start TIMESTAMP, {count_ddl}"
        spec = TableSpec(self.name, schema, ("minute_start", "model_id"))
        super().__init__(
            spark, output, spec, entries=f"model_id BIGINT, time TIMESTAMP, {count_ddl}"
        )
        self.model_location = model_location

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Fail fast if no model exists, since the job would otherwise skip every message.
        load_model(self.spark, self.model_location)
        return usable_messages(messages).select("received_at", "label", "features")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super().process(batch_df, batch_id)

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        received_epoch = unix_seconds("received_at")
        min_epoch, max_epoch = batch_df.agg(
            F.min(received_epoch), F.max(received_epoch)
        ).first()
        models = read_model_table(self.spark, self.model_location)
        versions = get_effective_versions(models, min_epoch or 0, max_epoch or 0)
        is_correct = (row_margin() > 0).cast("int") == col("label")
        return (
            batch_df.select("*", arrival_interval(MINUTE))
            .join(versions, "time")
            .filter("received_at >= saved_at AND received_at < replaced_at")
            .groupBy("model_id", "time")
            .agg(count("*").alias("n_scored"), count_if(is_correct).alias("n_correct"))
        )

    def rebuild(self, entries: DataFrame) -> DataFrame:
        grouped = entries.groupBy("model_id", col("time").alias("minute_start"))
        return grouped.agg(
            *(F.sum(name).alias(name) for name in ("n_scored", "n_correct"))
        )

    def results(self) -> DataFrame:
        window = Window.partitionBy("model_id").orderBy("minute_start")
        accuracy = percentage(
            F.sum("n_correct").over(window), F.sum("n_scored").over(window)
        )
        return self.table.read().withColumn("running_accuracy_pct", accuracy)


class Predictions(StreamJob):
    """Writes exactly one row per usable ``message_id`` to the ``predictions`` table."""

    name = "predictions"

    def __init__(self, spark: SparkSession, output: str, model: LinearModel) -> None:
        super().__init__(spark, output)
        self.model = model
        schema = f"message_id BIGINT, received_at TIMESTAMP, {_PREDICTION_SCHEMA}"
        spec = TableSpec(self.name, schema, ("received_at", "message_id"))
        self.table = KeyedTable(spark, spec, output)

    def prepare(self, messages: DataFrame) -> DataFrame:
        scored_df = self.model.score(usable_messages(messages))
        return scored_df.select(
            "message_id", "received_at", "label", "probability", "prediction"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Duplicates share a timestamp, so deduplicate against this batch's time span only.
            if batch_span := span_of(batch_df, "received_at", MINUTE):
                existing_df = self.table.read(batch_span.holds(col("received_at")))
                self.table.upsert(batch_df.join(existing_df, "message_id", "left_anti"))

    def results(self) -> DataFrame:
        return self.table.read()


class RecordPredictions(StreamJob):
    """Writes one row per replayed record to ``record_predictions``, with source file lineage.

    Unusable records get a null probability and prediction. The prediction count and accuracy are
    logged after each batch.
    """

    name = "record_predictions"

    def __init__(self, spark: SparkSession, output: str, model: LinearModel) -> None:
        super().__init__(spark, output)
        self.model = model
        schema = f"{RECORD_LINEAGE_SCHEMA}, message_id BIGINT, {_PREDICTION_SCHEMA}"
        self.table = KeyedTable(
            spark, TableSpec(self.name, schema, ("message_id",)), output
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = decode_all(messages, "features", "label1").filter("decoded")
        return records.withColumn(
            "origin", from_json("message_key", RECORD_LINEAGE_SCHEMA)
        ).select(
            "origin.*",
            "message_id",
            tunnel_label().alias("label"),
            when(is_usable(), self.model.probability()).alias("probability"),
            when(is_usable(), self.model.prediction()).alias("prediction"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        n_scored = count("prediction")
        n_correct = count_if(expr("prediction = label"))
        metrics = n_scored.alias("n_scored"), percentage(n_correct, n_scored).alias(
            "accuracy_pct"
        )
        log_rows(self.table.upsert(batch_df).agg(*metrics))

    def results(self) -> DataFrame:
        return self.table.read()
