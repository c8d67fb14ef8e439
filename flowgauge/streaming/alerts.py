"""Alerts on streaks: runs of consecutive messages from one source that the classifier flags.

A streak or streak segment is a struct of ``n_messages``, ``ended_at`` and ``opening``, which holds
the timestamps and IDs of the leading messages needed to raise an alert. Null is an empty streak.
A *cell* is a one-second ``time`` bucket for one source, so even the busiest source has few cells.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from flowgauge.ml.examples import usable_messages
from flowgauge.ml.models import LinearModel
from flowgauge.operators.joins import build_pushdown_filter
from flowgauge.operators.spans import TimeRangeSet
from flowgauge.reporting import log_rows
from flowgauge.session import run_concurrently
from flowgauge.sinks.journal import Journal
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.storage import cached
from flowgauge.streaming.base import StreamJob, arrival_interval

_PREDICTIONS_SCHEMA = "message_id BIGINT, received_at TIMESTAMP, src_ip STRING, flagged BOOLEAN, time TIMESTAMP"
_STREAK_TYPE = (
    "STRUCT<n_messages: BIGINT, ended_at: TIMESTAMP, "
    "opening: ARRAY<STRUCT<received_at: TIMESTAMP, message_id: BIGINT>>>"
)
ALERTS = TableSpec(
    "tunnel_alerts",
    "first_message_id BIGINT, src_ip STRING, started_at TIMESTAMP, raised_at TIMESTAMP, "
    "ended_at TIMESTAMP, n_messages BIGINT",
    key=("started_at", "first_message_id"),
)
_CELLS = TableSpec(
    "cells",
    f"time TIMESTAMP, src_ip STRING, before {_STREAK_TYPE}, "
    f"cut STRUCT<head: {_STREAK_TYPE}, whole: ARRAY<{_STREAK_TYPE}>, tail: {_STREAK_TYPE}>",
    key=("time", "src_ip"),
)
# Each source has an empty sentinel cell in the year 9999, whose `before` holds its open streak.
_MAX_EPOCH_SECONDS = 253_370_764_800


def _build_streak(
    n_messages: Column, ended_at: Column, first_messages: Column
) -> Column:
    return struct(n_messages, ended_at, first_messages).cast(_STREAK_TYPE)


def split_cells_into_streaks(predictions: DataFrame, min_length: int) -> DataFrame:
    """Split each cell that has an ``is_new`` prediction into segments at its unflagged messages.

    In the resulting ``cut``, ``head`` is the segment before the first unflagged message and ``tail``
    the one after the last, each null if absent. ``whole`` holds the segments in between that have
    at least ``min_length`` messages.
    """
    cell_key = ["src_ip", "time"]
    sort_key = ["received_at", "message_id"]
    flagged = col("flagged")
    n_breaks = col("n_breaks")
    segment_window = Window.partitionBy(*cell_key, n_breaks).orderBy(sort_key)
    first_messages = collect_list(
        when(flagged & (col("place") <= min_length), struct(sort_key))
    )
    segment = _build_streak(
        count_if(flagged), F.max(when(flagged, col("received_at"))), first_messages
    )
    segments = (
        predictions.repartition(*cell_key)
        .groupBy(*cell_key, *sort_key, flagged)
        .agg(bool_or("is_new").alias("is_new"))
        .withColumn(
            "n_breaks",
            count_if(~flagged).over(Window.partitionBy(cell_key).orderBy(sort_key)),
        )
        .withColumn("place", count_if(flagged).over(segment_window))
        .groupBy(*cell_key, n_breaks)
        .agg(segment.alias("piece"), bool_or("is_new").alias("is_new"))
        .withColumn(
            "is_last", n_breaks == F.max(n_breaks).over(Window.partitionBy(cell_key))
        )
    )
    role = when(n_breaks == 0, "head").when(col("is_last"), "tail")
    role = role.when(col("piece.n_messages") >= min_length, "whole")

    def select_segment(role_name: str) -> Column:
        sorted_segment = col("piece").withField("opening", sort_array("piece.opening"))
        return when(role == role_name, sorted_segment)

    cell_segments = struct(
        F.max(select_segment("head")).alias("head"),
        sort_array(collect_list(select_segment("whole"))).alias("whole"),
        F.max(select_segment("tail")).alias("tail"),
    )
    cells = segments.groupBy(cell_key).agg(
        cell_segments.alias("cut"), bool_or("is_new").alias("is_new")
    )
    return cells.filter("is_new").drop("is_new")


def _get_affected_cells(updated_cells: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Return each source's cells from its earliest update onward, with their ``stored`` state.

    ``seed`` is the streak open before these cells, taken from the earliest stored one.
    """
    source_window = Window.partitionBy("src_ip")
    sentinel = expr(
        f"struct(timestamp_seconds({_MAX_EPOCH_SECONDS}) AS time, NULL AS cut)"
    )
    first_stored = F.min(when(isnotnull("stored"), struct("time", "stored.before")))
    state_df = stored_cells.select(
        "src_ip", "time", struct("before", "cut").alias("stored")
    )
    return (
        updated_cells.select("src_ip", inline(array(struct("time", "cut"), sentinel)))
        .unionByName(state_df, allowMissingColumns=True)
        .repartition("src_ip")
        .groupBy("src_ip", "time")
        .agg(F.max("cut").alias("cut"), F.max("stored").alias("stored"))
        .withColumn(
            "since", F.min(when(isnotnull("cut"), col("time"))).over(source_window)
        )
        .filter("time >= since")
        .withColumn("cut", coalesce("cut", "stored.cut"))
        .withColumn("seed", first_stored.over(source_window)["before"])
    )


def propagate_open_streaks(cells: DataFrame, min_length: int) -> DataFrame:
    """Add ``before``, the streak open at each cell's start. A source's first cell uses ``seed``."""
    source_window = Window.partitionBy("src_ip").orderBy("time")
    streak_window = Window.partitionBy("src_ip", "streak").orderBy("time")
    previous_segment = lag(coalesce("cut.tail", "cut.head")).over(source_window)
    length = col("piece.n_messages")
    total = col("n_messages")
    # Collect only segments that contribute to `opening`, which bounds the list to min_length.
    leading_messages = when(
        (length > 0) & (total - length < min_length), col("piece.opening")
    )
    first_messages = F.slice(
        flatten(collect_list(leading_messages).over(streak_window)), 1, min_length
    )
    return (
        cells.withColumn("piece", coalesce(previous_segment, "seed"))
        .withColumn("restarts", lag("cut.tail").over(source_window).isNotNull())
        .withColumn("streak", count_if("restarts").over(source_window))
        .withColumn("n_messages", coalesce(F.sum(length).over(streak_window), lit(0)))
        .withColumn(
            "before",
            _build_streak(
                total, F.max("piece.ended_at").over(streak_window), first_messages
            ),
        )
        .select(*cells.columns, "before")
    )


def _build_alerts(
    cells: DataFrame, open_streak: Column, segments: Column, min_length: int
) -> DataFrame:
    """Build an ``alert`` for each streak of at least ``min_length`` that ends in these cells."""
    head = segments["head"]
    extended_streak = _build_streak(
        open_streak["n_messages"] + head["n_messages"],
        head["ended_at"],
        concat(open_streak["opening"], head["opening"]),
    )
    closes_streak = segments["tail"].isNotNull() | (
        unix_seconds("time") == _MAX_EPOCH_SECONDS
    )
    first_streak = array(when(head.isNull(), open_streak).otherwise(extended_streak))
    streaks = cells.filter(closes_streak).select(
        "src_ip",
        inline(coalesce(concat(first_streak, segments["whole"]), first_streak)),
    )
    first_messages = col("opening")
    alert = struct(
        first_messages[0]["message_id"].alias("first_message_id"),
        "src_ip",
        first_messages[0]["received_at"].alias("started_at"),
        first_messages[min_length - 1]["received_at"].alias("raised_at"),
        "ended_at",
        "n_messages",
    )
    return streaks.filter(col("n_messages") >= min_length).select(alert.alias("alert"))


def _diff_alerts(cells: DataFrame, min_length: int) -> DataFrame:
    """Return the alerts that are new, changed or withdrawn relative to the ``stored`` state."""
    old_alerts = _build_alerts(
        cells, col("stored.before"), col("stored.cut"), min_length
    ).toDF("old")
    new_alerts = _build_alerts(cells, col("before"), col("cut"), min_length).toDF("new")
    return (
        old_alerts.unionByName(new_alerts, allowMissingColumns=True)
        .groupBy(coalesce("new", "old")["first_message_id"])
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .withColumn("alert", coalesce("new", "old"))
        .selectExpr("alert.*", "new IS NULL AS withdrawn", "old IS NULL AS is_new")
    )


class TunnelAlerts(StreamJob):
    """Maintains the ``tunnel_alerts`` table and logs each alert that is raised or withdrawn.

    A late message can extend or break a streak, so the job retains every prediction and each batch
    recomputes the cells it adds to. Each cell stores the streak open at its start, so no data older
    than the batch is read, regardless of when a streak began.
    """

    name = "tunnel_alerts"

    def __init__(
        self, spark: SparkSession, output: str, model: LinearModel, min_length: int = 3
    ) -> None:
        super().__init__(spark, output)
        self.model = model
        self.min_length = min_length
        self.table = KeyedTable(spark, ALERTS, output)
        self.cells = KeyedTable(spark, _CELLS, self.state_folder)
        self.verdicts = Journal(
            spark, f"{self.state_folder}/verdicts", _PREDICTIONS_SCHEMA, "time"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        flagged = (self.model.prediction() == 1).alias("flagged")
        valid_df = usable_messages(messages, "src_ip").dropna(subset="src_ip")
        return valid_df.select(
            "message_id", "received_at", "src_ip", flagged, arrival_interval(1)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if time_ranges := self.verdicts.span_of(batch):
                run_concurrently(
                    self.spark,
                    lambda: self.verdicts.append(batch, batch_id, time_ranges),
                    lambda: self._store(
                        self._changed_cells(batch, batch_id, time_ranges)
                    ),
                )

    def results(self) -> DataFrame:
        """Return the alerts as of the last batch, including those for open streaks."""
        return self.table.read()

    def _changed_cells(
        self, batch: DataFrame, batch_id: int, time_ranges: TimeRangeSet
    ) -> DataFrame:
        history_df = self.verdicts.read(time_ranges, before_batch=batch_id)
        predictions = history_df.unionByName(batch, allowMissingColumns=True)
        updated_cells = split_cells_into_streaks(
            predictions.withColumn("is_new", isnull("batch")), self.min_length
        )
        is_recent = col("time") >= timestamp_seconds(lit(time_ranges.start))
        stored_cells = self.cells.read(
            is_recent & build_pushdown_filter(batch, "src_ip")
        )
        recomputed_cells = propagate_open_streaks(
            _get_affected_cells(updated_cells, stored_cells), self.min_length
        )
        return recomputed_cells.filter("NOT stored <=> struct(before, cut)").drop(
            "since", "seed"
        )

    def _store(self, changed_cells: DataFrame) -> None:
        with cached(changed_cells) as cells:
            changes = _diff_alerts(cells, self.min_length)
            alerts_to_log = (
                changes.filter("is_new OR withdrawn")
                .drop("is_new")
                .orderBy("raised_at")
            )
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(changes),
                lambda: log_rows(alerts_to_log, "Alert: "),
            )
            # Commit state last: until then a retry computes the same changes, and afterwards none.
            self.cells.upsert(cells)
