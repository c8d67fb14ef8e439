"""Batch maintenance of the ``ip_tracker`` table: write log replay and interval backfills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds

from flowgauge.functions.times import HOUR, interval_start
from flowgauge.operators.spans import span_of
from flowgauge.operators.stats import PACKET_STATS, STATS
from flowgauge.operators.topk import get_latest_per_key
from flowgauge.settings import INTERVAL_SECONDS
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.storage import checkpoint
from flowgauge.streaming.monitor import build_tracker_rows


def apply_writes(table: KeyedTable, writes: DataFrame) -> None:
    """Upsert a batch of the write log; the latest write per timestamp replaces the entire row.

    Batches must be applied in log order. Reapplying the latest batch is idempotent.
    """
    renames = {"written_at": "time", **dict(zip(PACKET_STATS, STATS))}
    table.upsert(
        get_latest_per_key(writes.withColumnsRenamed(renames), ["time"], "write_id")
    )


def backfill(
    table: KeyedTable,
    messages: DataFrame,
    address: str,
    interval_seconds: int = INTERVAL_SECONDS,
) -> DataFrame:
    """Recompute the intervals covered by retained messages, and return the recomputed rows.

    Each row replaces all stored rows in its interval, since wall-clock timestamps are not aligned
    to interval starts. Other rows are unchanged, and reruns are idempotent.
    """
    recomputed_df = checkpoint(build_tracker_rows(messages, address, interval_seconds))
    if time_span := span_of(recomputed_df, "time", HOUR):
        tombstones_df = (
            table.read(time_span.widen(after=interval_seconds).holds(col("time")))
            .withColumn(
                "interval", interval_start(unix_seconds("time"), interval_seconds)
            )
            .join(
                recomputed_df.select(col("time").alias("interval")),
                "interval",
                "left_semi",
            )
            .withColumn("withdrawn", lit(True))
        )
        table.upsert(recomputed_df.unionByName(tombstones_df, allowMissingColumns=True))
    return recomputed_df
