"""Bulk address reports, where each request has its own address, traffic type and date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, when

from flowgauge.functions.flows import flow_epoch, forward_packets
from flowgauge.functions.numbers import floor_div
from flowgauge.functions.times import DAY, midnight_epoch
from flowgauge.operators.projection import with_columns_no_pushdown
from flowgauge.operators.ranges import compute_range_stats
from flowgauge.operators.stats import PACKET_STATS
from flowgauge.storage import checkpoint

_JOIN_KEYS = ["src_ip", "label2"]


def with_date_bounds(requests_df: DataFrame) -> DataFrame:
    """Add ``start_epoch``, ``end_epoch`` and a ``status``: ok, reversed or bad_date."""
    start = col("start_epoch")
    end = col("end_epoch")
    status = (
        when(start <= end, "ok").when(start > end, "reversed").otherwise("bad_date")
    )
    return with_columns_no_pushdown(
        requests_df,
        start_epoch=midnight_epoch(col("start_date")),
        end_epoch=midnight_epoch(col("end_date")),
    ).withColumn("status", status)


def _epoch_to_range_position(epoch: Column) -> Column:
    """Map epoch seconds to two buckets per day: midnight (an inclusive range end) and the rest."""
    day = floor_div(floor(epoch), DAY)
    return 2 * day + (epoch > day * DAY).cast("int")


def compute_request_stats(requests_df: DataFrame, flows_df: DataFrame) -> DataFrame:
    """Compute flow counts and packet stats per request. Invalid or reversed dates match no flows.

    Flows are pre-aggregated by day and requests are deduplicated before the join, so the cost of a
    hot address is bounded by its number of days and distinct ranges.
    """
    parsed_requests_df = with_date_bounds(requests_df).select(
        "request_id",
        (col("status") != "bad_date").alias("dates_ok"),
        col("ip_address").alias("src_ip"),
        col("traffic_type").alias("label2"),
        _epoch_to_range_position(col("start_epoch")).alias("low"),
        _epoch_to_range_position(col("end_epoch")).alias("high"),
    )
    ranges_df = parsed_requests_df.filter("low <= high").select(
        *_JOIN_KEYS, "low", "high"
    )
    bounds_df = ranges_df.agg(
        F.min("low"), F.max("high"), F.max(col("high") - col("low") + 1)
    )
    min_position, max_position, max_length = (value or 0 for value in bounds_df.first())

    points_df = (
        with_columns_no_pushdown(flows_df, epoch=flow_epoch())
        .filter(col("epoch").between(min_position // 2 * DAY, max_position // 2 * DAY))
        .withColumns(
            {
                "position": _epoch_to_range_position(col("epoch")),
                "packets": forward_packets(),
            }
        )
    )
    # Checkpoint the stats so AQE can split join partitions skewed by heavily duplicated requests.
    stats_df = checkpoint(
        compute_range_stats(points_df, ranges_df.distinct(), _JOIN_KEYS, max_length)
    )
    return parsed_requests_df.join(
        stats_df, [*_JOIN_KEYS, "low", "high"], "left"
    ).select(
        "request_id",
        "dates_ok",
        coalesce("n_flows", lit(0)).alias("n_flows"),
        *PACKET_STATS
    )
