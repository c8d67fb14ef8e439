"""Per-source packet count reports: percentiles, outliers and bursts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from flowgauge.functions.flows import forward_packets
from flowgauge.functions.times import HOUR, MINUTE
from flowgauge.operators.joins import skew_join_with_summary
from flowgauge.operators.ordered import (
    RunningAggregateSpec,
    add_present,
    running_max,
    running_sum,
    with_running_aggregates,
    with_running_aggregates_by_slice,
)
from flowgauge.operators.projection import with_columns_no_pushdown
from flowgauge.operators.stats import build_partial_stats_aggs
from flowgauge.reports.traffic import filter_valid_time_flows

_MAX_SLICED_SOURCES = 20_000


def _filter_flows_with_packets(flows_df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(flows_df, packets=forward_packets()).filter(
        col("packets").isNotNull()
    )


def compute_exact_percentiles(
    flows_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of packet counts per source."""
    histogram_df = (
        _filter_flows_with_packets(flows_df)
        .groupBy("src_ip", "packets")
        .agg(count("*").alias("n"))
    )
    cumulative_df = with_running_aggregates(
        histogram_df,
        partition_by=["src_ip"],
        order_by=["packets"],
        up_to=running_sum("n"),
        from_here=running_sum("n", backward=True),
    )
    n_values = col("up_to") + col("from_here") - col("n")

    def build_percentile_agg(percentile: int) -> Column:
        meets_rank = 100 * col("up_to") >= percentile * n_values
        return F.min(when(meets_rank, col("packets"))).alias(f"p{percentile}")

    return cumulative_df.groupBy("src_ip").agg(
        F.sum("n").alias("n_values"), *map(build_percentile_agg, percentiles)
    )


def find_outlier_flows(flows_df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return flows whose packet count z-score, computed per source, exceeds ``threshold``."""

    def z_score(col_name: str) -> Column:
        return try_divide(col(col_name) - col("avg_packets"), col("std_packets"))

    packets_df = _filter_flows_with_packets(flows_df.dropna(subset="src_ip")).select(
        "flow_id", "src_ip", "packets"
    )
    source_stats_df = packets_df.groupBy("src_ip").agg(*build_partial_stats_aggs())
    # The first filter is pushed down to the source statistics. The second rounds the z-score so
    # floating-point error cannot flag a flow that is exactly at the threshold.
    return (
        skew_join_with_summary(packets_df, source_stats_df, "src_ip", size="n_flows")
        .filter(z_score("max_packets") > threshold)
        .withColumn("z_score", z_score("packets"))
        .filter(F.round("z_score", 6) > threshold)
        .select("flow_id", "src_ip", "packets", "avg_packets", "std_packets", "z_score")
    )


def _build_partial_window_aggs(
    condition: Column, prefix: str, backward: bool
) -> dict[str, RunningAggregateSpec]:
    packets = when(condition, col("packets"))
    return {
        f"{prefix}_flows": running_sum(condition.cast("int"), backward=backward),
        f"{prefix}_measured": running_sum(
            packets.isNotNull().cast("int"), backward=backward
        ),
        f"{prefix}_sum": running_sum(packets, backward=backward),
        f"{prefix}_max": running_max(packets, backward=backward),
    }


def compute_trailing_stats(
    flows_df: DataFrame, window_seconds: int = HOUR, sliced_from: int = 10_000
) -> DataFrame:
    """For each flow, compute its source's flow and packet stats over an inclusive trailing window.

    Time is bucketed into blocks of ``window_seconds``, so each window is a prefix (head) of the
    current block plus a suffix (tail) of the previous one. Aligning the blocks by offset turns
    these into forward and backward running aggregates, which run in linear time and can be split
    across tasks. A sliding window frame would take quadratic time and one task per source.

    Only the top sources with at least ``sliced_from`` flows are further sliced by minute. For the
    long tail, slicing would produce as many partial aggregates as flows. Results are unaffected.
    """
    candidates_df = (
        flows_df.groupBy("src_ip").count().filter(col("count") >= sliced_from)
    )
    hot_keys_df = candidates_df.orderBy(desc("count"), "src_ip").limit(
        _MAX_SLICED_SOURCES
    )
    offset = col("epoch") % window_seconds
    is_current_block = col("in_own_block")
    block_start = (
        col("epoch") - offset + when(is_current_block, 0).otherwise(window_seconds)
    )
    exploded_df = (
        filter_valid_time_flows(flows_df.dropna(subset="src_ip"))
        .withColumn("packets", forward_packets())
        .withColumn("in_own_block", explode(lit([True, False])))
        .withColumns({"block": block_start.cast("long"), "offset": offset})
        .select("flow_id", "src_ip", "packets", "in_own_block", "block", "offset")
        .join(broadcast(hot_keys_df), "src_ip", "left")
    )
    running_stats_df = with_running_aggregates_by_slice(
        exploded_df,
        partition_by=["src_ip", "block"],
        slice_by=when(isnotnull("count"), floor(col("offset") / MINUTE)),
        order_by=["offset"],
        **_build_partial_window_aggs(is_current_block, "head", backward=False),
        **_build_partial_window_aggs(~is_current_block, "tail", backward=True),
    )

    def sum_partials(metric: str) -> Column:
        return add_present(col(f"head_{metric}"), col(f"tail_{metric}"))

    return running_stats_df.filter(is_current_block).select(
        "flow_id",
        "src_ip",
        sum_partials("flows").alias("n_flows"),
        try_divide(sum_partials("sum"), sum_partials("measured")).alias("avg_packets"),
        greatest("head_max", "tail_max").alias("max_packets"),
    )
