"""Max, min, mean and population standard deviation, in one pass or from partial aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

STATS = ("max", "min", "avg", "std")
PACKET_STATS = tuple(f"{name}_packets" for name in STATS)
PACKET_STATS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in PACKET_STATS)
PARTIAL_STATS_SCHEMA = f"n_flows BIGINT, n_measured BIGINT, {PACKET_STATS_SCHEMA}"


def stable_stddev(value: Column | str, stddev_func: Callable = stddev_pop) -> Column:
    """Return a stddev that is exactly 0 for constant input; merging partitions can leave 1e-17."""
    is_constant = stddev_func(value).isNotNull() & (F.max(value) == F.min(value))
    return when(is_constant, 0.0).otherwise(stddev_func(value))


def build_stats_aggs(value: Column | str, suffix: str = "packets") -> list[Column]:
    """Build aggregates ``max_<suffix>``, ``min_<suffix>``, ``avg_<suffix>`` and ``std_<suffix>``."""
    aggregates = (F.max(value), F.min(value), avg(value), stable_stddev(value))
    return [column.alias(f"{name}_{suffix}") for name, column in zip(STATS, aggregates)]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def build_partial_stats_aggs(packets: Column | str = "packets") -> list[Column]:
    """Build aggregates for the packet statistics and the two counts needed to merge them."""
    return [
        count("*").alias("n_flows"),
        count(packets).alias("n_measured"),
        *build_stats_aggs(packets),
    ]


def merge_stats(
    partials_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates from :func:`build_partial_stats_aggs` into statistics per key.

    The total variance is the within-group variance plus the between-group variance. Using
    deviations from the overall mean avoids the catastrophic cancellation of raw sums of squares.
    ``extra_aggs`` are additional aggregates. The window and the aggregation share one shuffle;
    each key should have a modest number of partial rows.
    """
    weight = col("n_measured")
    mean = col("avg_packets")
    key_window = Window.partitionBy(*keys)
    overall_mean = try_divide(
        F.sum(weight * mean).over(key_window), F.sum(weight).over(key_window)
    )
    squared_deviations = weight * (
        col("std_packets") ** 2 + (mean - col("overall_mean")) ** 2
    )
    stddev = sqrt(try_divide(F.sum(squared_deviations), F.sum(weight)))
    max_packets = F.max("max_packets")
    min_packets = F.min("min_packets")
    return (
        partials_df.withColumn("overall_mean", overall_mean)
        .groupBy(*keys)
        .agg(
            F.sum("n_flows").alias("n_flows"),
            F.sum(weight).alias("n_measured"),
            max_packets.alias("max_packets"),
            min_packets.alias("min_packets"),
            F.max("overall_mean").alias("avg_packets"),
            when(max_packets == min_packets, 0.0)
            .otherwise(stddev)
            .alias("std_packets"),
            *extra_aggs,
        )
    )
