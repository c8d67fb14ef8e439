"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from flowgauge.functions.sketches import distinct_estimate, distinct_sketch
from flowgauge.functions.times import utc_day
from flowgauge.reports.traffic import filter_valid_time_flows
from flowgauge.storage import read_or_empty, replace_partitions


def estimate_distinct_destinations(flows_df: DataFrame) -> DataFrame:
    """Return the exact flow count and approximate distinct destination count per source."""
    return flows_df.groupBy("src_ip").agg(
        count("*").alias("n_flows"),
        distinct_estimate(distinct_sketch(col("dst_ip"))).alias("approx_destinations"),
    )


def find_heavy_hitters(flows_df: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the sources that account for at least ``1 / inverse_support`` of all flows.

    A fixed-size frequent-items sketch has no false negatives, regardless of row order. A second
    pass counts only those candidates, so neither pass keeps a counter for every address.
    """
    src_ip = col("src_ip")
    sources_df = flows_df.select(src_ip).dropna()
    (candidates,) = sources_df.freqItems(
        ["src_ip"], support=0.8 / inverse_support
    ).first()
    counts_df = sources_df.groupBy(
        when(src_ip.isin(candidates), src_ip).alias("src_ip")
    ).agg(count("*").alias("approx_flows"))
    summary_df = counts_df.agg(
        collect_list(struct("*")).alias("candidates"),
        F.sum("approx_flows").alias("n_total"),
    )
    return summary_df.select(inline("candidates"), "n_total").filter(
        src_ip.isNotNull() & (col("approx_flows") * inverse_support >= col("n_total"))
    )


def build_daily_source_sketches(flows_df: DataFrame) -> DataFrame:
    """Return the flow count and a mergeable HLL sketch of sources per traffic type and UTC day."""
    return (
        filter_valid_time_flows(flows_df.dropna(subset="src_ip"))
        .groupBy("label2", utc_day(col("epoch")).alias("day"))
        .agg(
            count("*").alias("n_flows"), distinct_sketch(col("src_ip")).alias("sources")
        )
    )


def store_sketches(sketches_df: DataFrame, location: str) -> None:
    """Write daily sketches, overwriting only the day partitions present in the input."""
    replace_partitions(sketches_df, location, "day")


def read_sketches(spark: SparkSession, location: str) -> DataFrame:
    """Read the stored daily sketches."""
    return read_or_empty(
        spark, location, "label2 STRING, n_flows BIGINT, sources BINARY, day DATE"
    )


def estimate_rolling_distinct_sources(
    sketches_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct sources per day and per trailing window, using only daily sketches."""
    is_current_day = col("age") == 0

    def estimate_union(sketch: Column) -> Column:
        return distinct_estimate(hll_union_agg(sketch))

    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("label2", date_add("day", "age").alias("day"))
        .agg(
            F.sum(when(is_current_day, col("n_flows"))).alias("n_flows"),
            estimate_union(when(is_current_day, col("sources"))).alias(
                "approx_day_sources"
            ),
            estimate_union(col("sources")).alias("approx_week_sources"),
        )
        .dropna(subset="n_flows")
    )
