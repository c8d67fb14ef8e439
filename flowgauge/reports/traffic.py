"""Traffic volume aggregates and rankings by source, destination and traffic type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from flowgauge.functions.flows import forward_packets, tunnel_label, valid_flow_epoch
from flowgauge.functions.numbers import percentage
from flowgauge.functions.times import HOUR, interval_start, utc_day
from flowgauge.operators.ordered import running_sum, with_running_aggregates
from flowgauge.operators.projection import with_columns_no_pushdown
from flowgauge.operators.stats import (
    PACKET_STATS,
    merge_stats,
    build_partial_stats_aggs,
    total,
)
from flowgauge.operators.topk import (
    build_top_k_pivot_aggs,
    get_global_top_k,
    get_top_k_per_group,
)
from flowgauge.session import create_local_df

# Rollup levels, from finest to coarsest.
_GRAINS = ["type_label", "type", "label", "all"]


def filter_valid_time_flows(flows_df: DataFrame) -> DataFrame:
    """Return flows with a valid timestamp, adding it in seconds as the ``epoch`` column."""
    return with_columns_no_pushdown(flows_df, epoch=valid_flow_epoch()).filter(
        col("epoch").isNotNull()
    )


def compute_daily_stats(flows_df: DataFrame) -> DataFrame:
    """Compute counts and packet statistics per source, traffic type and UTC day."""
    packets_df = filter_valid_time_flows(flows_df).withColumn(
        "packets", forward_packets()
    )
    day = utc_day(col("epoch")).alias("day")
    return packets_df.groupBy("src_ip", "label2", day).agg(*build_partial_stats_aggs())


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per ``grain``, setting keys outside that grouping set to null."""
    grain = col("grain")
    return df.withColumn("grain", explode(lit(_GRAINS))).withColumns(
        {
            "label2": when(grain.isin("type_label", "type"), col("label2")),
            "label": when(grain.isin("type_label", "label"), col("label")),
        }
    )


def rollup_by_type_and_label(flows_df: DataFrame) -> DataFrame:
    """Roll up flow counts, distinct sources and packet stats by traffic type and tunnel label.

    ``grain`` distinguishes subtotals from null keys. The ``all`` row exists even for empty input.
    Packets and sources are each scanned once, aggregated at the finest grain and then rolled up.
    """
    group_cols = ["grain", "label2", "label"]
    labeled_df = flows_df.withColumns(
        {"label": tunnel_label(), "packets": forward_packets()}
    )
    packet_stats_df = _expand_grouping_sets(
        labeled_df.groupBy("label2", "label").agg(*build_partial_stats_aggs())
    )
    sources_df = _expand_grouping_sets(
        labeled_df.select("label2", "label", "src_ip").distinct()
    )
    source_counts_df = sources_df.groupBy(*group_cols).agg(
        count_distinct("src_ip").alias("n_sources")
    )
    zero_total_df = create_local_df(
        flows_df.sparkSession,
        [("all", 0, 0)],
        "grain STRING, n_flows BIGINT, n_sources BIGINT",
    )
    counts_df = source_counts_df.unionByName(zero_total_df, allowMissingColumns=True)
    partials_df = packet_stats_df.unionByName(counts_df, allowMissingColumns=True)
    merged_df = merge_stats(
        partials_df, group_cols, F.sum("n_sources").alias("n_sources")
    )
    return merged_df.select(*group_cols, "n_flows", "n_sources", *PACKET_STATS)


def rank_sources(flows_df: DataFrame) -> DataFrame:
    """Rank all sources by descending flow count and add the cumulative percentage of flows."""
    counts_df = flows_df.groupBy("src_ip").agg(count("*").alias("n_flows"))
    ranked_df = with_running_aggregates(
        counts_df.withColumn("busiest_first", -col("n_flows")),
        partition_by=[],
        order_by=["busiest_first", "src_ip"],
        position=running_sum(lit(1)),
        so_far=running_sum("n_flows"),
        from_here=running_sum("n_flows", backward=True),
    )
    n_total = col("so_far") + col("from_here") - col("n_flows")
    cumulative_pct = percentage(col("so_far"), n_total).alias("cumulative_pct")
    return ranked_df.select("src_ip", "n_flows", "position", cumulative_pct)


def get_overall_top_sources(flows_df: DataFrame) -> DataFrame:
    """Return the top three sources by flow count in one row, padded if there are fewer."""
    top_sources_df = get_global_top_k(
        flows_df.groupBy("src_ip").count(), "src_ip", "count"
    )
    return top_sources_df.agg(*build_top_k_pivot_aggs("src_ip", "count"))


def get_hourly_top_sources(flows_df: DataFrame) -> DataFrame:
    """Return the flow count and top three sources (padded) per traffic type and UTC hour."""
    group_cols = ["label2", "hour_start"]
    hourly_df = filter_valid_time_flows(flows_df).withColumn(
        "hour_start", interval_start(col("epoch"), HOUR)
    )
    counts_df = hourly_df.groupBy(*group_cols, "src_ip").agg(count("*").alias("n_sent"))
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum("n_sent").alias("n_flows"))
    top_sources_df = get_top_k_per_group(counts_df, group_cols, "src_ip", "n_sent")
    return (
        top_sources_df.unionByName(totals_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.max("n_flows").alias("n_flows"),
            *build_top_k_pivot_aggs("src_ip", "n_sent")
        )
    )


def get_top_destinations(flows_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each source's top ``k`` destinations by flow count, with their share of its flows."""
    pairs_df = flows_df.dropna(subset=["src_ip", "dst_ip"]).withColumn(
        "packets", forward_packets()
    )
    # Each source's subtotal has a null destination and ranks first, so the top k + 1 includes it.
    with_totals_df = pairs_df.groupingSets(
        [["src_ip", "dst_ip"], ["src_ip"]], "src_ip", "dst_ip"
    ).agg(count("*").alias("n_flows"), total("packets").alias("total_packets"))
    share_pct = percentage(
        col("n_flows"), F.max("n_flows").over(Window.partitionBy("src_ip"))
    )
    return (
        get_top_k_per_group(with_totals_df, ["src_ip"], "dst_ip", "n_flows", k + 1)
        .withColumns({"share_pct": share_pct, "position": col("position") - 1})
        .filter("position > 0")
        .select("src_ip", "position", "dst_ip", "n_flows", "share_pct", "total_packets")
    )
