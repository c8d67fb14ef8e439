"""Plans for batch reports on historical flows and monitor output."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge import jobs
from flowgauge.operators.topk import get_latest_per_key
from flowgauge.reports import (
    address,
    estimates,
    health,
    network,
    packets,
    requests,
    traffic,
)
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sources.tables import read_table, table_path
from flowgauge.storage import new_scratch_dir


def address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and packet stats of P2P flows from the tracked address in the date range."""
    return jobs.report_address(
        spark, table_path(data_dir, "flows"), address.AddressRequest()
    )


def flow_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 flows included in the address report."""
    return address.get_first_flows(address_flows(spark, data_dir))


def address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows included in the address report, for export as supporting evidence."""
    return address.filter_requested_flows(
        read_table(spark, data_dir, "flows"), address.AddressRequest()
    )


def request_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch bounds and date validation status of each report request."""
    bounds_df = requests.with_date_bounds(
        read_table(spark, data_dir, "report_requests")
    )
    return bounds_df.select("request_id", "start_epoch", "end_epoch", "status")


def address_reports_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for all report requests in a single pass over the flows."""
    return requests.compute_request_stats(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "flows"),
    )


def address_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the address report statistics per source, traffic type and day."""
    return traffic.compute_daily_stats(read_table(spark, data_dir, "flows"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by type and tunnel label, with subtotals."""
    return traffic.rollup_by_type_and_label(read_table(spark, data_dir, "flows"))


def source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sources by flow count, showing the top sources' share of traffic."""
    return traffic.rank_sources(read_table(spark, data_dir, "flows"))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one popularity row with the top three sources across all historical flows."""
    return traffic.get_overall_top_sources(read_table(spark, data_dir, "flows"))


def hourly_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the popularity report from historical flows, per traffic type and hour."""
    return traffic.get_hourly_top_sources(read_table(spark, data_dir, "flows"))


def top_destinations_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each source."""
    return traffic.get_top_destinations(read_table(spark, data_dir, "flows"))


def packet_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows whose packet count is far above their source's baseline."""
    return packets.find_outlier_flows(read_table(spark, data_dir, "flows"))


def packet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's exact median and upper packet percentiles, robust to outliers."""
    return packets.compute_exact_percentiles(read_table(spark, data_dir, "flows"))


def trailing_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source statistics over each flow's trailing one-hour window to detect bursts."""
    return packets.compute_trailing_stats(read_table(spark, data_dir, "flows"))


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct destination count per source to detect scanners and hubs."""
    return estimates.estimate_distinct_destinations(
        read_table(spark, data_dir, "flows")
    )


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sources that account for at least 0.5% of all flows."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "flows"))


def approx_weekly_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct sources per traffic type from stored daily sketches."""
    location = new_scratch_dir(spark, "source_sketches")
    sketches_df = estimates.build_daily_source_sketches(
        read_table(spark, data_dir, "flows")
    )
    estimates.store_sketches(sketches_df, location)
    return estimates.estimate_rolling_distinct_sources(
        estimates.read_sketches(spark, location)
    )


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the address graph to identify isolated groups."""
    return network.find_address_components(read_table(spark, data_dir, "flows"))


def address_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each address in the traffic graph."""
    return network.compute_address_pagerank(read_table(spark, data_dir, "flows"))


def tracked_address_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses reachable from the tracked address in the traffic graph."""
    return network.find_reachable_addresses(
        read_table(spark, data_dir, "flows"), TRACKED_ADDRESS
    )


def _read_popularity_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "popularity_writes").withColumnRenamed(
        "written_at", "time"
    )


def popularity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each address ranked first, second and third in the monitor's output."""
    popularity_df = get_latest_per_key(
        _read_popularity_writes(spark, data_dir), ["time"], "write_id"
    )
    return health.build_leaderboard(popularity_df)


def monitor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monitor outages from gaps in its write log."""
    return health.detect_outages(_read_popularity_writes(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate offsets in each topic partition."""
    return health.audit_offsets(read_table(spark, data_dir, "flow_messages"))


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in message payloads to detect schema drift."""
    return health.profile_payload_schema(read_table(spark, data_dir, "flow_messages"))
