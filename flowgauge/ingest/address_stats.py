"""Stored statistics per source address, updated incrementally with each delivery."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from flowgauge.functions.flows import forward_packets
from flowgauge.operators.stats import (
    PARTIAL_STATS_SCHEMA,
    merge_stats,
    build_partial_stats_aggs,
)
from flowgauge.settings import require
from flowgauge.storage import (
    list_children,
    list_partition_values,
    read_or_empty,
    replace_partitions,
)

_STATS_TABLE_SCHEMA = f"src_ip STRING, {PARTIAL_STATS_SCHEMA}, action STRING, version INT, delivery STRING"


class AddressStats:
    """One row of mergeable packet statistics per source, so historical flows are never rescanned.

    Adding counts is not idempotent, so a merge does not update rows in place. It writes the next
    table version as a single partition whose path includes the delivery name. This atomically
    commits both the new statistics and the record that the delivery was merged.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def merge(self, flows: DataFrame, delivery: str) -> bool:
        """Merge a named delivery's flows and return True, or return False if already merged."""
        require(delivery=delivery)
        merge_history = self._deliveries()
        if delivery in merge_history.values():
            return False
        incoming_df = flows.groupBy("src_ip").agg(
            *build_partial_stats_aggs(forward_packets())
        )
        is_stored = col("action").isNotNull()
        action = (
            when(bool_and(is_stored), "kept")
            .when(bool_or(is_stored), "updated")
            .otherwise("inserted")
        )
        combined_df = self.read().unionByName(incoming_df, allowMissingColumns=True)
        merged_df = merge_stats(
            combined_df, ["src_ip"], action.alias("action")
        ).withColumns(
            {
                "version": lit(max(merge_history, default=0) + 1),
                "delivery": lit(delivery),
            }
        )
        replace_partitions(merged_df, self.location, "version", "delivery")
        return True

    def read(self) -> DataFrame:
        """Read the latest version. ``action`` marks each row as inserted, updated or kept."""
        versions_df = read_or_empty(self.spark, self.location, _STATS_TABLE_SCHEMA)
        latest_df = versions_df.filter(
            col("version") == max(self._deliveries(), default=0)
        )
        return latest_df.drop("version", "delivery")

    def _deliveries(self) -> dict[int, str]:
        return {
            version: unquote(name.removeprefix("delivery="))
            for version in list_partition_values(self.spark, self.location, "version")
            for name in list_children(self.spark, f"{self.location}/version={version}")
            if name.startswith("delivery=")
        }
