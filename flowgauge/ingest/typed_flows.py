"""The typed flow table, partitioned by day so that reports scan only the dates they need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds

from flowgauge.functions.flows import feature_columns, valid_flow_epoch
from flowgauge.functions.numbers import (
    all_finite,
    count_non_null,
    finite,
    float32_array,
)
from flowgauge.functions.times import utc_day
from flowgauge.operators.projection import array_to_columns
from flowgauge.operators.stats import total
from flowgauge.schema import FEATURES, TYPED_FLOWS_SCHEMA
from flowgauge.storage import read_or_empty, replace_partitions


def to_typed(flows: DataFrame) -> DataFrame:
    """Parse the timestamp and 32-bit features and add a UTC ``day``; invalid values become null."""
    parsed_df = flows.withColumns(
        {"texts": feature_columns(), "epoch": valid_flow_epoch()}
    )
    typed_df = parsed_df.withColumns(
        {
            "flow_time": timestamp_seconds("epoch"),
            "features": float32_array(col("texts")),
            "day": utc_day(col("epoch")),
        }
    )
    id_cols = ("flow_id", "src_ip", "dst_ip", "flow_time")
    return typed_df.select(
        *id_cols, array_to_columns("features", FEATURES), "label1", "label2", "day"
    )


def write_day_partitions(typed_df: DataFrame, location: str) -> None:
    """Overwrite only the day partitions present in ``typed_df``.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    """
    replace_partitions(typed_df.hint("rebalance", "day"), location, "day")


def read_typed_flows(spark: SparkSession, location: str) -> DataFrame:
    """Read the typed flow table. Filtering on ``day`` enables partition pruning."""
    return read_or_empty(spark, location, TYPED_FLOWS_SCHEMA)


def daily_counts(typed_df: DataFrame) -> DataFrame:
    """Count flows, null feature values, flows usable as model input and forward packets per day."""
    features = col("features")
    return (
        typed_df.select("day", "total_fwd_packet", feature_columns().alias("features"))
        .groupBy("day")
        .agg(
            count("*").alias("n_flows"),
            F.sum(len(FEATURES) - count_non_null(features)).alias("n_null_values"),
            count_if(all_finite(features)).alias("n_usable"),
            total(finite(col("total_fwd_packet"))).alias("total_packets"),
        )
    )
