"""Tests that join partitions stay balanced when half of all rows share one hot key."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from flowgauge.operators.joins import skew_join_with_summary
from flowgauge.plans import sql
from flowgauge.reports.packets import compute_trailing_stats
from flowgauge.reports.requests import compute_request_stats
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sources.tables import read_table
from tests.builders import make_flow, make_flows_df
from tests.compare import assert_tables_equal, run_sql

N_ROWS = 40_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with broadcast and skew settings adjusted for the small test dataset."""
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return skew_session


@pytest.fixture(scope="module")
def rows(session):
    key = when(col("id") % 2 == 0, TRACKED_ADDRESS).otherwise(col("id").cast("string"))
    return session.range(N_ROWS, numPartitions=8).withColumn("key", key)


def assert_not_skewed(df):
    with_partition_ids = df.withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = (
        with_partition_ids["task"].value_counts().field("counts").to_pylist()
    )
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 5


def test_summary_join_is_not_skewed(rows):
    assert_not_skewed(
        skew_join_with_summary(rows, rows.groupBy("key").count(), "key", size="count")
    )


def test_trailing_stats_are_not_skewed_by_hot_source(rows):
    columns = "id AS flow_id", "key AS src_ip", "string(id % 3600) AS flow_time"
    assert_not_skewed(
        compute_trailing_stats(rows.selectExpr(*columns, "'1' AS total_fwd_packet"))
    )


def test_splitting_hot_sources_preserves_trailing_stats(spark, awkward_dir):
    stats_df = compute_trailing_stats(
        read_table(spark, awkward_dir, "flows"), sliced_from=3
    )
    assert_tables_equal(
        stats_df.toArrow(),
        run_sql(sql.load_statement("trailing_hour_stats"), awkward_dir),
    )


def test_request_stats_are_not_skewed_by_duplicate_requests(session, rows):
    requests_df = rows.selectExpr(
        "id AS request_id",
        "key AS ip_address",
        "'P2P' AS traffic_type",
        "'23/02/2016' AS start_date",
        "'24/02/2016' AS end_date",
    )
    assert_not_skewed(
        compute_request_stats(requests_df, make_flows_df(session, [make_flow()]))
    )
