"""Test that results depend only on shared storage and leave no cached RDDs on the executors."""

import pytest

from flowgauge.cli import find_plan
from tests.compare import assert_tables_equal


def _get_cached_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def _remove_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    [
        "source_ranking",
        "packet_outliers",
        "train_decision_tree",
        "csv_incremental_load",
    ],
)
def test_result_survives_loss_of_all_executors(spread_spark, tiny_dir, name):
    cached_before = _get_cached_rdd_ids(spread_spark)
    result_df = find_plan(name)(spread_spark, tiny_dir)
    expected = result_df.toArrow()
    assert _get_cached_rdd_ids(spread_spark) <= cached_before
    _remove_shuffle_output(spread_spark)
    assert_tables_equal(result_df.toArrow(), expected)
