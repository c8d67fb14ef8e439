"""Test that results depend only on shared storage and survive the loss of all executors."""

import pytest

from flowgauge.llm import plans
from tests.builders import collect_sorted_rows


@pytest.mark.parametrize(
    "plan", [plans.simhash_groups, plans.source_mix, plans.warc_round_trip]
)
def test_result_survives_shuffle_output_loss_without_caching(
    spread_spark, tiny_dir, plan
):
    sc = spread_spark.sparkContext
    cached_before = set(sc._jsc.getPersistentRDDs())
    result = plan(spread_spark, tiny_dir)
    expected = collect_sorted_rows(result)
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result) == expected
