"""Test that clustering limits the number of points per task."""

from pyspark.sql.functions import spark_partition_id

from flowgauge.ml import structure
from flowgauge.schema import FEATURES
from flowgauge.storage import limit_partition_size
from tests.builders import collect_sorted_rows


def test_oversized_partition_is_split_before_clustering(spark, monkeypatch):
    monkeypatch.setattr(structure, "_POINTS_PER_TASK", 100, raising=False)
    partition_sizes = []
    original_fit = structure.KMeans.fit

    def spy_on_fit(kmeans, points_df):
        partition_sizes.extend(
            size
            for _, size in points_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(kmeans, points_df)

    monkeypatch.setattr(structure.KMeans, "fit", spy_on_fit)
    features_expr = f"array_repeat(float(id % 4), {len(FEATURES)}) AS features"
    examples_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS flow_id", features_expr
    )
    result = collect_sorted_rows(structure.behaviour_clusters(examples_df))
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 100
    assert [flow_id for flow_id, _, distance in result if distance < 1e-9] == list(
        range(2_000)
    )


def test_partitions_within_limit_are_unchanged(spark):
    df = spark.range(30, numPartitions=3)
    partition_ids_df = limit_partition_size(df, 10).select("id", spark_partition_id())
    assert collect_sorted_rows(partition_ids_df) == [(n, n // 10) for n in range(30)]
