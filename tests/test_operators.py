"""Test the generic operators against plain Python, with hot keys spanning many partitions."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, spark_partition_id, sqrt

from flowgauge.operators.joins import skew_join_with_summary
from flowgauge.operators.ordered import (
    add_row_numbers,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from flowgauge.operators.ranges import compute_range_stats
from flowgauge.operators.stats import (
    build_stats_aggs,
    merge_stats,
    build_partial_stats_aggs,
)
from flowgauge.operators.topk import (
    get_latest_per_key,
    build_top_k_pivot_aggs,
    get_top_k_per_group,
)
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows


def test_stats_use_population_stddev(spark):
    df = create_local_df(spark, [(1,), (2,), (4,), (None,)], "packets DOUBLE")
    stats = df.agg(*build_stats_aggs("packets")).first()
    assert stats == pytest.approx((4, 1, 7 / 3, 1.247219128924647))


def test_constant_has_zero_stddev_across_partitions(spark):
    df = spark.range(20_000, numPartitions=3).repartition(7)
    stats_df = df.groupBy(floor(sqrt("id"))).agg(*build_stats_aggs(lit(0.1)))
    assert collect_sorted_rows(stats_df.select("std_packets").distinct()) == [(0,)]


def test_merged_partial_stats_match_direct_computation(spark):
    groups = {
        "constant": [0.1] * 7,
        "far from zero": [1e12 + step for step in range(9)],
        "partly null": [None, 3.0, None, None, 5.0],
    }
    rows = [
        (key, i % 3, value) for key in groups for i, value in enumerate(groups[key])
    ]
    df = create_local_df(
        spark, [*rows, (None, 0, None)], "key STRING, part INT, packets DOUBLE"
    )
    partials_df = df.groupBy("key", "part").agg(*build_partial_stats_aggs())
    null_group, *merged = collect_sorted_rows(merge_stats(partials_df, ["key"]))
    assert null_group == (None, 1, 0, None, None, None, None)
    for key, *stats in merged:
        non_null = [value for value in groups[key] if value is not None]
        expected = [
            max(non_null),
            min(non_null),
            statistics.mean(non_null),
            statistics.pstdev(non_null),
        ]
        assert stats == pytest.approx(
            [len(groups[key]), len(non_null), *expected], rel=1e-12, abs=0
        )


def test_top_k_breaks_ties_and_pads_missing_ranks(spark):
    counts = [(1, "b", 2), (1, "a", 2), (1, None, 2), (1, "z", 5)]
    counts += [(2, None, 1), (3, "", 4), (3, "a", 1)]
    df = create_local_df(spark, counts, "group INT, item STRING, n INT")
    ranked_df = get_top_k_per_group(df, ["group"], "item", "n")
    assert collect_sorted_rows(
        ranked_df.groupBy("group").agg(*build_top_k_pivot_aggs("item", "n"))
    ) == [
        (1, "z", None, "a", 5, 2, 2),
        (2, None, "", "", 1, 0, 0),
        (3, "", "a", "", 4, 1, 0),
    ]


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 5, "kept"), (None, 4, "lost")]
    df = create_local_df(spark, rows, "key STRING, version INT, value STRING")
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], "version")) == [
        (None, 5, "kept"),
        ("a", 2, None),
    ]


@pytest.mark.parametrize("partition_by", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_running_aggregates_accumulate_across_partitions(
    request, session, partition_by
):
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 5 + list("abc")
    rows = [
        (position, rng.choice(keys), rng.choice([None, *range(-9, 9)]))
        for position in range(400)
    ]
    df = create_local_df(
        request.getfixturevalue(session),
        rng.sample(rows, len(rows)),
        "at INT, key STRING, value INT",
    )
    result_df = with_running_aggregates(
        df,
        partition_by,
        ["at"],
        total=running_sum("value"),
        previous=running_max("at", inclusive=False),
        least_ahead=running_min("value", backward=True),
    )

    def compute_expected_row(position, key, value):
        group = [row for row in rows if not partition_by or row[1] == key]
        prefix = [row[2] for row in group if row[0] <= position and row[2] is not None]
        suffix = [row[2] for row in group if row[0] >= position and row[2] is not None]
        previous = max((row[0] for row in group if row[0] < position), default=None)
        return (
            position,
            key,
            value,
            sum(prefix) if prefix else None,
            previous,
            min(suffix, default=None),
        )

    assert collect_sorted_rows(result_df) == [
        compute_expected_row(*row) for row in rows
    ]


def test_running_aggregates_split_hot_key_evenly_across_partitions(spread_spark):
    df = spread_spark.range(5_000).withColumn("key", lit("hot"))
    result_df = with_running_aggregates(df, ["key"], ["id"], n=running_sum(lit(1)))
    sizes_df = result_df.groupBy(spark_partition_id()).agg(count("n").alias("size"))
    assert sizes_df.agg(F.max("size")).first()[0] < 1_500


@pytest.mark.parametrize("n_rows", [0, 1, 300])
def test_rows_are_numbered_without_gaps(spread_spark, n_rows):
    ids = random.Random(2).sample(range(-(10**15), 10**15), n_rows)
    df = create_local_df(spread_spark, [(value,) for value in ids], "id BIGINT")
    numbered_df, total = add_row_numbers(df, ["id"], "number")
    assert total == n_rows
    assert collect_sorted_rows(numbered_df) == list(
        zip(sorted(ids), range(1, n_rows + 1))
    )


@pytest.mark.parametrize("reach", [1, 63, 64, 9_000])
def test_range_stats_match_brute_force(spark, reach):
    rng = random.Random(reach)
    boundaries = [
        boundary + offset
        for boundary in (-4_096, -64, 0, 64, 4_096)
        for offset in (-1, 0, 1)
    ]
    positions = boundaries + [rng.randrange(-5_000, 5_000) for _ in range(30)]
    points = [
        (rng.choice("ab"), rng.choice(positions), rng.random()) for _ in range(500)
    ]
    ranges = {
        ("a", low, high)
        for low in positions
        for high in positions
        if 0 <= high - low < reach
    }
    result_df = compute_range_stats(
        create_local_df(spark, points, "key STRING, position BIGINT, packets DOUBLE"),
        create_local_df(spark, ranges, "key STRING, low BIGINT, high BIGINT"),
        ["key"],
        longest=reach,
    )
    expected = {}
    for key, low, high in ranges:
        values = [
            value
            for point_key, position, value in points
            if point_key == key and low <= position <= high
        ]
        if values:
            stats = len(values), max(values), statistics.pstdev(values)
            expected[low, high] = pytest.approx(stats)
    actual_df = result_df.select("low", "high", "n_flows", "max_packets", "std_packets")
    assert {row[:2]: row[2:] for row in collect_sorted_rows(actual_df)} == expected


def test_skew_join_returns_each_row_once_for_broadcast_and_shuffled_keys(spread_spark):
    keys = list("aaaaaabbccdef")
    df = create_local_df(spread_spark, list(enumerate(keys)), "id INT, key STRING")
    summary_df = df.groupBy("key").count()
    joined_df = skew_join_with_summary(
        df, summary_df, "key", size="count", max_hot_keys=4
    )
    expected = [(key, i, keys.count(key)) for i, key in enumerate(keys)]
    assert collect_sorted_rows(joined_df) == expected
