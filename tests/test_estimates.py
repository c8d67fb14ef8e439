"""Test the error bounds of approximate aggregations against exact results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from flowgauge.cli import find_plan
from flowgauge.plans import features, sql
from flowgauge.reports import estimates
from flowgauge.schema import FEATURES, MESSAGES_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.sources.topics import FolderTopic
from flowgauge.streaming.traffic import MinuteEstimates
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    make_flow,
    make_flows_df,
    collect_sorted_rows,
    write_table,
)
from tests.compare import assert_tables_equal, run_sql


def _is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def _matches_percentile(value, values, percentile, tolerance):
    values = np.array(values)
    n_below = (values < value).sum()
    n_at_or_below = (values <= value).sum()
    max_rank, min_rank = (
        (percentile + offset) / 100 * len(values) for offset in (tolerance, -tolerance)
    )
    return (
        n_below < n_at_or_below
        and n_below <= max_rank + 1
        and n_at_or_below >= min_rank - 1
    )


# The edge-case tables have low enough cardinality that the estimates are exact.
EXACT_COUNT_QUERIES = {
    "approx_distinct_destinations": """
        SELECT src_ip, count(*) AS n_flows, count(DISTINCT dst_ip) AS approx_destinations
        FROM flows GROUP BY ALL""",
    "approx_heavy_sources": """
        SELECT src_ip, count(*) AS approx_flows, (SELECT count(src_ip) FROM flows) AS n_total
        FROM flows WHERE src_ip IS NOT NULL GROUP BY src_ip""",
    "approx_weekly_sources": """
        SELECT label2, day, count(*) AS n_flows, count(DISTINCT src_ip) AS approx_day_sources
        FROM read_flows WHERE src_ip IS NOT NULL AND day IS NOT NULL GROUP BY ALL""",
    "stream_approx_sources": """
        SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n_messages,
               count(DISTINCT src_ip) AS approx_sources
        FROM deliveries GROUP BY ALL""",
}


@pytest.mark.parametrize("name", EXACT_COUNT_QUERIES)
def test_estimates_are_exact_at_low_cardinality(spark, awkward_dir, name):
    exact = run_sql(sql.with_common_ctes(EXACT_COUNT_QUERIES[name]), awkward_dir)
    estimated = find_plan(name)(spark, awkward_dir).toArrow()
    assert_tables_equal(estimated.select(exact.column_names), exact)


def test_null_and_empty_destinations(spark):
    pairs = [("a", ""), ("a", "x"), ("a", "X"), ("a", "x"), ("b", None), (None, "x")]
    flows_df = make_flows_df(
        spark, [make_flow(src_ip=src, dst_ip=dst) for src, dst in pairs]
    )
    result = collect_sorted_rows(estimates.estimate_distinct_destinations(flows_df))
    assert result == [(None, 1, 1), ("a", 4, 3), ("b", 1, 0)]


def test_destination_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    flows_df = spark.range(1, 2**16, numPartitions=1).select(
        length(F.bin("id")).alias("src_ip"), col("id").cast("string").alias("dst_ip")
    )
    baseline = collect_sorted_rows(estimates.estimate_distinct_destinations(flows_df))
    with_duplicates = collect_sorted_rows(
        estimates.estimate_distinct_destinations(
            flows_df.union(flows_df).repartition(3)
        )
    )
    assert all(
        _is_within_tolerance(estimate, n_flows) for _, n_flows, estimate in baseline
    )
    assert [row[2] for row in with_duplicates] == [row[2] for row in baseline]


def test_finds_heavy_hitters_among_infrequent_sources(spark):
    row_id = col("id")
    source = (
        when(row_id < 100, "just heavy, early")
        .when(row_id < 179, "too light")
        .when(row_id % 3 == 0, "")
        .when(row_id < 20_000, row_id.cast("string"))
    )
    flows_df = spark.range(20_001, numPartitions=3).select(source.alias("src_ip"))
    assert collect_sorted_rows(estimates.find_heavy_hitters(flows_df)) == [
        ("", 6_607, 20_000),
        ("just heavy, early", 100, 20_000),
    ]
    assert (
        collect_sorted_rows(
            estimates.find_heavy_hitters(flows_df.filter("src_ip IS NULL"))
        )
        == []
    )


def test_weekly_window_counts_distinct_sources_and_skips_empty_days(spark):
    sources = {
        0: range(3_000),
        1: range(2_000, 6_000),
        6: range(10),
        7: range(5),
        20: range(1),
    }
    rows = [
        (str(n), None, str(BASE_EPOCH + day * 86_400))
        for day in sources
        for n in sources[day]
    ]
    flows_df = create_local_df(
        spark, rows, "src_ip STRING, label2 STRING, flow_time STRING"
    )
    result = collect_sorted_rows(
        estimates.estimate_rolling_distinct_sources(
            estimates.build_daily_source_sketches(flows_df)
        )
    )
    assert [(row[1] - dt.date(2016, 2, 24)).days for row in result] == list(sources)
    for day, (_, _, n_flows, daily_estimate, weekly_estimate) in zip(sources, result):
        weekly_sources = {
            n
            for other_day in sources
            if day - 6 <= other_day <= day
            for n in sources[other_day]
        }
        assert n_flows == len(sources[day])
        assert _is_within_tolerance(daily_estimate, n_flows) and _is_within_tolerance(
            weekly_estimate, len(weekly_sources)
        )


def test_feature_quantiles_are_within_rank_tolerance(spread_spark, awkward_dir):
    vectors = run_sql(
        sql.with_common_ctes("SELECT features FROM read_flows"), awkward_dir
    )
    columns = dict(zip(FEATURES, zip(*vectors["features"].to_pylist())))
    result = collect_sorted_rows(
        features.approx_feature_quantiles(spread_spark, awkward_dir)
    )
    assert len(result) == 380
    for feature, percentile, n_values, estimate in result:
        values = [value for value in columns[feature] if value is not None]
        assert n_values == len(values)
        assert _matches_percentile(estimate, values, percentile, tolerance=0.5)


def test_minute_estimates_merge_across_batches(spark, tmp_path):
    def make_row(number):
        payload = f'{{"Src IP":"{number % 2_500}","Total Fwd Packet":{number}}}'
        return number, 0, number, timestamp_at(number % 60), None, payload

    empty_json_row = (9_000, 0, 9_000, timestamp_at(60), None, "{}")
    write_table(
        tmp_path / "topic" / "a.parquet",
        MESSAGES_SCHEMA,
        list(map(make_row, range(3_000, 4_000))),
    )
    write_table(
        tmp_path / "topic" / "b.parquet",
        MESSAGES_SCHEMA,
        [*map(make_row, range(3_000)), empty_json_row],
    )
    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_batch=1)
    first_minute, second_minute = collect_sorted_rows(
        MinuteEstimates(spark, str(tmp_path / "out")).catch_up(topic).results()
    )
    assert first_minute[:2] == (timestamp_at(0), 4_000)
    assert _is_within_tolerance(first_minute[2], 2_500) and _matches_percentile(
        first_minute[3], range(4_000), 95, tolerance=1
    )
    assert second_minute == (timestamp_at(60), 1, 0, None)
