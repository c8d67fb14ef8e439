"""Tests for physical plan properties that affect job scalability."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from flowgauge.cli import find_plan
from flowgauge.ingest import csv_load, typed_flows
from flowgauge.reports.address import AddressRequest, filter_requested_flows, summary
from flowgauge.sources.messages import decode, with_payload
from flowgauge.sources.tables import read_table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture(scope="module")
def static_spark(spark):
    """Create a session with AQE and auto-broadcast disabled and untruncated plan output."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def explain(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def plan_of(static_spark, tiny_dir):
    return lambda name: explain(find_plan(name)(static_spark, tiny_dir))


@pytest.fixture
def fetched_plans(static_spark, monkeypatch):
    """Record the physical plan of every DataFrame collected during a test."""
    df_class = type(static_spark.range(0))
    plans, original_collect = [], df_class.collect

    def collect_spy(df):
        plans.append(explain(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return plans


def test_address_report_scans_once_with_column_pruning_and_filter_pushdown(
    static_spark, tiny_dir
):
    filtered_df = find_plan("address_flows")(static_spark, tiny_dir)
    plan = explain(summary(filtered_df, AddressRequest()))
    assert plan.count("FileScan") == 1
    assert "EqualTo(src_ip,10.152.152.11)" in plan and "EqualTo(label2,P2P)" in plan
    assert (
        "struct<src_ip:string,flow_time:string,total_fwd_packet:string,label2:string>"
        in plan
    )


def test_typed_table_report_prunes_day_partitions(static_spark, tiny_dir, tmp_path):
    flows_df = read_table(static_spark, tiny_dir, "flows")
    typed_flows.write_day_partitions(typed_flows.to_typed(flows_df), str(tmp_path))
    typed_df = typed_flows.read_typed_flows(static_spark, str(tmp_path))
    plan = explain(filter_requested_flows(typed_df, AddressRequest()))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2016-02-23[^]]*<= 2016-02-24", plan)


@pytest.mark.parametrize(
    "name",
    [
        "batch_score",
        "model_evaluation",
        "model_disagreement",
        "threshold_sweep",
        "flagged_sources",
        "feature_vectors",
        "feature_cast_audit",
        "feature_stats_by_class",
        "approx_feature_quantiles",
    ],
)
def test_features_are_read_and_parsed_once_inside_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("as array<float>") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_model_export_scans_flows_once_without_caching(plan_of, fetched_plans):
    plan_of("model_export")
    (plan,) = (plan for plan in fetched_plans if "flows.parquet" in plan)
    assert plan.count("FileScan") == plan.count("as array<float>") == 1
    assert len(re.findall(r"UDF\(features#\d+\) AS features", plan)) == 1
    assert "InMemoryTableScan" not in plan


def test_scoring_needs_no_shuffle(plan_of):
    assert "Exchange" not in plan_of("batch_score")


def test_filters_on_decoded_fields_do_not_reparse_json(static_spark, tiny_dir):
    decoded_df = decode(
        read_table(static_spark, tiny_dir, "flow_messages"), "src_ip", "packets"
    )
    plan = explain(decoded_df.filter("src_ip = 'a' AND packets > 1"))
    # Expect one numeric parse, one string fallback for payloads that fail it, and one parse for
    # payloads with a numeric address.
    assert plan.count("from_json(") == 3


# k is 4 for top destinations because each source's total is ranked with its three destinations.
@pytest.mark.parametrize(
    ("name", "k"), [("hourly_top_sources", 3), ("top_destinations_per_source", 4)]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, name, k):
    assert re.search(rf"WindowGroupLimit .*, {k}, Partial", plan_of(name))


def test_top_destinations_and_totals_share_one_scan(plan_of):
    plan = plan_of("top_destinations_per_source")
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_rollup_aggregates_before_exploding_rows_for_subtotals(plan_of):
    plan = plan_of("traffic_rollup")
    *above_scans, _ = plan.split("FileScan")
    assert all(
        "Exchange" in fragment.rpartition("Generate")[2] for fragment in above_scans
    )
    assert "Expand" not in plan
    assert plan.count("src_ip:string") == plan.count("total_fwd_packet:string") == 1


def test_trailing_windows_shuffle_flows_once(plan_of):
    rows_plan, _, totals_plan = plan_of("trailing_hour_stats").partition("FileScan")
    assert (
        rows_plan.count("Exchange") == 1
        and "ExistingRDD" not in rows_plan + totals_plan
    )
    assert all("_slice" in line for line in rows_plan.splitlines() if "Window" in line)
    assert re.search(r"Aggregate\(keys?=\[_slice.*partial_sum", totals_plan)
    assert "flow_id" not in totals_plan.partition("\n")[2]


def test_full_load_reuses_cached_parsed_lines_for_both_tables(
    static_spark, tiny_dir, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, location):
        plans.append(explain(writer._df))
        original_parquet(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    find_plan("csv_ingest")(static_spark, tiny_dir)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


@pytest.mark.parametrize(
    "name", ["source_ranking", "packet_percentiles", "topic_offset_audit"]
)
def test_windows_run_per_partition_or_over_partition_totals(plan_of, name):
    plan = plan_of(name)
    rows_plan, _, totals_plan = plan.partition("BroadcastExchange")
    assert "Window" in rows_plan and "Window" in totals_plan
    assert all("_slice" in line for line in rows_plan.splitlines() if "Window" in line)
    assert re.search(r"Aggregate\(keys?=\[_slice", totals_plan)


def test_monitored_replay_counts_flows_once_without_hashing(plan_of, fetched_plans):
    plan_of("replay_to_monitor")
    flow_plans = [plan for plan in fetched_plans if "ExistingRDD[flow_id" in plan]
    assert len(flow_plans) == 1 and "xxhash64" not in flow_plans[0]


def test_wide_conversion_codegen_stays_below_huge_method_limit(static_spark, tiny_dir):
    flows_df = read_table(static_spark, tiny_dir, "flows")
    conversions = [
        typed_flows.to_typed(flows_df),
        with_payload(flows_df).select("flow_id", "payload"),
        csv_load.well_formed_records(
            read_table(static_spark, tiny_dir, "capture_lines")
        ),
        find_plan("model_evaluation")(static_spark, tiny_dir),
    ]
    for df in conversions:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
