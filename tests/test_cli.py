"""Test the CLI end to end, from CSV exports to printed results and output tables."""

import logging

import pytest
from pyspark.ml import PipelineModel

from flowgauge.cli import main
from flowgauge.ml.models import LinearModel, save_model
from flowgauge.schema import FEATURES, HEADERS, MESSAGES_SCHEMA
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import IP_TRACKER
from flowgauge.streaming.alerts import ALERTS
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    csv_line,
    make_flow,
    make_message,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture
def run(spark, caplog):
    def run_command(command, *flags, **options):
        caplog.clear()
        option_args = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([command, *flags, *option_args])
        return caplog.messages

    return run_command


@pytest.fixture
def export(tmp_path):
    """Write a flow CSV export with one extra column and return its path."""
    records = [
        *(
            make_flow(total_fwd_packet=n, label1="VPN", flow_duration=900)
            for n in (1, 2, 4)
        ),
        make_flow(flow_time=BASE_EPOCH + 1),
        make_flow(flow_time="23/02/2016 10:00"),
        *(make_flow(label2='Video, "live"', flow_duration=n) for n in range(30)),
    ]
    lines = [
        ",".join(["Flow ID", *HEADERS]),
        *(f"id,{csv_line(record)}" for record in records),
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines))
    return path


def test_error_lists_all_missing_settings(capsys):
    with pytest.raises(SystemExit):
        main(["monitor", "--output", "somewhere"])
    assert "missing settings: topic, address" in capsys.readouterr().err


def test_rejects_invalid_date(run, export, capsys):
    with pytest.raises(SystemExit):
        run("report", input=export, address="a", start_date="30/02/2016")
    assert "no day/month/year date" in capsys.readouterr().err


def test_report_matches_for_csv_and_typed_flows(run, export, tmp_path, monkeypatch):
    monkeypatch.setenv("FLOWGAUGE_ADDRESS", TRACKED_ADDRESS)
    run("store-typed", input=export, output=tmp_path / "typed")
    for input_path in (export, tmp_path / "typed"):
        *preview, _, stats = run("report", input=input_path)
        assert len(preview) == 3 and all(
            "label1=VPN, label2=P2P" in line for line in preview
        )
        assert "n_flows=3, max_packets=4.0, min_packets=1.0, avg_packets=2.33" in stats
        assert "std_packets=1.2472" in stats


def test_report_stats_include_rows_beyond_preview_limit(run, export):
    traffic_type = 'Video, "live"'
    *preview, _, stats = run(
        "report", input=export, address=TRACKED_ADDRESS, traffic_type=traffic_type
    )
    assert len(preview) == 20 and "n_flows=30," in stats
    assert (
        "n_flows=0, max_packets=None"
        in run("report", input=export, address="silent")[-1]
    )


def test_training_and_stream_monitoring_end_to_end(spark, run, export, tmp_path):
    model, topic, output = (tmp_path / name for name in ("model", "topic", "out"))
    assert "hard_auc" in run("train", input=export, model=model)[-1]
    assert run("paced-replay", "--no-wait", input=export, topic=topic) == ["Sent 35/35"]
    (interval_summary,) = run(
        "classify", "--once", topic=topic, output=output, model=model
    )
    assert interval_summary.endswith("n_scored=35, accuracy_pct=100.0")
    run("monitor", "--once", topic=topic, output=output, address=TRACKED_ADDRESS)
    assert spark.read.parquet(str(output / "popularity")).first().value1 == 35
    assert spark.read.parquet(str(output / "ip_tracker")).first()["max"] == 4
    run("stream", "--once", job="predictions", topic=topic, output=output, model=model)
    assert spark.read.parquet(str(output / "predictions")).count() == 35


def test_single_table_commands_write_expected_rows(spark, run, export, tmp_path):
    topic = tmp_path / "topic"
    output = tmp_path / "out"
    assert run("replay", input=export, topic=topic) == ["Sent 35 messages"]
    run("popularity", "--once", topic=topic, output=output)
    run("track", "--once", topic=topic, output=output, address=TRACKED_ADDRESS)
    run("backfill", topic=topic, output=output, address=TRACKED_ADDRESS)
    run("merge-stats", input=export, output=output / "stats", delivery="first")
    run("load", input=export, output=output)

    def read_column(table, column):
        return collect_sorted_rows(
            spark.read.parquet(str(output / table)).select(column)
        )

    assert (
        read_column("popularity", "value1")
        == read_column("stats", "n_flows")
        == [(35,)]
    )
    assert collect_sorted_rows(
        KeyedTable(spark, IP_TRACKER, str(output)).read().select("max")
    ) == [(4,)]
    assert read_column("quarantine", "status") == [("long",)] * 35


def test_prints_results_without_logging_setup(spark, export, capsys, monkeypatch):
    monkeypatch.setattr(logging.getLogger(), "handlers", [])
    main(["report", f"--input={export}", f"--address={TRACKED_ADDRESS}"])
    assert "n_flows=3" in capsys.readouterr().out


def test_rejects_header_missing_required_columns(run, export, capsys):
    export.write_text(export.read_text().replace(",Src IP,Dst IP", ", Src IP, Dst IP"))
    with pytest.raises(SystemExit):
        run("report", input=export, address=TRACKED_ADDRESS)
    assert "lacks: 'Src IP', 'Dst IP'" in capsys.readouterr().err


def test_alert_is_written_immediately_and_retracted_by_late_message(
    spark, run, tmp_path
):
    model, topic, output = (tmp_path / name for name in ("model", "topic", "out"))
    long_flow_classifier = LinearModel(-5.0, (1.0, *[0.0] * (len(FEATURES) - 1)))
    save_model(spark, long_flow_classifier, str(model))

    def publish_and_process(name, *rows):
        write_table(topic / f"{name}.parquet", MESSAGES_SCHEMA, list(rows))
        log_lines = run(
            "stream", "--once", job=ALERTS.name, topic=topic, output=output, model=model
        )
        return log_lines, collect_sorted_rows(
            KeyedTable(spark, ALERTS, str(output)).read()
        )

    flagged_messages = (make_message(n, 100 * n, flow_duration=9) for n in (1, 2, 3))
    (log_line,), alerts = publish_and_process("flagged", *flagged_messages)
    assert alerts == [
        (1, TRACKED_ADDRESS, timestamp_at(100), timestamp_at(300), timestamp_at(300), 3)
    ]
    assert log_line.startswith("Alert: first_message_id=1") and log_line.endswith(
        "withdrawn=false"
    )
    (log_line,), alerts = publish_and_process("late", make_message(4, 150))
    assert alerts == [] and log_line.endswith("withdrawn=true")


def test_exported_model_classifies_each_csv_export_once(run, tmp_path):
    model, topic, output, exports = (
        tmp_path / name for name in ("model", "topic", "out", "in")
    )
    exports.mkdir()
    records = [make_flow(label1="VPN", flow_duration=900)] * 5 + [make_flow()] * 15
    for name in ("a.csv", "b.csv"):
        (exports / name).write_text(
            "\n".join([",".join(HEADERS), *map(csv_line, records)])
        )
    run("train", input=exports, model=model)
    run("export-model", model=model, output=tmp_path / "export")
    assert PipelineModel.load(str(tmp_path / "export")).stages[0].coefficients[0] > 0
    settings = {
        "input": exports,
        "topic": topic,
        "output": output,
        "model": tmp_path / "export",
    }
    first_run_logs, rerun_logs = (run("classify-exports", **settings) for _ in range(2))
    assert first_run_logs == ["Sent 40 messages", "n_scored=40, accuracy_pct=100.0"]
    assert rerun_logs == ["Sent 0 messages", "No new messages"]


def test_rejects_missing_topic(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "stream", job="source_sessions", topic=tmp_path / "nowhere", output=tmp_path
        )
    assert "no topic at" in capsys.readouterr().err


def test_runs_plan_by_name(spark, run, tiny_dir, tmp_path):
    run("run", plan="address_report", data=tiny_dir, output=tmp_path / "result")
    assert (
        spark.read.parquet(str(tmp_path / "result")).first().ip_address
        == TRACKED_ADDRESS
    )
