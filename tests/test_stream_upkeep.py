"""Tests that streaming tables are correct after every batch without scanning the full history."""

import random
from itertools import groupby

from pyspark.sql import DataFrameReader

from flowgauge.ml.models import LinearModel
from flowgauge.operators.joins import build_pushdown_filter
from flowgauge.schema import FEATURES, MESSAGES_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.sinks import keyed
from flowgauge.storage import spool
from flowgauge.streaming.alerts import TunnelAlerts
from tests.builders import timestamp_at, make_message, collect_sorted_rows

LONG_FLOW_MODEL = LinearModel(-5.0, (1.0, *[0.0] * (len(FEATURES) - 1)))


def _compute_alerts(events):
    """Return the expected alerts for (source, second, message_id, is_flagged) events."""
    runs = (
        list(run) for _, run in groupby(sorted(events), key=lambda event: event[::3])
    )
    return sorted(
        (
            run[0][2],
            run[0][0],
            timestamp_at(run[0][1]),
            timestamp_at(run[2][1]),
            timestamp_at(run[-1][1]),
            len(run),
        )
        for run in runs
        if run[0][3] and len(run) >= 3
    )


def test_alerts_are_correct_after_each_batch_with_bounded_file_reads(
    spark, tmp_path, monkeypatch
):
    rng, events, files_read, original_parquet = (
        random.Random(3),
        [],
        [],
        DataFrameReader.parquet,
    )

    def track_parquet_reads(reader, *paths):
        df = original_parquet(reader, *paths)
        files_read[-1].update(df.inputFiles())
        return df

    monkeypatch.setattr(keyed, "MERGED_AT_ONCE", 2)
    monkeypatch.setattr(DataFrameReader, "parquet", track_parquet_reads)
    job = TunnelAlerts(spark, str(tmp_path), LONG_FLOW_MODEL)
    # Six batches in event-time order, then two with late data spread across the full history.
    for batch_id, (start, end) in enumerate(
        [*((n, n + 1) for n in range(6)), (0, 6), (-1, 6)]
    ):
        sources = rng.choices([("a", 0.7), ("b", 0.9), ("c", 1)], k=40)
        batch_events = [
            (
                source,
                rng.randrange(240 * start, 240 * end, 5),
                message_id,
                rng.random() < flag_rate,
            )
            for message_id, (source, flag_rate) in enumerate(sources, start=len(events))
        ]
        rows = [
            make_message(message_id, second, src_ip=ip, flow_duration=9 * is_flagged)
            for ip, second, message_id, is_flagged in batch_events
        ]
        files_read.append(set())
        job.process(
            job.prepare(create_local_df(spark, rows, MESSAGES_SCHEMA)), batch_id
        )
        events += batch_events
        assert collect_sorted_rows(spark.table(job.table.name)) == _compute_alerts(
            events
        )
    assert len(files_read[5]) <= len(files_read[3]) < len(files_read[7])
    assert not any("verdicts" in path for path in files_read[5])


def test_pushdown_filter_reads_at_most_one_parquet_page_per_source(spark):
    def make_sources_df(*range_args):
        return spark.range(*range_args, numPartitions=1).selectExpr(
            "string(1000000 + id) AS src_ip"
        )

    known_df = spool(make_sources_df(0, 1_000_000))
    matched_df = known_df.filter(
        build_pushdown_filter(make_sources_df(0, 1_000_000, 80_000), "src_ip")
    )
    assert len(matched_df.collect()) == 13
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 13 * 20_000
    assert (
        known_df.filter(
            build_pushdown_filter(make_sources_df(0, 500), "src_ip")
        ).count()
        == 1_000_000
    )
