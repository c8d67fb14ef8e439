"""Job entry points that take locations and settings, called by the CLI and the plans.

Jobs log their results as they run; see :mod:`flowgauge.reporting`.
"""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowgauge.ingest.typed_flows import read_typed_flows
from flowgauge.ml import evaluation, logistic
from flowgauge.ml.examples import usable_flows, with_split
from flowgauge.ml.models import LinearModel, export_model, load_model, save_model
from flowgauge.reporting import log, log_values, log_rows
from flowgauge.reports.address import (
    PREVIEW_COLUMNS,
    AddressRequest,
    get_first_flows,
    filter_requested_flows,
    summary,
)
from flowgauge.schema import FEATURES
from flowgauge.session import create_local_df
from flowgauge.settings import INTERVAL_SECONDS, require
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import IP_TRACKER, POPULARITY
from flowgauge.sources.flows import detect_format, read_flows
from flowgauge.sources.lines import read_lines
from flowgauge.sources.topics import open_topic
from flowgauge.storage import cached, checkpoint
from flowgauge.streaming.base import StreamJob
from flowgauge.streaming.classifier import IntervalAccuracy, RecordPredictions
from flowgauge.streaming.monitor import AddressTracker, Monitor
from flowgauge.streaming.replay import publish_exports, publish_flows

Job = TypeVar("Job", bound=StreamJob)


def report_address(
    spark: SparkSession,
    location: str,
    request: AddressRequest,
    file_format: str | None = None,
) -> DataFrame:
    """Log a preview and summary of the flows matching a request, and return the one-row summary.

    ``location`` may contain CSV exports, the text flow table or the typed flow table.
    """
    require(input=location)
    file_format = file_format or detect_format(spark, location)
    if file_format == "typed":
        flows = read_typed_flows(spark, location)
    else:
        flows = read_flows(
            spark, location, file_format, PREVIEW_COLUMNS, numbered=False
        )
    with cached(filter_requested_flows(flows, request)) as filtered_df:
        log_rows(
            get_first_flows(filtered_df).orderBy("position").drop("flow_id", "position")
        )
        summary_df = summary(filtered_df, request)
        row = summary_df.first()
    log.info("%s", request)
    log_values(row.asDict())
    return create_local_df(spark, [row], summary_df.schema.toDDL())


def train(
    spark: SparkSession,
    location: str,
    model_location: str,
    file_format: str | None = None,
) -> DataFrame:
    """Fit the tunnel classifier on 80% of the usable flows, evaluate it on the rest and save it.

    Returns each usable flow's split and prediction, scored with the reloaded model.
    """
    require(input=location, model=model_location)
    flows = read_flows(spark, location, file_format, [*FEATURES, "label1"])
    examples = with_split(usable_flows(flows))
    with cached(examples.select("flow_id", "label", "split", "features")) as labeled_df:
        model = logistic.fit(labeled_df.filter(col("split") == "train"))
        if model is logistic.UNTRAINED:
            log.warning(
                "%s has no usable flows to train on, so no model is saved", location
            )
        else:
            save_model(spark, model, model_location)
            model = load_model(spark, model_location)
            log.info("Saved model %d", model.model_id)
        scored_df = checkpoint(model.score(labeled_df).drop("features"))
    counts = scored_df.filter(col("split") == "test").agg(
        *evaluation.confusion_aggregates(col("prediction"))
    )
    auc, accuracy = counts.select(
        evaluation.hard_auc(), evaluation.accuracy_pct()
    ).first()
    log.info("On the test flows: hard_auc=%s, accuracy_pct=%s", auc, accuracy)
    return scored_df.withColumn("test_hard_auc", lit(auc).cast("double"))


def export(
    spark: SparkSession, model_location: str, export_location: str
) -> LinearModel:
    """Export the current model in Spark ML format, overwriting any previous export."""
    require(model=model_location, output=export_location)
    model = load_model(spark, model_location)
    export_model(spark, model, export_location)
    log.info("Exported model %d", model.model_id)
    return model


def replay(
    spark: SparkSession, location: str, topic: str, file_format: str | None = None
) -> int:
    """Publish all flows to a topic or directory as JSON messages, and return the number sent."""
    require(input=location, topic=topic)
    return publish_flows(read_flows(spark, location, file_format), open_topic(topic))


def consume(job: Job, source: str, trigger_seconds: int | None = None) -> Job:
    """Process a topic's available messages, or run indefinitely if a trigger interval is given."""
    if trigger_seconds is None:
        return job.catch_up(open_topic(source))
    return job.follow(open_topic(source), trigger_seconds)


def track_address(
    spark: SparkSession,
    source: str,
    output: str,
    address: str,
    interval_seconds: int = INTERVAL_SECONDS,
    follow: bool = False,
) -> AddressTracker:
    """Populate ``ip_tracker`` from a topic. With ``follow``, keep running as messages arrive."""
    require(
        source=source, output=output, address=address, interval_seconds=interval_seconds
    )
    job = AddressTracker(spark, output, address, interval_seconds)
    return consume(job, source, interval_seconds if follow else None)


def track_popularity(
    spark: SparkSession,
    source: str,
    output: str,
    interval_seconds: int = INTERVAL_SECONDS,
    follow: bool = False,
) -> Monitor:
    """Populate ``popularity`` from a topic. With ``follow``, keep running as messages arrive."""
    require(source=source, output=output, interval_seconds=interval_seconds)
    job = Monitor(spark, output, interval_seconds=interval_seconds)
    return consume(job, source, interval_seconds if follow else None)


def monitor(
    spark: SparkSession,
    source: str,
    output: str,
    address: str,
    interval_seconds: int = INTERVAL_SECONDS,
    namespace: str | None = None,
    copy_to: str | None = None,
    follow: bool = False,
) -> Monitor:
    """Populate both ``ip_tracker`` and ``popularity`` from one topic, resuming any earlier run."""
    require(
        source=source, output=output, address=address, interval_seconds=interval_seconds
    )
    job = Monitor(spark, output, address, interval_seconds, namespace, copy_to)
    return consume(job, source, interval_seconds if follow else None)


def open_monitor_tables(
    spark: SparkSession, output: str, catalog: str, namespace: str
) -> tuple[KeyedTable, KeyedTable]:
    """Open ``ip_tracker`` and ``popularity`` in a catalog namespace, creating them if missing.

    The session catalog reads directly from ``output``. Other catalogs receive a copy of every row.
    """
    require(output=output, catalog=catalog, namespace=namespace)
    param_name = "namespace" if catalog == "spark_catalog" else "copy_to"
    kwargs = {param_name: f"{catalog}.{namespace}"}
    return tuple(
        KeyedTable(spark, spec, output, **kwargs) for spec in (IP_TRACKER, POPULARITY)
    )


def classify(
    spark: SparkSession,
    source: str,
    output: str,
    model_location: str,
    interval_seconds: int = INTERVAL_SECONDS,
    follow: bool = False,
) -> IntervalAccuracy:
    """Load the current model, then score a topic and report count and accuracy per interval."""
    require(
        source=source,
        output=output,
        model=model_location,
        interval_seconds=interval_seconds,
    )
    model = load_model(spark, model_location)
    job = IntervalAccuracy(spark, output, model, interval_seconds)
    return consume(job, source, interval_seconds if follow else None)


def classify_exports(
    spark: SparkSession,
    exports: str | DataFrame,
    topic: str,
    model_location: str,
    output: str,
    stop_after: int | None = None,
) -> RecordPredictions:
    """Publish and classify unsent CSV records. ``exports`` is a path or a DataFrame of lines."""
    require(topic=topic, model=model_location, output=output)
    job = RecordPredictions(spark, output, load_model(spark, model_location))
    lines = read_lines(spark, exports) if isinstance(exports, str) else exports
    publish_exports(lines, open_topic(topic), stop_after)
    return consume(job, topic)
