"""Command-line interface.

Any option that takes a value can also be set by an environment variable, such as
``FLOWGAUGE_MODEL`` for ``--model``.
"""

import argparse
import inspect
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowgauge import jobs, settings
from flowgauge.ingest import tracker, typed_flows
from flowgauge.ingest.address_stats import AddressStats
from flowgauge.ingest.csv_load import FullLoad, IncrementalLoad
from flowgauge.ml.models import load_model
from flowgauge.plans import features, loads, models, reports, streams
from flowgauge.reports.address import AddressRequest
from flowgauge.session import build_session
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import IP_TRACKER
from flowgauge.sources.flows import FORMATS, read_flows
from flowgauge.sources.topics import open_topic
from flowgauge.storage import qualify_path
from flowgauge.streaming import traffic
from flowgauge.streaming.alerts import TunnelAlerts
from flowgauge.streaming.archive import MessageArchive
from flowgauge.streaming.classifier import Predictions, VersionAccuracy
from flowgauge.streaming.learning import OnlineLearner
from flowgauge.streaming.monitor import WallClockMonitor
from flowgauge.streaming.newcomers import NewSources
from flowgauge.streaming.replay import PacedReplay
from flowgauge.streaming.replies import ReplyMatcher
from flowgauge.streaming.sessions import SourceSessions

# Job name -> (job class, option for its extra input if any, loader for that input).
STREAM_JOBS = {
    job_class.name: (job_class, option, loader)
    for job_class, option, loader in [
        (MessageArchive, None, None),
        (ReplyMatcher, None, None),
        (SourceSessions, None, None),
        (traffic.DistinctTraffic, None, None),
        (traffic.EventTimeStats, None, None),
        (traffic.MinuteEstimates, None, None),
        (traffic.SlidingTopSources, None, None),
        (traffic.SourceTotals, None, None),
        (
            traffic.WatchlistTracker,
            "input",
            lambda spark, location: spark.read.parquet(location),
        ),
        (NewSources, "input", partial(read_flows, columns=["src_ip"], numbered=False)),
        (OnlineLearner, "model", load_model),
        (Predictions, "model", load_model),
        (TunnelAlerts, "model", load_model),
        (VersionAccuracy, "model", lambda spark, location: location),
    ]
}

OPTIONS = {
    "job": {"help": "which streaming job to run", "choices": sorted(STREAM_JOBS)},
    "input": {"help": "file or folder to read"},
    "format": {
        "help": "format of the input; by default told by its names",
        "choices": FORMATS,
    },
    "output": {"help": "folder for the tables and the saved progress"},
    "topic": {"help": "folder of messages, or kafka://host:port/name"},
    "model": {"help": "location of the saved models"},
    "address": {"help": "source address to follow"},
    "traffic_type": {
        "help": "traffic type to report on",
        "default": settings.TRAFFIC_TYPE,
    },
    "start_date": {"help": "day/month/year", "default": settings.START_DATE},
    "end_date": {
        "help": "day/month/year; only its midnight counts",
        "default": settings.END_DATE,
    },
    "interval": {
        "help": "seconds per interval",
        "type": int,
        "default": settings.INTERVAL_SECONDS,
    },
    "every": {
        "help": "seconds between batches",
        "type": int,
        "default": settings.INTERVAL_SECONDS,
    },
    "namespace": {"help": "catalog namespace of the tables"},
    "copy_to": {"help": "namespace in another catalog whose tables get every row too"},
    "rate": {
        "help": "messages per second",
        "type": int,
        "default": settings.MESSAGES_PER_SECOND,
    },
    "start_epoch": {"help": "due time of the first message", "type": int, "default": 0},
    "delivery": {"help": "name under which a delivery is merged at most once"},
    "plan": {"help": "name of a plan in flowgauge.plans"},
    "data": {"help": "data folder with one <table>.parquet per table"},
    "once": {"help": "stop at the topic's present end", "action": "store_true"},
    "no_wait": {
        "help": "stamp due times without waiting for them",
        "action": "store_true",
    },
    "incremental": {
        "help": "load only files that were not loaded before",
        "action": "store_true",
    },
}


@dataclass(frozen=True)
class Subcommand:
    """A subcommand's handler and its required and optional :data:`OPTIONS`."""

    run: Callable[[SparkSession, Namespace], None]
    required: Sequence[str]
    optional: Sequence[str] = ()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report on the flows of one address."""
    request = AddressRequest(
        args.address, args.traffic_type, args.start_date, args.end_date
    )
    jobs.report_address(spark, args.input, request, args.format)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Populate the ip_tracker and popularity tables from a topic."""
    jobs.monitor(
        spark,
        args.topic,
        args.output,
        args.address,
        args.interval,
        args.namespace,
        args.copy_to,
        follow=not args.once,
    )


def _clock_monitor(spark: SparkSession, args: Namespace) -> None:
    """Populate ip_tracker and popularity by wall-clock time, one row per batch."""
    job = WallClockMonitor(
        spark, args.output, args.address, args.namespace, args.copy_to
    )
    jobs.consume(job, args.topic, None if args.once else args.interval)


def _track(spark: SparkSession, args: Namespace) -> None:
    """Populate only the ip_tracker table."""
    jobs.track_address(
        spark, args.topic, args.output, args.address, args.interval, not args.once
    )


def _popularity(spark: SparkSession, args: Namespace) -> None:
    """Populate only the popularity table."""
    jobs.track_popularity(spark, args.topic, args.output, args.interval, not args.once)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill ip_tracker from a topic's retained messages."""
    table = KeyedTable(spark, IP_TRACKER, args.output, args.namespace)
    tracker.backfill(
        table, open_topic(args.topic).read(spark), args.address, args.interval
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save the tunnel classifier."""
    jobs.train(spark, args.input, args.model, args.format)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Score a topic and report the accuracy per interval."""
    jobs.classify(
        spark, args.topic, args.output, args.model, args.interval, not args.once
    )


def _classify_exports(spark: SparkSession, args: Namespace) -> None:
    """Publish unsent records from CSV exports to a topic, and classify each once."""
    jobs.classify_exports(spark, args.input, args.topic, args.model, args.output)


def _export_model(spark: SparkSession, args: Namespace) -> None:
    """Export the current model as a Spark ML pipeline."""
    jobs.export(spark, args.model, args.output)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the additional streaming jobs on a topic."""
    job_class, option, loader = STREAM_JOBS[args.job]
    if option:
        settings.require(**{option: getattr(args, option)})
        job = job_class(spark, args.output, loader(spark, getattr(args, option)))
    else:
        job = job_class(spark, args.output)
    jobs.consume(job, args.topic, None if args.once else args.every)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish flows as JSON messages, as fast as possible."""
    jobs.replay(spark, args.input, args.topic, args.format)


def _paced_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish flows in order at a fixed rate, resuming any earlier replay."""
    flows = read_flows(spark, args.input, args.format)
    topic = open_topic(args.topic)
    replay_name = qualify_path(spark, args.input)
    PacedReplay(flows, topic, args.rate, args.start_epoch, replay_name).send(
        not args.no_wait
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports and quarantine malformed lines."""
    loader_class = IncrementalLoad if args.incremental else FullLoad
    loader_class(spark, args.output).run_on_files(args.input)


def _store_typed(spark: SparkSession, args: Namespace) -> None:
    """Write flows with typed columns, partitioned by day."""
    typed_df = typed_flows.to_typed(read_flows(spark, args.input, args.format))
    typed_flows.write_day_partitions(typed_df, args.output)


def _merge_stats(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of flows into the stored per-address statistics."""
    columns = ["src_ip", "total_fwd_packet"]
    flows = read_flows(spark, args.input, args.format, columns, numbered=False)
    AddressStats(spark, args.output).merge(flows, args.delivery)


def find_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a plan function by name."""
    plans = {
        plan_name: plan
        for module in (reports, loads, features, models, streams)
        for plan_name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not plan_name.startswith("_")
    }
    if name not in plans:
        raise settings.SettingsError(
            f"no plan {name!r}; choose from {', '.join(sorted(plans))}"
        )
    return plans[name]


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a plan on a data directory, and show its result or write it to a new directory."""
    result = find_plan(args.plan)(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


COMMANDS = {
    "report": Subcommand(
        _report,
        ["input", "address"],
        ["traffic_type", "start_date", "end_date", "format"],
    ),
    "monitor": Subcommand(
        _monitor,
        ["topic", "output", "address"],
        ["interval", "namespace", "copy_to", "once"],
    ),
    "clock-monitor": Subcommand(
        _clock_monitor,
        ["topic", "output", "address"],
        ["interval", "namespace", "copy_to", "once"],
    ),
    "track": Subcommand(_track, ["topic", "output", "address"], ["interval", "once"]),
    "popularity": Subcommand(_popularity, ["topic", "output"], ["interval", "once"]),
    "backfill": Subcommand(
        _backfill, ["topic", "output", "address"], ["interval", "namespace"]
    ),
    "train": Subcommand(_train, ["input", "model"], ["format"]),
    "classify": Subcommand(
        _classify, ["topic", "output", "model"], ["interval", "once"]
    ),
    "classify-exports": Subcommand(
        _classify_exports, ["input", "topic", "output", "model"]
    ),
    "export-model": Subcommand(_export_model, ["model", "output"]),
    "stream": Subcommand(
        _stream, ["job", "topic", "output"], ["model", "input", "every", "once"]
    ),
    "replay": Subcommand(_replay, ["input", "topic"], ["format"]),
    "paced-replay": Subcommand(
        _paced_replay, ["input", "topic"], ["rate", "start_epoch", "no_wait", "format"]
    ),
    "load": Subcommand(_load, ["input", "output"], ["incremental"]),
    "store-typed": Subcommand(_store_typed, ["input", "output"], ["format"]),
    "merge-stats": Subcommand(
        _merge_stats, ["input", "output", "delivery"], ["format"]
    ),
    "run": Subcommand(_run, ["plan", "data"], ["output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        required_group = subparser.add_argument_group("required options")
        for option in (*command.required, *command.optional):
            option_kwargs = dict(OPTIONS[option])
            env_value = os.environ.get(f"FLOWGAUGE_{option.upper()}")
            if env_value and "action" not in option_kwargs:
                option_kwargs["default"] = env_value
            group = required_group if option in command.required else subparser
            group.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. All missing settings are reported together, before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    command = COMMANDS[args.command]
    try:
        settings.require(
            **{option: getattr(args, option) for option in command.required}
        )
        command.run(SparkSession.getActiveSession() or build_session(), args)
    except settings.SettingsError as error:
        parser.error(str(error))
