"""Plans for batch ingestion and incremental table updates."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from flowgauge import jobs
from flowgauge.functions.numbers import count_non_null
from flowgauge.ingest import tracker, typed_flows
from flowgauge.ingest.address_stats import AddressStats
from flowgauge.ingest.csv_load import FullLoad, IncrementalLoad, well_formed_records
from flowgauge.operators.ordered import add_row_numbers
from flowgauge.reports.address import PREVIEW_COLUMNS
from flowgauge.schema import FLOW_COLUMNS
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sinks.keyed import KeyedTable
from flowgauge.sinks.monitor_tables import IP_TRACKER
from flowgauge.sources.deliveries import split_into_batches
from flowgauge.sources.tables import read_table
from flowgauge.storage import new_scratch_dir


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines and return each stored record's status and preview columns."""
    loader = FullLoad(spark, new_scratch_dir(spark, "csv_ingest"))
    loader.run(read_table(spark, data_dir, "capture_lines"))
    n_non_null = count_non_null(array(*FLOW_COLUMNS)).alias("n_filled")
    return loader.flows().select("line_id", "status", *PREVIEW_COLUMNS, n_non_null)


def csv_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files incrementally in two runs and return the per-file load log.

    The first run sees a subset of the files. The second sees all and skips those already loaded.
    """
    lines_df = read_table(spark, data_dir, "capture_lines")
    loader = IncrementalLoad(spark, new_scratch_dir(spark, "csv_incremental_load"))
    first_batch_df, *_ = split_into_batches(lines_df, 2, order=F.hash("file_name"))
    loader.run(first_batch_df)
    loader.run(lines_df)
    return loader.log()


def typed_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flows with typed columns, partitioned by day, and return per-partition counts."""
    location = new_scratch_dir(spark, "typed_flows")
    typed_flows.write_day_partitions(
        typed_flows.to_typed(read_table(spark, data_dir, "flows")), location
    )
    return typed_flows.daily_counts(typed_flows.read_typed_flows(spark, location))


def address_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-address statistics for the historical flows, then merge in the CSV batch."""
    stats = AddressStats(spark, new_scratch_dir(spark, "address_stats"))
    stats.merge(read_table(spark, data_dir, "flows"), delivery="history")
    lines_df = read_table(spark, data_dir, "capture_lines")
    stats.merge(well_formed_records(lines_df), delivery="capture")
    return stats.read().drop("n_measured")


def tracker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the write log into ``ip_tracker`` in batches and return the resulting table."""
    table = KeyedTable(spark, IP_TRACKER, new_scratch_dir(spark, "tracker_upsert"))
    writes_df = read_table(spark, data_dir, "tracker_writes")
    for batch_df in split_into_batches(writes_df, 2, order=col("write_id")):
        tracker.apply_writes(table, batch_df)
    return table.read()


def monitor_tables_live_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows seen by readers that open the monitor tables between writes and scan later."""
    namespace = f"monitor_{uuid.uuid4().hex}"
    n_batches = 4
    output_dir = new_scratch_dir(spark, "monitor")
    tables = jobs.open_monitor_tables(spark, output_dir, "spark_catalog", namespace)
    log_dfs = (
        read_table(spark, data_dir, name)
        for name in ("tracker_writes", "popularity_writes")
    )
    reader_dfs = []
    for table, log_df in zip(tables, log_dfs):
        writes_df, n_writes = add_row_numbers(log_df, ["write_id"], "number")
        for batch_number in range(1, n_batches + 1):
            n_applied, batch_end = (
                n_writes * step // n_batches
                for step in (batch_number - 1, batch_number)
            )
            tracker.apply_writes(
                table, writes_df.filter(col("number").between(n_applied + 1, batch_end))
            )
            name = table.spec.name
            metadata_cols = lit(name).alias("table_name"), lit(batch_number).alias(
                "opened_after"
            )
            reader_dfs.append(
                spark.table(f"{namespace}.{name}").select(*metadata_cols, "*")
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reader_dfs)


def tracker_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``ip_tracker`` from retained messages and return it with each row's origin."""
    table = KeyedTable(spark, IP_TRACKER, new_scratch_dir(spark, "tracker_backfill"))
    tracker.apply_writes(table, read_table(spark, data_dir, "tracker_writes"))
    messages_df = read_table(spark, data_dir, "flow_messages")
    recomputed_df = tracker.backfill(table, messages_df, TRACKED_ADDRESS)
    origins_df = recomputed_df.select("time", lit("recomputed").alias("origin"))
    return table.read().join(origins_df, "time", "left").fillna({"origin": "stored"})
