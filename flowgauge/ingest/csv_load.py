"""Validated loads of CSV exports: every line is loaded, quarantined or counted as skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_if, lit, trim, when

from flowgauge.functions.csv_text import csv_fields
from flowgauge.functions.flows import forward_packets
from flowgauge.operators.projection import array_to_columns, with_columns_no_pushdown
from flowgauge.operators.stats import total
from flowgauge.schema import FLOW_COLUMNS, TEXT_RECORD_SCHEMA
from flowgauge.sources.lines import discover_new_files, read_lines
from flowgauge.storage import (
    cached,
    list_partition_values,
    read_or_empty,
    replace_partitions,
)

_LINEAGE_COLUMNS = ("line_id", "file_name", "line_no", "status")
_LINEAGE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, status STRING"
_RECORDS_SCHEMA = f"{_LINEAGE_SCHEMA}, {TEXT_RECORD_SCHEMA}"
_REJECTS_SCHEMA = f"{_LINEAGE_SCHEMA}, line_text STRING"
_LOAD_LOG_SCHEMA = (
    "file_name STRING, n_lines BIGINT, n_skipped BIGINT, n_loaded BIGINT, n_rejected BIGINT, "
    "total_packets DOUBLE"
)


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding ``fields`` and ``status`` columns.

    Each file's first line and blank lines are ``skipped``. Other lines are ``ok``, ``short`` or
    ``long`` depending on their field count, or ``broken`` if their quoting is invalid.
    """
    text = col("line_text")
    n_fields = array_size("fields")
    status = (
        when((col("line_no") == 1) | (trim(text) == ""), "skipped")
        .when(n_fields == len(FLOW_COLUMNS), "ok")
        .when(n_fields < len(FLOW_COLUMNS), "short")
        .when(n_fields > len(FLOW_COLUMNS), "long")
        .otherwise("broken")
    )
    return with_columns_no_pushdown(lines, fields=csv_fields(text)).withColumn(
        "status", status
    )


def with_flow_columns(parsed_df: DataFrame) -> DataFrame:
    """Expand ``fields`` into the schema's 81 string columns. Empty and missing fields are null."""
    return parsed_df.select(*_LINEAGE_COLUMNS, array_to_columns("fields", FLOW_COLUMNS))


def well_formed_records(lines: DataFrame) -> DataFrame:
    """Return the lines with exactly 81 fields, expanded into flow columns."""
    return with_flow_columns(split_lines(lines).filter(col("status") == "ok"))


def _is_rejected() -> Column:
    return ~col("status").isin("ok", "skipped")


class _LoadTables:
    """The ``flows`` and ``quarantine`` tables in an output directory, partitioned by run."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def flows(self) -> DataFrame:
        """Read the loaded records with their source file and line number."""
        return self._read("flows", _RECORDS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Read the malformed lines with their source file, line number and raw text."""
        return self._read("quarantine", _REJECTS_SCHEMA)

    def _store(self, parsed_df: DataFrame, is_record: Column, run: int) -> None:
        tables = {
            "flows": with_flow_columns(parsed_df.filter(is_record)),
            "quarantine": parsed_df.filter(_is_rejected()).select(
                *_LINEAGE_COLUMNS, "line_text"
            ),
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.output}/{name}/run={run}")

    def _last_logged_run(self) -> int:
        return max(
            list_partition_values(self.spark, f"{self.output}/load_log", "run"),
            default=0,
        )

    def _read(self, name: str, columns: str) -> DataFrame:
        df = read_or_empty(self.spark, f"{self.output}/{name}", f"{columns}, run INT")
        return df.filter(col("run") <= self._last_logged_run()).drop("run")


class FullLoad(_LoadTables):
    """Loads a whole export at once. Reruns are idempotent and overwrite the previous load."""

    def run(self, lines: DataFrame) -> None:
        """Write every record to ``flows``, and also write malformed ones to ``quarantine``."""
        with cached(split_lines(lines)) as parsed_df:
            self._store(parsed_df, is_record=col("status") != "skipped", run=0)

    def run_on_files(self, location: str) -> None:
        """Load the CSV files at a location."""
        self.run(read_lines(self.spark, location))


class IncrementalLoad(_LoadTables):
    """Loads the well-formed lines of files as they arrive, each file exactly once.

    Each run writes its own partition of both tables, then commits by writing to ``load_log``.
    Readers ignore the rows of an uncommitted run, and the next run overwrites them.
    """

    def run(self, lines: DataFrame) -> None:
        """Load the files in ``lines`` that are not yet in the load log. Files must be complete."""
        run = self._last_logged_run() + 1
        is_ok = col("status") == "ok"
        with cached(
            split_lines(lines.join(self.log(), "file_name", "left_anti"))
        ) as parsed_df:
            if parsed_df.isEmpty():
                return
            self._store(parsed_df, is_record=is_ok, run=run)
            per_file = with_flow_columns(parsed_df).groupBy("file_name")
            log = per_file.agg(
                count("*").alias("n_lines"),
                count_if(col("status") == "skipped").alias("n_skipped"),
                count_if(is_ok).alias("n_loaded"),
                count_if(_is_rejected()).alias("n_rejected"),
                total(when(is_ok, forward_packets())).alias("total_packets"),
            )
            replace_partitions(
                log.withColumn("run", lit(run)), f"{self.output}/load_log", "run"
            )

    def run_on_files(self, location: str) -> None:
        """Discover and load new CSV files at a location."""
        for files in discover_new_files(self.spark, location, self.log()):
            self.run(read_lines(self.spark, location, only=files))

    def log(self) -> DataFrame:
        """Read the load log, which has one row per file."""
        return self._read("load_log", _LOAD_LOG_SCHEMA)
