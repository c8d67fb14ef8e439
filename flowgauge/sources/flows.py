"""Read the flow table from Parquet or directly from CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowgauge.schema import FLOW_COLUMNS, FLOWS_SCHEMA, HEADERS
from flowgauge.settings import SettingsError
from flowgauge.sources.lines import add_line_numbers, file_position
from flowgauge.storage import list_children

FORMATS = ("csv", "parquet", "typed")


def detect_format(spark: SparkSession, location: str) -> str:
    """Infer one of :data:`FORMATS` from the name of a location's first entry, or its own name."""
    entry_name = next(
        list_children(spark, location), location.rpartition("/")[2]
    ).lower()
    if entry_name.startswith("day="):
        return "typed"
    return "csv" if ".csv" in entry_name else "parquet"


def read_flows(
    spark: SparkSession,
    location: str,
    file_format: str | None = None,
    columns: Sequence[str] = FLOW_COLUMNS,
    numbered: bool = True,
) -> DataFrame:
    """Read ``flow_id`` and the requested string ``columns`` from CSV files or a Parquet table.

    CSV records are numbered from 1 by file path and line, independent of input splits. Jobs that
    only need ordering can skip that pass with ``numbered=False``; ``flow_id`` is then a sort key.
    """
    file_format = file_format or detect_format(spark, location)
    if file_format == "csv":
        flows = _read_csv_exports(spark, location, columns)
        if numbered:
            flows = add_line_numbers(flows, "flow_id", "flow_id", per_file=False)
    elif file_format == "parquet":
        flows = spark.read.schema(FLOWS_SCHEMA).parquet(location)
    else:
        raise SettingsError(
            f"this job reads flows as csv or parquet text, not {file_format}"
        )
    return flows.select("flow_id", *columns)


def _read_csv_exports(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV files with a common header, which may have extra or reordered columns."""
    raw_df = spark.read.csv(location, header=True, escape='"', enforceSchema=False)
    headers = dict(zip(FLOW_COLUMNS, HEADERS))
    if missing := [
        headers[name] for name in columns if headers[name] not in raw_df.columns
    ]:
        raise SettingsError(
            f"the header of {location} lacks: {', '.join(map(repr, missing))}"
        )
    selected_cols = (col(headers[name]).alias(name) for name in columns)
    return raw_df.select(file_position().alias("flow_id"), *selected_cols)
