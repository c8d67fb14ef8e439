"""Read tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge import schema

TABLE_SCHEMAS = {
    "flows": schema.FLOWS_SCHEMA,
    "flow_messages": schema.MESSAGES_SCHEMA,
    "capture_lines": schema.LINES_SCHEMA,
    "report_requests": schema.REPORT_REQUESTS_SCHEMA,
    "tracker_writes": schema.TRACKER_WRITES_SCHEMA,
    "popularity_writes": schema.POPULARITY_WRITES_SCHEMA,
    "saved_models": schema.MODELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its schema in :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
