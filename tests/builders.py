"""Builders for small synthetic flows, messages and tables used in tests."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowgauge.schema import FEATURES, FLOW_COLUMNS, FLOWS_SCHEMA, HEADERS
from flowgauge.session import create_local_df
from flowgauge.settings import TRACKED_ADDRESS
from flowgauge.sources.tables import TABLE_SCHEMAS

# 2016-02-24 00:00:00 UTC.
BASE_EPOCH = 1_456_272_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the UTC timestamp ``seconds`` after :data:`BASE_EPOCH`."""
    return dt.datetime.fromtimestamp(BASE_EPOCH, dt.UTC) + dt.timedelta(seconds=seconds)


def make_flow(**columns) -> dict:
    """Build a valid P2P flow from the tracked address on 2016-02-23, with column overrides."""
    defaults = {
        "src_ip": TRACKED_ADDRESS,
        "dst_ip": "192.0.2.1",
        "flow_time": str(BASE_EPOCH - 100),
        **dict.fromkeys(FEATURES, "1"),
        "label1": "Direct",
        "label2": "P2P",
    }
    return defaults | columns


def make_flow_rows(flows: list[dict]) -> list[tuple]:
    """Build flow table rows with sequential IDs starting at 1."""
    return [
        (flow_id, *record.values()) for flow_id, record in enumerate(flows, start=1)
    ]


def make_flows_df(spark, flows: list[dict]):
    return create_local_df(spark, make_flow_rows(flows), FLOWS_SCHEMA)


def payload(record: dict) -> str:
    return json.dumps(
        {header: record[name] for header, name in zip(HEADERS, FLOW_COLUMNS)}
    )


def make_message(message_id: int, seconds: float, **columns) -> tuple:
    """Build a message table row whose payload comes from :func:`make_flow`."""
    return (
        message_id,
        0,
        message_id,
        timestamp_at(seconds),
        None,
        payload(make_flow(**columns)),
    )


def csv_line(record: dict, quote_all: bool = False) -> str:
    def format_field(value):
        text = "" if value is None else str(value).replace("\n", " ")
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, record.values()))


def write_table(path: Path, columns: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file, creating parent directories if needed."""
    fields = [column.split() for column in columns.split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_empty_tables(data_dir: Path) -> None:
    """Write an empty Parquet file for every table."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, [])


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as tuples in ascending order, nulls first, with UTC timestamps."""
    rows = (tuple(record.values()) for record in df.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
