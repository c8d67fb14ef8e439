"""Encode flows as JSON messages and decode them with a fixed schema."""

import ipaddress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, to_json, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from flowgauge.functions.json_text import restore_number_literal, json_object
from flowgauge.functions.numbers import (
    decimal_number,
    finite,
    finite_double_array,
    float32_array,
)
from flowgauge.operators.projection import with_columns_no_pushdown
from flowgauge.schema import FEATURE_HEADERS, FEATURES, FLOW_COLUMNS, HEADERS

# Fields that a job can request, mapped to their JSON keys in the payload.
_TEXT_FIELDS = {
    "src_ip": "Src IP",
    "dst_ip": "Dst IP",
    "label1": "Label1",
    "label2": "Label2",
}
_NUMBER_FIELDS = {"flow_time": "Timestamp", "packets": "Total Fwd Packet"}


def _get_payload_fields(field: str) -> list[StructField]:
    if field == "features":
        return [StructField(header, FloatType()) for header in FEATURE_HEADERS]
    if field in _NUMBER_FIELDS:
        return [StructField(_NUMBER_FIELDS[field], DoubleType())]
    return [StructField(_TEXT_FIELDS[field], StringType())]


def _extract_feature_values(struct_col: str) -> Column:
    values = ", ".join(f"{struct_col}.`{header}`" for header in FEATURE_HEADERS)
    return expr(f"array({values})")


def _extract_field_value(field: str) -> Column:
    typed, strings = col("_typed"), col("_texts")
    if field == "features":
        fallback = when(
            strings.isNotNull(), float32_array(_extract_feature_values("_texts"))
        )
        return when(typed.isNotNull(), _extract_feature_values("_typed")).otherwise(
            fallback
        )
    if field in _NUMBER_FIELDS:
        key = _NUMBER_FIELDS[field]
        return finite(coalesce(typed[key], decimal_number(strings[key])))
    key = _TEXT_FIELDS[field]
    return restore_number_literal(
        coalesce(typed[key], strings[key]), col("payload"), key
    )


def decode_all(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the requested flow fields and ``decoded``, true if the payload is a single JSON object.

    Available fields are ``src_ip``, ``dst_ip``, ``label1`` and ``label2`` (strings), ``flow_time``
    and ``packets`` (finite doubles), and ``features`` (32-bit floats, including the packet count).
    Only requested fields are converted. An invalid value becomes null without affecting others.

    Numbers are first parsed as JSON numbers, which is much faster than casting from strings.
    Payloads that fail this, usually because of quoted numbers, are reparsed with a string schema.
    """
    json_fields = [
        json_field for field in fields for json_field in _get_payload_fields(field)
    ]
    string_schema = StructType(
        [StructField(json_field.name, StringType()) for json_field in json_fields]
    )
    payload = col("payload")
    parsed_df = messages.withColumn(
        "_typed", json_object(payload, StructType(json_fields))
    ).withColumn(
        "_texts", when(col("_typed").isNull(), json_object(payload, string_schema))
    )
    is_decoded = col("_typed").isNotNull() | col("_texts").isNotNull()
    values = {field: _extract_field_value(field) for field in fields}
    return with_columns_no_pushdown(parsed_df, decoded=is_decoded, **values).drop(
        "_typed", "_texts"
    )


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode as in :func:`decode_all`, dropping payloads that are not a single JSON object."""
    decoded_df = decode_all(messages, *fields).filter("decoded")
    return decoded_df.select("message_id", "received_at", *fields)


def decode_for_source(messages: DataFrame, src_ip: str, *fields: str) -> DataFrame:
    """Decode the messages from ``src_ip``. Payloads that cannot contain it are not parsed."""
    if _is_plain_address(src_ip):
        payload = col("payload")
        messages = messages.filter(payload.contains(src_ip) | payload.contains("\\u00"))
    return decode(messages, "src_ip", *fields).filter(col("src_ip") == src_ip)


def _is_plain_address(text: str) -> bool:
    """Return whether ``text`` is an IP that JSON encodes only verbatim or with ``\\u00..`` escapes."""
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return "%" not in text


def with_payload(flows: DataFrame) -> DataFrame:
    """Add a ``payload`` column that serializes each flow as a JSON object with all 81 keys.

    The timestamp and features become JSON numbers, or null if they are not finite decimal numbers.
    """
    numeric_cols = ["flow_time", *FEATURES]
    numeric_exprs = {
        name: f"get(_numbers, {index})" for index, name in enumerate(numeric_cols)
    }
    headers = dict(zip(FLOW_COLUMNS, HEADERS))
    field_exprs = (
        f"{numeric_exprs.get(name, name)} AS `{header}`"
        for name, header in headers.items()
    )
    record = expr(f"struct({', '.join(field_exprs)})")
    numbers = finite_double_array(expr(f"array({', '.join(numeric_cols)})"))
    return (
        flows.withColumn("_numbers", numbers)
        .withColumn("payload", to_json(record, {"ignoreNullFields": "false"}))
        .drop("_numbers")
    )
