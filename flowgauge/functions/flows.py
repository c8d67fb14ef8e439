"""Expressions that parse and derive values from the string columns of a flow table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, split, when

from flowgauge.functions.numbers import decimal_number, finite
from flowgauge.functions.times import utc_day, valid_epoch
from flowgauge.schema import FEATURES, TUNNEL_LABELS


def forward_packets() -> Column:
    """Return the forward packet count, or null if it is not a finite decimal number."""
    return finite(decimal_number(col("total_fwd_packet")))


def flow_epoch() -> Column:
    """Return the flow start time in epoch seconds, or null if it is not a decimal number."""
    return decimal_number(col("flow_time"))


def valid_flow_epoch() -> Column:
    """Return the flow start time in epoch seconds, or null if it is outside 1970-2099."""
    return valid_epoch(flow_epoch())


def flow_day() -> Column:
    """Return the flow's UTC start date, or null if its start time is invalid."""
    return utc_day(valid_flow_epoch())


def tunnel_label() -> Column:
    """Return 1 for VPN and Tor flows, else 0. The encoding is independent of class frequency."""
    return when(col("label1").isin(*TUNNEL_LABELS), 1).otherwise(0)


def feature_columns() -> Column:
    """Return the feature columns as one array in model order.

    Array operations compile to one small loop. An expression per column would compile to a
    method too large for the JVM to optimise.
    """
    return expr(f"array({', '.join(FEATURES)})")


def feature_name(index: Column) -> Column:
    """Return the feature column name at a zero-based index in model order."""
    return split(lit(",".join(FEATURES)), ",")[index]
