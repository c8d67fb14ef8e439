"""Definitions of the traffic monitor's two output tables."""

from flowgauge.sinks.keyed import TableSpec

IP_TRACKER = TableSpec(
    name="ip_tracker",
    columns="time TIMESTAMP, ip_address STRING, max FLOAT, min FLOAT, avg FLOAT, std FLOAT",
    key=("time",),
)

POPULARITY = TableSpec(
    name="popularity",
    columns=(
        "time TIMESTAMP, address1 STRING, address2 STRING, address3 STRING, "
        "value1 INT, value2 INT, value3 INT"
    ),
    key=("time",),
)
