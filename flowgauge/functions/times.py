"""UTC dates and intervals, computed from epoch time so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from flowgauge.functions.numbers import floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_START_OF_2100 = 4_102_444_800
_DAY_MONTH_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def valid_epoch(epoch: Column) -> Column:
    """Return epoch seconds within 1970-2099, or null otherwise (e.g. for epoch milliseconds)."""
    return when((epoch >= 0) & (epoch < _START_OF_2100), epoch)


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(floor(epoch), DAY).cast("int"))


def interval_start(epoch: Column, interval_seconds: int) -> Column:
    """Return the start timestamp of the epoch-aligned interval containing ``epoch``."""
    return timestamp_seconds(
        floor_div(floor(epoch), interval_seconds) * interval_seconds
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return unix_micros(end) - unix_micros(start)


def midnight_epoch(text: Column) -> Column:
    """Epoch seconds of the midnight that begins a day/month/year date; null if there is none."""
    date = regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date")
    return when(text.rlike(_DAY_MONTH_YEAR), unix_date(date).cast("bigint") * DAY)
