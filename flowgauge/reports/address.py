"""Report on a single address's flows, filtered by traffic type and date range."""

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number

from flowgauge import settings
from flowgauge.functions.flows import flow_epoch, forward_packets
from flowgauge.functions.numbers import finite
from flowgauge.operators.stats import build_stats_aggs

PREVIEW_COLUMNS = (
    "src_ip",
    "dst_ip",
    "flow_time",
    "total_fwd_packet",
    "label1",
    "label2",
)
PREVIEW_SIZE = 20


def _parse_utc_date(date: str) -> dt.datetime:
    try:
        return dt.datetime.strptime(date, "%d/%m/%Y").replace(tzinfo=dt.UTC)
    except ValueError:
        raise settings.SettingsError(f"{date!r} is no day/month/year date") from None


@dataclass(frozen=True)
class AddressRequest:
    """Filter criteria for an address report.

    The range runs from 00:00 UTC on the start date to 00:00 UTC on the end date, inclusive, so
    flows after midnight on the end date are excluded.
    """

    address: str = settings.TRACKED_ADDRESS
    traffic_type: str = settings.TRAFFIC_TYPE
    start_date: str = settings.START_DATE
    end_date: str = settings.END_DATE

    def __post_init__(self) -> None:
        settings.require(**asdict(self))
        self.midnights()

    def __str__(self) -> str:
        return f"{self.traffic_type} flows of {self.address}, {self.start_date} to {self.end_date}"

    def midnights(self) -> tuple[dt.datetime, dt.datetime]:
        """Return the start and end of the range as UTC datetimes."""
        return _parse_utc_date(self.start_date), _parse_utc_date(self.end_date)


def filter_requested_flows(flows_df: DataFrame, request: AddressRequest) -> DataFrame:
    """Return the flows matching the request, with a numeric ``packets`` column.

    Accepts the raw string table, where flows with unparseable timestamps are dropped, or the typed
    table, where only the requested day partitions are read.
    """
    start, end = request.midnights()
    if dict(flows_df.dtypes)["flow_time"] == "string":
        in_range = flow_epoch().between(start.timestamp(), end.timestamp())
        packets = forward_packets()
    else:
        partition_filter = col("day").between(start.date(), end.date())
        in_range = partition_filter & col("flow_time").between(start, end)
        packets = finite(col("total_fwd_packet").cast("double"))
    is_match = (col("src_ip") == request.address) & (
        col("label2") == request.traffic_type
    )
    matched_df = flows_df.filter(is_match & in_range)
    return matched_df.select("flow_id", *PREVIEW_COLUMNS, packets.alias("packets"))


def summary(matched_df: DataFrame, request: AddressRequest) -> DataFrame:
    """Return one row with the flow count and packet statistics (0 and nulls for empty input)."""
    address = lit(request.address).alias("ip_address")
    return matched_df.agg(
        address, count("*").alias("n_flows"), *build_stats_aggs("packets")
    )


def get_first_flows(matched_df: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return a single source's first flows in export order, with a 1-based ``position``."""
    position = row_number().over(Window.partitionBy("src_ip").orderBy("flow_id"))
    preview_df = matched_df.orderBy("flow_id").limit(limit)
    return preview_df.select("flow_id", position.alias("position"), *PREVIEW_COLUMNS)
