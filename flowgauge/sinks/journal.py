"""An append-only table for per-message streaming state.

A job that accepts arbitrarily late data can never evict its state, so unbounded state is stored
here instead of on the executors. The table is partitioned by time period, so a batch reads only the
periods it touches, and by batch ID, so a retry overwrites the previous attempt.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from flowgauge.functions.numbers import floor_div
from flowgauge.operators.spans import TimeRangeSet, span_of
from flowgauge.session import create_local_df
from flowgauge.storage import exists, list_partition_values, replace_partitions

# Reading a period lists all of its batch partitions: at most 60 with a 2-second trigger.
PERIOD_SECONDS = 120
_MAX_PROBES = 16


class Journal:
    """A table with the given ``columns``, partitioned by ``time_col`` period and batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        time_col: str,
        period_seconds: int = PERIOD_SECONDS,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = f"{columns}, period BIGINT, batch BIGINT"
        self.time = time_col
        self.period_seconds = period_seconds

    def span_of(self, df: DataFrame) -> TimeRangeSet | None:
        """Return the time ranges ``df`` would cover in the journal, or ``None`` if it is empty."""
        return span_of(df, self.time, self.period_seconds)

    def append(self, df: DataFrame, batch_id: int, time_ranges: TimeRangeSet) -> None:
        """Write a batch's rows, which must fall within ``time_ranges``."""
        period = floor_div(unix_seconds(self.time), self.period_seconds)
        output_df = df.withColumns({"period": period, "batch": lit(batch_id)})
        replace_partitions(
            output_df.hint("rebalance", "period"), self.location, "period", "batch"
        )
        uncached_periods = time_ranges.periods(self.period_seconds) - self._periods
        if len(uncached_periods) > _MAX_PROBES:
            del self._periods
        else:
            self._periods.update(
                p for p in uncached_periods if exists(self.spark, self._folder(p))
            )

    def read(
        self, time_ranges: TimeRangeSet | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read rows with their ``batch``, optionally limited to time ranges or earlier batches."""
        if time_ranges is None:
            df = self._load(self._periods)
        else:
            periods = time_ranges.periods(self.period_seconds) & self._periods
            df = self._load(periods).filter(time_ranges.holds(col(self.time)))
        return df if before_batch is None else df.filter(col("batch") < before_batch)

    def unseen(
        self, messages_df: DataFrame, batch_id: int, time_ranges: TimeRangeSet
    ) -> DataFrame:
        """Deduplicate messages against earlier batches.

        Duplicates share a timestamp, so only ``time_ranges`` needs to be scanned.
        """
        return messages_df.join(
            self.read(time_ranges, before_batch=batch_id), "message_id", "left_anti"
        )

    def extent(self, before_batch: int) -> tuple[int, int] | None:
        """Return the min and max epoch second of earlier batches, reading at most two periods."""

        def has_earlier_batch(period: int) -> bool:
            batch_ids = list_partition_values(self.spark, self._folder(period), "batch")
            return any(batch_id < before_batch for batch_id in batch_ids)

        periods = sorted(self._periods)
        boundary_periods = {
            next(filter(has_earlier_batch, order), None)
            for order in (periods, periods[::-1])
        }
        if None in boundary_periods:
            return None
        time_ranges = self.span_of(
            self._load(boundary_periods).filter(col("batch") < before_batch)
        )
        return time_ranges.start, time_ranges.end - 1

    @cached_property
    def _periods(self) -> set[int]:
        """Cached period partition values, kept up to date by the journal's single writer."""
        return set(list_partition_values(self.spark, self.location, "period"))

    def _folder(self, period: int) -> str:
        return f"{self.location}/period={period}"

    def _load(self, periods: Iterable[int]) -> DataFrame:
        partition_paths = [self._folder(period) for period in periods]
        if not partition_paths:
            return create_local_df(self.spark, [], self.schema).drop("period")
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*partition_paths).drop("period")
