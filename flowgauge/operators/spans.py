"""Time ranges covered by a batch, used to build predicates for file skipping."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from flowgauge.functions.numbers import floor_div

MAX_TIME_RANGES = 64


@dataclass(frozen=True)
class TimeRangeSet:
    """A sorted set of half-open ``[start, end)`` ranges in epoch seconds.

    Using multiple ranges prevents one very late row from forcing a scan of all intervening data.
    """

    stretches: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, ranges: Iterable[tuple[int, int]], bridged: int = 0) -> Self:
        """Build a set, merging ranges that overlap or are at most ``bridged`` seconds apart."""
        merged = []
        for start, end in sorted(ranges):
            if merged and start <= merged[-1][1] + bridged:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        return cls(tuple(merged))

    @property
    def start(self) -> int:
        """The inclusive start of the first range, in epoch seconds."""
        return self.stretches[0][0]

    @property
    def end(self) -> int:
        """The exclusive end of the last range, in epoch seconds."""
        return self.stretches[-1][1]

    def widen(self, before: int = 0, after: int = 0) -> Self:
        """Return a new set with each range padded by ``before`` and ``after`` seconds."""
        return self.covering(
            (start - before, end + after) for start, end in self.stretches
        )

    def overlaps(self, min_time: Column, max_time: Column) -> Column:
        """Return a predicate that checks whether ``[min_time, max_time]`` overlaps any range."""

        def to_timestamp(epoch_seconds: int) -> Column:
            return timestamp_seconds(lit(epoch_seconds))

        predicates = (
            (max_time >= to_timestamp(start)) & (min_time < to_timestamp(end))
            for start, end in self.stretches
        )
        return reduce(operator.or_, predicates)

    def holds(self, timestamp: Column) -> Column:
        """Return a predicate that checks whether ``timestamp`` falls within any range."""
        return self.overlaps(timestamp, timestamp)

    def periods(self, period_seconds: int) -> set[int]:
        """Return the indices of the epoch-aligned periods that overlap any range."""
        return {
            period
            for start, end in self.stretches
            for period in range(
                start // period_seconds, (end - 1) // period_seconds + 1
            )
        }


def span_of(df: DataFrame, time_col: str, cell_seconds: int) -> TimeRangeSet | None:
    """Return time ranges covering every value of ``time_col``, or ``None`` if ``df`` is empty.

    Each non-empty time bucket of ``cell_seconds`` contributes one range. For a long backlog, the
    buckets are widened until there are at most :data:`MAX_TIME_RANGES`, which bounds the number of
    rows collected to the driver.
    """
    epoch_seconds = unix_seconds(time_col)
    buckets_df = df.groupBy(floor_div(epoch_seconds, cell_seconds)).agg(
        F.min(epoch_seconds), F.max(epoch_seconds) + 1
    )
    buckets = buckets_df.coalesce(1).head(MAX_TIME_RANGES + 1)
    if len(buckets) > MAX_TIME_RANGES:
        return span_of(df, time_col, cell_seconds * MAX_TIME_RANGES // 2)
    return (
        TimeRangeSet.covering((bucket[1:] for bucket in buckets), bridged=cell_seconds)
        if buckets
        else None
    )
