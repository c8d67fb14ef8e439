"""Aggregate statistics over many overlapping integer ranges.

A direct range join grows with the number of ranges times the number of positions. Instead,
positions are pre-aggregated into blocks of 1, 64, 64^2, ... and each range is decomposed into the
largest blocks that fit, as in a segment tree. A range then matches at most 126 blocks per level,
regardless of its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from flowgauge.operators.stats import merge_stats, build_partial_stats_aggs

_BITS_PER_LEVEL = 6


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _decompose_ranges(ranges_df: DataFrame, shifts: Column) -> DataFrame:
    """Split each range into runs of blocks ``first <= block < end`` that share a parent block."""
    low = col("low")
    high = col("high")
    shift = col("shift")

    def get_full_block_bounds(bits: Column) -> tuple[Column, Column]:
        return -_shift_right(-low, bits), _shift_right(high + 1, bits)

    first, end = get_full_block_bounds(shift)
    parents_first, parents_end = (
        shiftleft(parent, _BITS_PER_LEVEL)
        for parent in get_full_block_bounds(shift + _BITS_PER_LEVEL)
    )
    left = struct(first.alias("first"), least(parents_first, end).alias("end"))
    right = struct(
        greatest(parents_first, parents_end).alias("first"), end.alias("end")
    )
    return (
        ranges_df.withColumn("shift", shifts)
        .select("*", inline(array(left, right)))
        .filter(col("first") < col("end"))
        .withColumn("parent", shiftright("first", _BITS_PER_LEVEL))
    )


def compute_range_stats(
    points_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], longest: int
) -> DataFrame:
    """Compute packet statistics for each range that contains at least one point.

    ``points_df`` has the key columns, ``position`` and ``packets``. ``ranges_df`` has distinct rows
    of the key columns and the inclusive bounds ``low`` and ``high``. No range may span more than
    ``longest`` positions.
    """
    shifts = explode(lit(list(range(0, max(longest, 1).bit_length(), _BITS_PER_LEVEL))))
    position_stats_df = points_df.groupBy(*keys, "position").agg(
        *build_partial_stats_aggs()
    )
    # Spark pushes this join below the aggregation only if the key set is small enough to broadcast.
    matched_df = position_stats_df.join(
        ranges_df.select(*keys).distinct(), list(keys), "left_semi"
    )
    levels_df = matched_df.withColumn("shift", shifts).withColumn(
        "block", _shift_right(col("position"), col("shift"))
    )
    block_stats_df = merge_stats(levels_df, [*keys, "shift", "block"]).withColumn(
        "parent", shiftright("block", _BITS_PER_LEVEL)
    )
    range_blocks_df = (
        _decompose_ranges(ranges_df, shifts)
        .join(block_stats_df, [*keys, "shift", "parent"])
        .filter((col("block") >= col("first")) & (col("block") < col("end")))
    )
    return merge_stats(range_blocks_df, [*keys, "low", "high"])
