"""Approximate distinct counts using bounded-size HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^14 registers: a standard error of 0.8% in at most 16 KB. Small sets take a few bytes per value.
_LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a sketch that can be stored and merged."""
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG2_REGISTERS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of insertion order."""
    # An unmerged sketch uses an order-dependent estimator; a self-union makes it use the registers.
    return hll_sketch_estimate(hll_union(sketch, sketch))
