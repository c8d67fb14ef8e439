"""Running aggregates and row numbers over groups of any size.

A window function sends each group to one task, which fails for a hot key or a global order. These
operators range-partition the ordered rows into slices of roughly equal size. Each slice is scanned
independently, then combined with an offset computed from the other slices' totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from flowgauge.session import create_local_df
from flowgauge.storage import checkpoint

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregateSpec:
    """A running aggregate up to the current row, or from it to the end if ``backward``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool
    inclusive: bool

    def over(
        self,
        value: Column | str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        inclusive: bool,
    ) -> Column:
        """Aggregate ``value`` as a standard window function; inclusive frames include tied rows."""
        # Reverse the sort order, since frames ending at the last row take quadratic time in Spark.
        sort_cols = map(desc if self.backward else asc, order_by)
        window = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        frame = (
            window if inclusive else window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(frame)


def running_sum(
    value: Column | str, *, backward: bool = False, inclusive: bool = True
) -> RunningAggregateSpec:
    """Define a running sum, which is null until the first non-null value."""
    return RunningAggregateSpec(value, F.sum, add_present, backward, inclusive)


def running_max(
    value: Column | str, *, backward: bool = False, inclusive: bool = True
) -> RunningAggregateSpec:
    """Define a running maximum. On the sort column with ``inclusive=False``, it acts as ``lag``."""
    return RunningAggregateSpec(value, F.max, greatest, backward, inclusive)


def running_min(
    value: Column | str, *, backward: bool = False, inclusive: bool = True
) -> RunningAggregateSpec:
    """Define a running minimum."""
    return RunningAggregateSpec(value, F.min, least, backward, inclusive)


def add_present(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null only if both are null."""
    return coalesce(left + right, left, right)


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregateSpec]
) -> DataFrame:
    """Compute per-slice offsets for groups that span slices (at most two groups per range)."""
    totals_df = sliced_df.groupBy(_SLICE_COLUMN, *keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    offsets = [
        spec.over(name, keys, [_SLICE_COLUMN], inclusive=False).alias(name)
        for name, spec in columns.items()
    ]
    n_slices = count("*").over(Window.partitionBy(*keys)).alias("_n_slices")
    offsets_df = totals_df.select(_SLICE_COLUMN, *keys, *offsets, n_slices).filter(
        "_n_slices > 1"
    )
    return offsets_df.select(struct(_SLICE_COLUMN, *keys, *columns).alias("_carried"))


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregateSpec,
) -> DataFrame:
    """Add running aggregates per group, or over all rows if ``partition_by`` is empty.

    ``order_by`` sorts ascending with nulls first and must be unique within each group. The input is
    eagerly checkpointed, so every later step sees the same slices.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    sliced_df = checkpoint(
        partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    keys = [_SLICE_COLUMN, *partition_by]
    slice_aggregates = {
        name: spec.over(spec.value, keys, order_by, spec.inclusive)
        for name, spec in columns.items()
    }
    n_slices = sliced_df.rdd.getNumPartitions()
    if n_slices <= 1:
        return sliced_df.withColumns(slice_aggregates).drop(_SLICE_COLUMN)

    offsets = col("_carried")
    join_condition = [col(key).eqNullSafe(offsets[key]) for key in keys]
    return (
        sliced_df.repartitionById(n_slices, _SLICE_COLUMN)
        .withColumns(slice_aggregates)
        .join(
            broadcast(_compute_slice_offsets(sliced_df, partition_by, columns)),
            join_condition,
            "left",
        )
        .withColumns(
            {
                name: spec.combine(col(name), offsets[name])
                for name, spec in columns.items()
            }
        )
        .drop(_SLICE_COLUMN, "_carried")
    )


def with_running_aggregates_by_slice(
    df: DataFrame,
    partition_by: Sequence[str],
    slice_by: Column,
    order_by: Sequence[str],
    **columns: RunningAggregateSpec,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but with explicit slices such as one-minute buckets.

    ``slice_by`` must be non-decreasing in sort order, or null for an entire group that is small
    enough for one task. Keys must not be null. Nothing is sampled or checkpointed, and the rows are
    shuffled once. Sliced groups are read a second time to compute slice totals, which are partially
    aggregated before the shuffle.
    """
    sliced_df = df.withColumn(_SLICE_COLUMN, slice_by)
    keys = [_SLICE_COLUMN, *partition_by]
    offsets_df = _compute_slice_offsets(
        sliced_df.dropna(subset=_SLICE_COLUMN), partition_by, columns
    )
    lookup_df = offsets_df.select(*(f"_carried.{key}" for key in keys), "_carried")
    aggregates = {
        name: spec.combine(
            spec.over(spec.value, keys, order_by, spec.inclusive), col("_carried")[name]
        )
        for name, spec in columns.items()
    }
    return (
        sliced_df.join(lookup_df, keys, "left")
        .withColumns(aggregates)
        .drop(_SLICE_COLUMN, "_carried")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers in the given order and return the result and its row count.

    The rows are shuffled once and stay sorted, which suits wide rows consumed in order downstream.
    Only one count per slice is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = checkpoint(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    slice_stats = sorted(
        sliced_df.groupBy(_SLICE_COLUMN).agg(F.min(output_col), count("*")).collect()
    )
    *slice_starts, n_rows = accumulate((size for _, _, size in slice_stats), initial=0)
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (slice_id, start + 1 - min_id)
            for (slice_id, min_id, _), start in zip(slice_stats, slice_starts)
        ],
        f"{_SLICE_COLUMN} INT, _shift BIGINT",
    )
    joined_df = sliced_df.join(broadcast(offsets_df), _SLICE_COLUMN)
    return (
        joined_df.select(
            *df.columns, (col(output_col) + col("_shift")).alias(output_col)
        ),
        n_rows,
    )
