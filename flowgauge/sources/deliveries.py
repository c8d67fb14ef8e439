"""Split a stored table into batches that together contain each row exactly once."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx


def split_into_batches(
    df: DataFrame, n_batches: int, order: Column | None = None
) -> list[DataFrame]:
    """Split ``df`` into contiguous ranges of similar size by a non-null integer column.

    ``order`` defaults to the row index within each Parquet file. Rows with equal values stay in
    the same batch, so fewer than ``n_batches`` may be returned.
    """
    order = col("_metadata.row_index") if order is None else order
    fractions = [i / n_batches for i in range(n_batches + 1)]
    (quantiles,) = (
        df.select(order.alias("at")).agg(percentile_approx("at", fractions)).first()
    )
    min_value, *inner_quantiles, max_value = quantiles or (0, 0)
    bounds = sorted(
        {min(q, max_value - 1) for q in inner_quantiles if min_value < max_value}
    )
    if not bounds:
        return [df]
    inner_ranges = [(order > low) & (order <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(in_range)
        for in_range in (order <= bounds[0], *inner_ranges, order > bounds[-1])
    ]
