"""Join helpers for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from flowgauge.operators.stats import total
from flowgauge.storage import checkpoint


def skew_join_with_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_key: str,
    size: str,
    max_hot_keys: int = 20_000,
) -> DataFrame:
    """Inner-join ``df`` with ``summary_df``, which has one row per key with its count in ``size``.

    A key is hot if it holds more than ``1 / max_hot_keys`` of the rows, so there are fewer than
    ``max_hot_keys`` of them. Their summaries are broadcast to avoid shuffling their rows. The
    remaining keys use a shuffle join and are too small to cause skew.
    """
    summary_df = checkpoint(summary_df)
    (n_rows,) = summary_df.agg(total(size)).first()
    hot_keys_df = broadcast(summary_df.filter(col(size) * max_hot_keys > n_rows))
    non_skewed_df = df.join(hot_keys_df, join_key, "left_anti").join(
        summary_df, join_key
    )
    return df.join(hot_keys_df, join_key).unionByName(non_skewed_df)


def build_pushdown_filter(df: DataFrame, column: str, max_values: int = 200) -> Column:
    """Build a predicate matching the values of ``column`` in ``df``, for Parquet page skipping.

    Above ``max_values`` distinct values, few pages could be skipped, so it matches all rows.
    """

    def build_chunked_filter(chunk: list) -> Column:
        # Parquet checks each value of a short IN list, but only the min/max range of a long one.
        if len(chunk) <= 10:
            return col(column).isin(chunk)
        return build_chunked_filter(chunk[: len(chunk) // 2]) | build_chunked_filter(
            chunk[len(chunk) // 2 :]
        )

    values = [value for (value,) in df.select(column).distinct().head(max_values + 1)]
    if len(values) > max_values:
        return lit(True)
    # Put the full IN list first: Spark evaluates it as a hash lookup that rejects most rows early.
    return col(column).isin(values) & build_chunked_filter(values)
