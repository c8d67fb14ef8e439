"""Top-k and latest-record selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

DEFAULT_TOP_K = 3


def get_top_k_per_group(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    count_col: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` items by count in each group, with their 1-based rank in ``position``.

    Ties are broken by item ascending, nulls first. Spark also applies the limit before the shuffle,
    so each group shuffles at most ``k`` rows per input partition, regardless of its cardinality.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc(count_col), asc_nulls_first(item_col)
    )
    return counts_df.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= k
    )


def get_global_top_k(
    counts_df: DataFrame, item_col: str, count_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Like :func:`get_top_k_per_group` over all rows. Each partition sends only its top ``k``."""
    entry = struct((-col(count_col)).alias("order"), item_col, count_col)
    top_k_df = (
        counts_df.orderBy(entry)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("all"))
    )
    ranked_df = top_k_df.select(posexplode("all").alias("index", "entry"))
    return ranked_df.select(
        f"entry.{item_col}", f"entry.{count_col}", (col("index") + 1).alias("position")
    )


def build_top_k_pivot_aggs(
    item_col: str, count_col: str, k: int = DEFAULT_TOP_K
) -> list[Column]:
    """Build aggregates that pivot ranked rows into ``address1..k`` and ``value1..k``.

    Missing ranks default to ``''`` and 0, while a ranked null item stays null. Rows with a null
    ``position`` match no rank, so one such row makes an otherwise empty group emit the defaults.
    """
    addresses, values = [], []
    for rank in range(1, k + 1):
        matches_rank = col("position") == rank
        address = F.max(when(matches_rank, col(item_col)))
        value = F.max(when(matches_rank, col(count_col)))
        addresses.append(
            when(value.isNull(), "").otherwise(address).alias(f"address{rank}")
        )
        values.append(coalesce(value, lit(0)).alias(f"value{rank}"))
    return addresses + values


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Null is a valid key.

    Partial aggregation reduces the duplicates of a hot key before the shuffle.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(max_by(values, version).alias("latest"))
    return latest_df.select(*keys, "latest.*")
