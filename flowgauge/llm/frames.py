"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, row_number, struct, xxhash64

from flowgauge.storage import spool

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` as a table in shared storage and clean up its shuffle files.

    The files are no longer needed once the table is written, but Spark would keep them until the
    next garbage collection. ``settings`` override the session config for this write only.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_CONF: "true", **(settings or {})}
    original_conf = {name: conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return spool(df)
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names.

    The struct is passed through ``explode`` so that downstream filters do not re-evaluate it.
    """
    temp_col = unique_column_name(df, "record")
    with_struct = df.select("*", explode(array(struct_expr)).alias(temp_col))
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str, once: bool = False
) -> tuple[DataFrame, str]:
    """Join a wide ``df``, in one shuffle, to a narrow ``lookup_df`` with one row per ``key``.

    Returns the joined DataFrame and the name of the added struct column holding the lookup fields.
    If ``once`` is set, ``df`` is deduplicated by key, with partial deduplication before the shuffle.
    """
    key_col, rank_col, struct_col = (
        unique_column_name(df, name) for name in ("key", "place", "facts")
    )
    # A type mismatch, even in nullability, would make the join cast the key and shuffle again.
    keyed = df.withColumn(key_col, key.cast(lookup_df.schema["key"].dataType))
    if once:
        row_hash = xxhash64(struct("*").cast("string"))
        row_num = row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        keyed = (
            keyed.withColumn(rank_col, row_hash)
            .withColumn(rank_col, row_num)
            .filter(col(rank_col) == 1)
        )
    packed = lookup_df.select(struct("*").alias(struct_col)).hint("shuffle_hash")
    return (
        keyed.join(packed, col(key_col) == col(struct_col)["key"], how).drop(
            key_col, rank_col
        ),
        struct_col,
    )
