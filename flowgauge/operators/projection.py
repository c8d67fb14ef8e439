"""Helpers for expensive or wide projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns and block predicate pushdown so downstream filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expression, which
    repeats parsing for every reference. A filter on a generator's output cannot be pushed down.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(record)))


def array_to_columns(array_col: str, names: Sequence[str]) -> Column:
    """Return a ``select`` expression that expands an array into named columns, padding with nulls.

    One expression per column would compile to a method too large for the JVM to optimise.
    """
    fields = ", ".join(
        f"get(items, {index}) AS {name}" for index, name in enumerate(names)
    )
    return inline(expr(f"transform(array({array_col}), items -> struct({fields}))"))
