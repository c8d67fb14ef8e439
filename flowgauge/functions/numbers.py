"""Numeric parsing of unvalidated strings. Invalid input yields null and never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_size,
    call_function,
    concat_ws,
    lit,
    pmod,
    transform,
    try_divide,
    when,
)

# Spark's cast also accepts Java literals such as "1d" and "0x1p3". Restricting the input to these
# characters allows only decimal numbers.
_DECIMAL_CHARACTERS = r"\A[0-9eE+. -]*\z"
_NAN_OR_INFINITY = r"(?i)\A *+(?:nan|[+-]?inf(?:inity)?) *+\z"


def decimal_number(text: Column, data_type: str = "double") -> Column:
    """Parse digits with optional sign, point, exponent and outer spaces; overflows to infinity."""
    return when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Return the number, or null if it is not finite."""
    return when(is_finite(number), number)


def float32(text: Column) -> Column:
    """Parse a decimal number, NaN or signed infinity as a 32-bit float; otherwise return null."""
    is_parsable = text.rlike(_DECIMAL_CHARACTERS) | text.rlike(_NAN_OR_INFINITY)
    return when(is_parsable, text.try_cast("float"))


def only_decimal_characters(texts: Column) -> Column:
    """Check that a string array is safe to cast, with one regex match per row, not per value."""
    return concat_ws("", texts).rlike(_DECIMAL_CHARACTERS)


def float32_array(texts: Column) -> Column:
    """Parse an array like :func:`float32`, element-wise only if it has non-decimal characters."""
    return when(
        only_decimal_characters(texts), texts.try_cast("array<float>")
    ).otherwise(transform(texts, float32))


def finite_double_array(texts: Column) -> Column:
    """Parse a string array as doubles, with null for anything but finite decimal numbers."""
    numbers = when(
        only_decimal_characters(texts), texts.try_cast("array<double>")
    ).otherwise(transform(texts, lambda text: decimal_number(text, "double")))
    return transform(numbers, finite)


def all_finite(floats: Column) -> Column:
    """Check that an array of 32-bit floats is non-null and has no nulls, infinities or NaN."""
    # With no match, array_contains returns null instead of false if the array contains a null.
    has_neg_inf = array_contains(floats, lit(-math.inf).cast("float"))
    return has_neg_inf.eqNullSafe(False) & is_finite(array_max(floats))


def count_non_null(values: Column) -> Column:
    """Count the non-null values in an array."""
    return array_size(array_compact(values))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is zero."""
    return try_divide(100.0 * numerator, denominator)


def floor_div(number: Column, divisor: int) -> Column:
    """Compute exact integer floor division, like Python's ``//``."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))
