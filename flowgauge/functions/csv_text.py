"""Strict CSV line parsing.

Spark's CSV reader silently repairs stray quotes and does not report a line's field count. Loads
that must surface malformed lines need to check both, so they parse lines with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _null_if_empty(field: Column) -> Column:
    return when(field != "", field)


def csv_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, or return null if its quoting is invalid.

    Empty fields become null. Double quotes may enclose a whole field, with ``""`` as an escaped
    quote. Backslashes are treated literally.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED), transform(raw_fields, _unquote)
    )
    return transform(fields, _null_if_empty)
