"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# In Java this is anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"\S+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and sorts documents by id (nulls last), then by text hash.

    Rows with the same id are distinct documents unless their texts also match. The key itself is
    never null, so it can be used directly as a join key.
    """
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )
