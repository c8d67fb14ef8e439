"""Strict JSON object parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_SENTINEL = "_seal"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARK = "s"
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
_NORMALIZED_NUMBER = r'\A(?:0|-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z'


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), body)[0]


def _parse_strict(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` if it is exactly one JSON object, otherwise return null.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element is a sentinel holding the text's hash. The sentinel is parsed
    at that position only if the object has no trailing content.
    """
    digest = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":['), text, lit(f',{{"{_SENTINEL}":"'), digest, lit('"}]}')
    )
    envelope_schema = (
        StructType().add("items", ArrayType(schema)).add("damaged", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = get(parsed["items"], 1)[_SENTINEL] == digest
        return when(parsed["damaged"].isNull() & sentinel_matches, parsed["items"][0])

    return _let(from_json(wrapped, envelope_schema, _OPTIONS), unwrap)


def json_object(text: Column, fields: StructType) -> Column:
    """Parse the given top-level fields of a JSON object, keeping the last value of duplicate keys.

    Returns null unless the text is exactly one strict JSON object whose values match the field
    types. A string field accepts any value and reads it as its JSON text.
    """
    return _parse_strict(
        text, StructType([*fields, StructField(_SENTINEL, StringType())])
    )


def restore_number_literal(value: Column, text: Column, key: str) -> Column:
    """Restore the original number literal of a ``value`` parsed by :func:`json_object` for ``key``.

    The parser normalizes numbers, such as 1e3 to 1000.0. Values that look normalized are reparsed
    from the text with all its numbers quoted. Other values are returned unchanged.
    """
    quoted = regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    schema = StructType().add(key, StringType())
    reparsed = _let(quoted, lambda doc: from_json(doc, schema)[key])
    return _let(
        value, lambda x: when(x.rlike(_NORMALIZED_NUMBER), reparsed).otherwise(x)
    )


def _last_entry_per_key(members: Column) -> Column:
    keys = map_keys(members)
    entries = map_entries(members)

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(F.filter(entries, is_last))


def _key_and_type(entry: Column) -> Column:
    first_char = substring(entry["value"], 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_MARK, "string")
        .when(first_char.isin("t", "f", "[", "{"), "other")
        .otherwise("number")
    )
    return struct(
        substr(entry["key"], lit(2)).alias("key"), json_type.alias("json_type")
    )


def json_key_types(text: Column) -> Column:
    """Return a JSON object's distinct top-level keys as structs of ``key`` and ``json_type``.

    The type is ``null``, ``number``, ``string`` or ``other``. Returns null unless the text is
    exactly one object.
    """
    # 7 and "7" are indistinguishable when parsed as strings, so prefix every string with a marker
    # character that no other JSON value starts with.
    marked = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARK}$1')
    members = _let(
        marked, lambda doc: _parse_strict(doc, MapType(StringType(), StringType()))
    )
    return transform(_let(members, _last_entry_per_key), _key_and_type)
