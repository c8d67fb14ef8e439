"""Test column expressions on synthetic edge-case inputs."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flowgauge.functions import numbers, times
from flowgauge.functions.csv_text import csv_fields
from flowgauge.functions.flows import tunnel_label
from flowgauge.functions.json_text import json_key_types, json_object
from flowgauge.session import create_local_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, schema="value STRING"):
        df = create_local_df(spark, [(value,) for value in values], schema)
        return df.select(column_fn(col(df.columns[0]))).toArrow().column(0).to_pylist()

    return evaluate


def test_parses_decimal_numbers(apply):
    cases = {
        " 6 ": 6,
        "+8": 8,
        "002": 2,
        "50E-1": 5,
        ".5": 0.5,
        "7.": 7,
        "1e999": math.inf,
    }
    assert apply(numbers.decimal_number, cases) == list(cases.values())


def test_invalid_decimals_parse_to_null(apply):
    texts = [None, "", "NaN", "Infinity", "1d", "2F", "0x1p3", "1_0"]
    texts += ["\t4", "5\n", "1,5", "1e", "٣"]
    assert apply(numbers.decimal_number, texts) == [None] * len(texts)


def test_float32_preserves_nan_and_infinity_and_avoids_double_rounding(apply):
    # Parsing the last value as a double first would round it down to the next lower float.
    texts = [" nAn ", "-INF", "4.2E39", "+NaN", "0.1", "16777217.0000000001"]
    values = apply(numbers.float32, texts)
    assert math.isnan(values[0])
    assert values[1:] == [-math.inf, math.inf, None, np.float32(0.1), 16_777_218]


def test_array_parsing_nulls_only_invalid_elements(apply):
    arrays = [["1", " 2", None], ["1", "2f", "inf"]]
    schema = "value ARRAY<STRING>"
    assert apply(numbers.float32_array, arrays, schema) == [
        [1, 2, None],
        [1, None, math.inf],
    ]
    assert apply(numbers.finite_double_array, arrays, schema) == [
        [1, 2, None],
        [1, None, None],
    ]


def test_all_finite_is_never_null(apply):
    arrays = [
        [1, -2],
        None,
        [1, None],
        [None],
        [math.nan, 1],
        [1, math.inf],
        [-math.inf, 1],
    ]
    assert (
        apply(numbers.all_finite, arrays, "value ARRAY<FLOAT>") == [True] + [False] * 6
    )


def test_floor_div_is_exact(apply):
    values = [-7, -6, -1, 0, 5, 2**62 + 1]
    quotients = apply(lambda value: numbers.floor_div(value, 3), values, "value BIGINT")
    assert quotients == [value // 3 for value in values]


def test_midnight_epoch_parses_only_valid_dates(apply):
    valid = {
        "23/02/2016": 1_456_185_600,
        "23/2/2016": 1_456_185_600,
        "1/1/0001": -62_135_596_800,
    }
    invalid = [None, "", "30/02/2016", "1/1/0000", "1/1/16"]
    invalid += [" 1/1/2016", "1/1/2016\n", "2016-01-01"]
    cases = valid | dict.fromkeys(invalid)
    assert apply(times.midnight_epoch, cases) == list(cases.values())


def test_utc_day_handles_midnight_boundary(apply):
    days = apply(
        times.utc_day, [math.nextafter(1_456_272_000, 0), 1_456_272_000], "value DOUBLE"
    )
    assert list(map(str, days)) == ["2016-02-23", "2016-02-24"]


def test_tunnel_label_requires_exact_match(apply):
    labels = ["VPN", "Tor", "Non-Tor", "vpn", "Tor ", None]
    assert apply(lambda _: tunnel_label(), labels, "label1 STRING") == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_csv_fields(apply):
    cases = {
        "a, b ,,": ["a", " b ", None, None],
        '"a,b","say ""hi""","",c\\': ["a,b", 'say "hi"', None, "c\\"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        'a,"cut': None,
    }
    assert apply(csv_fields, cases) == list(cases.values())


def _parse_strict_json_object(text):
    def reject_constant(token):
        raise ValueError(token)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _generate_mutations(text):
    """Yield a truncation, a deletion and single-character insertions at each position in text."""
    for i in range(len(text) + 1):
        yield text[:i]
        yield text[:i] + text[i + 1 :]
        yield from (text[:i] + char + text[i:] for char in "{}[]\",:\\0\n'N")


def _get_json_type(value):
    types = {type(None): "null", int: "number", float: "number", str: "string"}
    return types.get(type(value), "other")


def test_json_parsing_matches_strict_parser(apply):
    texts = list(
        _generate_mutations(
            '{"a":"x\\"y","b":[1,{"a":true}],"n":-1.5e3,"a\\/":null,"n":"7"}'
        )
    )
    expected_records = list(map(_parse_strict_json_object, texts))
    parsed_records = apply(
        lambda text: json_object(text, StructType().add("a", "string")), texts
    )
    profiles = apply(json_key_types, texts)
    for text, expected, record, profile in zip(
        texts, expected_records, parsed_records, profiles
    ):
        assert (record is None) == (profile is None) == (expected is None), text
        if expected is not None:
            assert record["a"] == expected.get("a"), text
            key_types = sorted((entry["key"], entry["json_type"]) for entry in profile)
            assert key_types == sorted(
                (key, _get_json_type(value)) for key, value in expected.items()
            ), text
