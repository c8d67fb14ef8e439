"""Test optimized line normalization and comparison against reference implementations."""

import random

from pyspark.sql.functions import (
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    size,
)

from flowgauge.llm import line_matching
from flowgauge.llm.line_matching import (
    TOKEN_BYTES,
    is_edit_similar,
    normalize_words,
    hash_words_to_chars,
)
from flowgauge.session import create_local_df
from tests.llm.corpus import generate_prose


def _encode_line_pairs(spark, pairs):
    df = create_local_df(spark, pairs, "a ARRAY<STRING>, b ARRAY<STRING>")
    return df.select(*(hash_words_to_chars(df[side]).alias(side) for side in "ab"))


def test_normalize_words_extracts_alphanumeric_tokens_in_any_script(spark):
    # Synthetic lines that place each character at word boundaries, inside a word, and on its own.
    characters = map(chr, [*range(0x3100), *range(0x10400, 0x10500), 0x1F600])
    lines = [f"{c}a{c}b {c}  ΟΣ{c} x,{c}" for c in characters]
    lines += ["", "  ", "...", "ΟΣ1Α", "word " * 50_000, "слово, " * 50_000]
    df = create_local_df(spark, zip(lines), "line STRING")
    normalized = regexp_replace(lower("line"), "[1-9]", "0")
    expected = regexp_extract_all(normalized, lit(r"[\p{IsAlphabetic}\p{N}]+"), 0)
    words = normalize_words(df.line)
    has_expected_length = octet_length(
        hash_words_to_chars(words)
    ) == TOKEN_BYTES * size(expected)
    assert df.filter((words == expected) & has_expected_length).count() == len(lines)


def test_skips_edit_distance_for_dissimilar_repetitive_lines(spark, monkeypatch):
    # Two synthetic lines that each repeat eight words 200 times and have one word in common.
    pair = [sorted(words * 200) for words in ("abcdefgh", "hijklmno")]
    error_expr = raise_error("an edit distance was computed").cast("int")
    monkeypatch.setattr(line_matching, "_piecewise_distance", lambda *_: error_expr)
    pairs_df = _encode_line_pairs(spark, [pair])
    assert pairs_df.select(is_edit_similar(pairs_df.a, pairs_df.b, 0.8)).collect() == [
        (False,)
    ]


def test_similarity_with_distance_bounds_matches_full_levenshtein(spark):
    # Synthetic lines from small and large vocabularies, with deliberately corrupted copies.
    rng = random.Random(3)
    pairs = []
    for n in range(300):
        vocabulary = generate_prose(n, rng.choice([2, 8, 300])).split()
        line = rng.choices(vocabulary, k=rng.choice([5, 30, 120, 450]))
        copy = list(line)
        for _ in range(rng.randint(0, len(line) // 2)):
            pos = rng.randrange(len(copy))
            new_word = rng.choice(["other", rng.choice(vocabulary)])
            copy[pos : pos + 1] = rng.choice([[new_word], [new_word, copy[pos]], []])
        pairs += [(line, copy), (copy, line)]
    pairs_df = _encode_line_pairs(spark, pairs)
    expected = 5 * levenshtein("a", "b") <= greatest(length("a"), length("b"))
    result = pairs_df.select(
        is_edit_similar(pairs_df.a, pairs_df.b, 0.8), expected
    ).collect()
    assert set(map(tuple, result)) == {(True, True), (False, False)}
