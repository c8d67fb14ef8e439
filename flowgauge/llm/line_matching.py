"""Column expressions that normalise lines and compare them by word-level edit distance."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    ceil,
    concat_ws,
    decode,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    sequence,
    shiftright,
    split,
    sqrt,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from flowgauge.llm.columns import let

_LETTER = r"\p{IsAlphabetic}\p{N}"
# Listing these individually lets Java use a lookup table instead of Unicode property checks.
_PLAIN = "".join(filter(str.islower, map(chr, range(256)))) + "0 "
# Matches a run of plain words, the rest of the last word, and the separators after it.
_PHRASE = f"([{_PLAIN}]*[{_LETTER}]*)[^{_LETTER}]*"
# A token is encoded as a UTF-16 surrogate pair, which leaves 20 bits for the hash.
_SURROGATES, _SIGN_BITS = 0xD800DC00, 0x03FF03FF
# Each encoded token takes four bytes in UTF-8, as it does in UTF-16.
TOKEN_BYTES = 4
# With fewer segments, computing the upper bound costs about as much as the exact distance.
_MIN_SEGMENTS = 4


def has_words(line: Column) -> Column:
    """Return whether a line contains a letter or digit."""
    return line.rlike(f"[{_LETTER}]")


def normalize_words(line: Column) -> Column:
    """Split a line into lowercase alphanumeric words, replacing the digits 1 to 9 with 0."""
    # Nine single-byte searches are cheaper than one regex pass.
    has_digits = reduce(operator.or_, map(line.contains, "123456789"))
    zeroed = when(has_digits, regexp_replace(line, "[1-9]", "0")).otherwise(line)
    normalized = regexp_replace(lower(zeroed), _PHRASE, "$1 ")
    return array_remove(split(normalized, " "), "")


def hash_words_to_chars(words: Column) -> Column:
    """Encode each word as one character, so that ``levenshtein`` counts word-level edits.

    The character is chosen by hash, so two different words collide about once in a million.
    """

    def encode_word(word: Column) -> Column:
        return F.hex(xxhash64(word).bitwiseAND(_SIGN_BITS).bitwiseOR(_SURROGATES))

    return decode(unhex(concat_ws("", transform(words, encode_word))), "UTF-16BE")


def allowed_edits(
    left_length: Column, right_length: Column, min_similarity: float
) -> Column:
    """Return the largest edit distance with ``1 - distance / max_length >= min_similarity``."""
    max_length = greatest(left_length, right_length)
    return floor(max_length * (1 - min_similarity) + 1e-6).cast("int")


def _piecewise_distance(left: Column, right: Column, n_segments: Column) -> Column:
    """Return a cheap upper bound on the edit distance by summing over corresponding segments."""

    def get_segment(line: Column, index: Column) -> Column:
        size = ceil(length(line) / n_segments).cast("int")
        return substr(line, index * size + 1, size)

    return aggregate(
        sequence(lit(0), n_segments - 1),
        lit(0),
        lambda acc, i: acc + levenshtein(get_segment(left, i), get_segment(right, i)),
    )


def _count_missing_tokens(left: Column, right: Column) -> Column:
    """Count the tokens in ``left`` that are absent from ``right``, a lower bound on the distance."""
    return length(call_function("translate", left, right, lit("")))


def is_edit_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether two lines from :func:`hash_words_to_chars` are within :func:`allowed_edits`.

    The result is exact, but the quadratic computation is skipped when a cheaper bound decides it.
    """
    max_edits = allowed_edits(length(left), length(right), min_similarity)
    # Segment size grows with the square root of the length, as does the drift from scattered edits.
    n_segments = floor(sqrt(length(left)) / 5).cast("int")
    upper_bound_passes = (n_segments >= _MIN_SEGMENTS) & (
        _piecewise_distance(left, right, n_segments) <= max_edits
    )

    def is_within(n_edits: Column) -> Column:
        return call_function("levenshtein", left, right, n_edits) >= 0

    def check_similarity(n_missing: Column) -> Column:
        # Cost grows with the threshold, and near-duplicates rarely exceed the lower bound by much.
        n_added = greatest(length(right) - length(left), lit(0))
        estimate = n_missing + shiftright(n_missing, 1) + n_added + 2
        return (
            when(n_missing > max_edits, False)
            .when(
                upper_bound_passes
                | ((2 * estimate <= max_edits) & is_within(estimate)),
                True,
            )
            .otherwise(is_within(max_edits))
        )

    return let(_count_missing_tokens(left, right), check_similarity)
