"""Quality rules: a table of thresholds on text metrics, compiled into one Spark expression.

No UDF, shuffle or join is needed, and a text of ``n`` words costs ``O(n log n)``.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flowgauge.llm.columns import WORD, let, words
from flowgauge.llm.frames import expand_struct


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric ``measure``, or on its ratio to the metric ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Check whether the metric is out of bounds, using exact arithmetic. A 0/0 ratio passes."""
        value = metrics[self.measure]
        denominator = metrics[self.per] if self.per else lit(1)
        out_of_bounds = lit(False)
        if self.at_least is not None:
            out_of_bounds |= value < denominator * lit(Decimal(str(self.at_least)))
        if self.at_most is not None:
            out_of_bounds |= value > denominator * lit(Decimal(str(self.at_most)))
        return out_of_bounds


# The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_letters", "n_letter_words", per="n_words", at_least=0.8),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this have from are not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par pas au sur avec il ne
    de la que el en y los del se las por un para con no una su al lo es como más
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦▪]"
_ELLIPSIS = r"(?:\.\.\.|…)\s*$"
_PUNCTUATION = ".,;:!?\"'()«»¿¡“”„"
_WINDOW = 3


def _filter_repeated(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return key(item).eqNullSafe(key(prev_item)) | key(item).eqNullSafe(
                key(next_item)
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once in the text.

    Each trigram's hash and start index are packed into a long and sorted to find duplicate hashes.
    Only those few candidates are compared word by word.
    """

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = xxhash64(*(tokens[start + offset] for offset in range(_WINDOW)))
        return shiftleft(ngram_hash, 32).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            F.slice(tokens, start + 1, _WINDOW).alias("words"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), size(tokens) - _WINDOW), pack_hash_and_start)
    candidates = _filter_repeated(hashed, lambda packed: shiftright(packed, 32))
    repeats = _filter_repeated(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    covered = transform(
        repeats["start"], lambda start: sequence(start, start + _WINDOW - 1)
    )
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(tokens) > _WINDOW, n_covered).otherwise(0)


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate))


def text_measures(
    text: Column | str, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics that rules can refer to. Lines without words are ignored."""
    text = coalesce(text, lit(""))

    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(_PUNCTUATION))).isin(sorted(stop_words))

    def compute_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": aggregate(
                tokens, lit(0), lambda acc, word: acc + length(word)
            ),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_letter_words": _count_matching(
                tokens, lambda word: word.rlike(r"\p{L}")
            ),
            "n_stop_words": _count_matching(tokens, is_stop_word),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(lines, lambda line: line.rlike(_BULLET)),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda tokens: let(
            nonblank_lines, lambda lines: compute_metrics(tokens, lines)
        ),
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the metrics (``measures``), failed rule names (``broken_rules``) and a ``kept`` flag.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    other columns have no effect. Null text is treated as empty: all its metrics are 0. Existing
    columns with the output names are overwritten. Empty input returns an empty result.
    """

    def evaluate_rules(metrics: Column) -> Column:
        rule_names = (when(rule.is_broken(metrics), rule.name) for rule in rules)
        failed_rules = array_compact(array(*rule_names).cast("array<string>"))
        return struct(
            metrics.alias("measures"),
            failed_rules.alias("broken_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return expand_struct(
        docs, let(text_measures(text_column, stop_words), evaluate_rules)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`assess_quality` flags as ``kept``, with columns unchanged."""

    def passes_all_rules(metrics: Column) -> Column:
        failure_flags = array(lit(False), *(rule.is_broken(metrics) for rule in rules))
        return ~array_contains(failure_flags, True)

    return docs.filter(let(text_measures(text_column, stop_words), passes_all_rules))
