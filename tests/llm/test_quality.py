"""Test quality rules against a Python reference implementation and at their thresholds."""

import random
import re
from collections import Counter

from flowgauge.llm import plans
from flowgauge.llm.quality import Rule, assess_quality, drop_low_quality
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    physical_plan,
    generate_prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def _reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference(spark, folder_of, sample_texts):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\r"], k=n))
        for n in range(120)
    ]
    texts = [
        *sample_texts,
        *random_texts,
        "a a a a",
        "a b c a b c",
        "x " * 100_000,
        generate_prose(1, 200_000, 9),
    ]
    actual = collect_sorted_rows(plans.quality_verdicts(spark, folder_of(texts)))
    assert [row[1:7] for row in actual] == [
        _reference_quality_metrics(text or "") for text in texts
    ]
    for *_, failed, is_kept, violations in actual:
        assert is_kept == (not violations) and not (failed and is_kept)


def test_each_rule_flags_its_own_violation(spark):
    clean_text = generate_prose(1, 200, 20)
    lines = clean_text.split("\n")
    cases = {
        "": clean_text,
        "too_short": generate_prose(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}".replace("\n", " "),
        "word_length": f"{clean_text} {'x' * 2_000}",
        "symbols": clean_text + "#" * 21,
        "few_letters": " ".join([clean_text, *map(str, range(100, 151))]),
        "few_stop_words": " ".join(f"{word}q" for word in clean_text.split()),
        "repeated_lines": "".join(f"{line}\nmenu\nhome\n" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    quality_df = assess_quality(make_documents_df(spark, cases.values())).select(
        "doc_id", "broken_rules"
    )
    assert [
        ",".join(violations) for _, violations in collect_sorted_rows(quality_df)
    ] == list(cases)


def test_ratio_thresholds_are_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", at_least=0.07, at_most=0.29)]
    texts = [generate_prose(1, 100) + "#" * n for n in (6, 7, 29, 30)]
    filtered_df = drop_low_quality(make_documents_df(spark, texts), rules)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,), (2,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    clean_text = generate_prose(1, 80)
    docs = with_conflicting_columns(
        make_documents_df(spark, [clean_text] * 3 + [None, ""], [1, 1, None, 2, 3])
    )
    quality_df = assess_quality(docs).select("doc_id", "kept", "record")
    assert [row[:2] for row in collect_sorted_rows(quality_df)] == [
        (None, 1),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert collect_sorted_rows(drop_low_quality(docs)) == collect_sorted_rows(
        docs.filter("text != ''")
    )
    assert assess_quality(docs, rules=[]).filter("kept").count() == 5
    assert assess_quality(make_documents_df(spark, [])).collect() == []


def test_rules_are_evaluated_once_without_python_udfs_or_shuffle(spark, tiny_dir):
    docs = plans.read_corpus_table(spark, tiny_dir)
    for df in (assess_quality(docs).filter("kept"), drop_low_quality(docs)):
        assert not re.search("Python|Arrow|Exchange", physical_plan(df))
        assert physical_plan(df).count("regexp_extract_all(text") <= 2
