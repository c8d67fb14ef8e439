"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, size, sort_array

from flowgauge.llm import frames, line_dedup, line_keys
from flowgauge.llm.line_dedup import LineSimilarity, dedup_lines
from flowgauge.llm.line_matching import (
    is_edit_similar,
    normalize_words,
    hash_words_to_chars,
)
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    reference_connected_components,
    physical_plan,
    generate_prose,
    with_conflicting_columns,
)


def _edit_distance(left, right):
    right_tokens = np.array(right, str)
    positions = np.arange(len(right) + 1)
    row = positions
    for i, token in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_tokens != token)))
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def _is_similar(*lines):
    left, right = map(str.split, lines)
    return 5 * _edit_distance(left, right) <= max(len(left), len(right))


def _apply_word_edits(rng, line, n_edits):
    """Apply random word substitutions, insertions or deletions to a line."""
    words = line.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = generate_prose(rng.random(), 1)
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def test_edit_similarity_matches_reference(spark):
    rng = random.Random(2)
    lines = [generate_prose(n, rng.randint(12, 90)) for n in range(150)]
    edited = (
        _apply_word_edits(rng, line, len(line) // rng.randint(15, 40)) for line in lines
    )
    pairs = list(zip(lines, edited))
    long_line = generate_prose("long", 1_500)
    pairs += [("a b c d e", "a b c d é"), ("a b c d", "a b c"), ("", "")]
    pairs += [(long_line, f"{generate_prose(n, n)} {long_line}") for n in (1, 375, 376)]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_local_df(spark, rows, "n INT, a STRING, b STRING")
    is_similar = is_edit_similar(
        *(hash_words_to_chars(normalize_words(df[side])) for side in "ab"), 0.8
    )
    actual = [
        is_match for _, is_match in collect_sorted_rows(df.select("n", is_similar))
    ]
    assert actual == [_is_similar(*pair) for pair in pairs]
    assert 30 < sum(actual) < 130


def test_dedup_matches_brute_force(spread_spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PART_ROWS", 4)
    rng = random.Random(4)
    cluster = [
        _apply_word_edits(rng, generate_prose("crowd", 14), rng.randint(1, 4))
        for _ in range(150)
    ]
    chain = [generate_prose("chain", 30)]
    for _ in range(40):
        chain.append(_apply_word_edits(rng, chain[-1], 1))
    lines = [
        *cluster,
        *chain,
        *(generate_prose(n, n) for n in range(3, 40)),
        *chain[:5],
    ]
    rng.shuffle(lines)

    def is_linked(a, b):
        return _is_similar(lines[a], lines[b])

    roots = sorted(set(reference_connected_components(len(lines), is_linked)))
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)]
    result = collect_sorted_rows(dedup_lines(make_documents_df(spread_spark, texts)))
    assert [line for row in result for line in row[1].splitlines()] == [
        lines[i] for i in roots
    ]
    assert sum(row[-1] for row in result) == len(lines) - len(roots) > 100


def test_removes_near_duplicates_and_keeps_originals(spark):
    rng = random.Random(6)
    originals = [generate_prose(n, rng.randint(15, 120)) for n in range(300)] + [
        generate_prose("long", 30_000)
    ]
    copies = [_apply_word_edits(rng, line, 1) for line in originals]
    result = collect_sorted_rows(
        dedup_lines(make_documents_df(spark, ["\n".join(originals), "\n".join(copies)]))
    )
    assert result[0][1].split("\n") == originals
    assert result[1][-1] >= 0.98 * len(copies) and len(result[1][1]) < 10_000


def test_deduplicates_long_lines_up_to_max_edit_distance(spark):
    # Synthetic lines with deliberate corruption. Evenly spaced edits change the most n-grams.
    originals, copies = [], []
    for n_words in (30, 50, 100, 250, 2_000):
        for n_edits in (n_words // 20, n_words // 10, n_words // 5, n_words // 5 + 1):
            even_base, random_base = (
                generate_prose(f"{variant} {n_words} {n_edits}", n_words)
                for variant in "ab"
            )
            words = even_base.split()
            for n in range(n_edits):
                words[(2 * n + 1) * n_words // (2 * n_edits)] += "x"
            originals += [even_base, random_base]
            copies += [
                " ".join(words),
                _apply_word_edits(random.Random(even_base), random_base, n_edits),
            ]
    dissimilar_copies = [
        copy for line, copy in zip(originals, copies) if not _is_similar(line, copy)
    ]
    result = collect_sorted_rows(
        dedup_lines(make_documents_df(spark, ["\n".join(originals), "\n".join(copies)]))
    )
    assert result[1][-1] == len(copies) - len(dissimilar_copies)
    assert [row[1].splitlines() for row in result] == [originals, dissimilar_copies]
    assert 5 <= len(dissimilar_copies) <= 10


def test_deduplicates_lines_with_few_or_short_words(spark):
    # Synthetic lines, each with a copy that has one deliberately corrupted word.
    rng = random.Random(7)
    originals = [generate_prose(f"few {n}", 5 + n % 10) for n in range(100)]
    copies = [_apply_word_edits(rng, line, 1) for line in originals]
    originals += [
        "The ble edst the rest edator in.",
        "it is up to you",
        "no no no no no no",
    ]
    copies += ["The edst the rest edator in.", "it is up to me", "no no no no no"]
    result = collect_sorted_rows(
        dedup_lines(make_documents_df(spark, ["\n".join(originals), "\n".join(copies)]))
    )
    assert [row[-1] for row in result] == [0, len(copies)]


def test_short_lines_fall_back_to_character_edit_distance(spark):
    # Synthetic lines with deliberately misspelled copies.
    unspaced = generate_prose("unspaced", 600).replace(" ", "")
    originals = [
        "All rights reserved worldwide",
        "Contact",
        "Home",
        "版权所有翻印必究",
        unspaced,
    ]
    copies = [
        "All right reserved worldwide",
        "Contacts",
        "版权所有翻版必究",
        f"x{unspaced[:-90]}",
    ]
    dissimilar = ["All rights reserved here", "Hose"]
    texts = ["\n".join(lines) for lines in (originals, copies, dissimilar)]
    assert [
        row[-1]
        for row in collect_sorted_rows(dedup_lines(make_documents_df(spark, texts)))
    ] == [0, len(copies), 0]


@pytest.mark.parametrize("percent", [60, 80])
def test_word_and_character_dedup_matches_brute_force(spark, percent):
    # Synthetic lines with copies that have deliberately corrupted characters.
    rng = random.Random(percent)
    lines = []
    for _ in range(70):
        word_lengths = [rng.randint(2, 16) for _ in range(rng.randint(1, 6))]
        chars = list(
            " ".join(
                "".join(rng.choices("abcdeé漢𠀀", k=length)) for length in word_lengths
            )
        )
        for _ in range(3):
            lines.append(" ".join("".join(chars).split()))
            for _ in range(rng.randint(1, 1 + len(chars) * (110 - percent) // 100)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + 1] = rng.choice(
                    [["x"], ["x", *chars[pos : pos + 1]], []]
                )

    def is_linked(a, b):
        left, right = lines[a].split(), lines[b].split()
        if max(len(left), len(right)) * (100 - percent) < 100:
            left, right = list(lines[a]), list(lines[b])
        return 100 * _edit_distance(left, right) <= max(len(left), len(right)) * (
            100 - percent
        )

    result = dedup_lines(make_documents_df(spark, lines), LineSimilarity(percent / 100))
    roots = sorted(set(reference_connected_components(len(lines), is_linked)))
    assert [row[0] for row in collect_sorted_rows(result) if not row[-1]] == roots


def test_near_duplicate_cluster_needs_few_comparisons_and_no_python_udfs(
    spark, monkeypatch
):
    rng = random.Random(8)
    texts = [
        _apply_word_edits(rng, generate_prose("crowd", 60), 1) for _ in range(1_500)
    ]
    pair_counts, plans = [], []
    original_plausible_pairs = line_dedup._plausible_pairs
    original_spool = frames.spool

    def plausible_pairs_spy(pairs_df, similarity):
        pair_counts.append(pairs_df.count())
        return original_plausible_pairs(pairs_df, similarity)

    def spool_spy(df):
        plans.append(physical_plan(df))
        return original_spool(df)

    monkeypatch.setattr(line_dedup, "_plausible_pairs", plausible_pairs_spy)
    monkeypatch.setattr(frames, "spool", spool_spy)
    result = dedup_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(result.filter("text != ''").select("doc_id")) == [(0,)]
    assert sum(pair_counts) < 20 * len(texts)
    plans.append(physical_plan(result))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", " ".join(plans))


@pytest.fixture
def n_meetings(monkeypatch):
    """Record the number of candidate line pairs generated by each search step."""
    pair_counts = []
    original_plausible_pairs = line_dedup._plausible_pairs

    def plausible_pairs_spy(pairs_df, similarity):
        pair_counts.append(pairs_df.count())
        return original_plausible_pairs(pairs_df, similarity)

    monkeypatch.setattr(line_dedup, "_plausible_pairs", plausible_pairs_spy)
    return pair_counts


def test_dissimilar_lines_with_common_suffix_need_few_comparisons(spark, n_meetings):
    # Synthetic lines with a common suffix. Only those with a short prefix are similar.
    suffix = generate_prose("passage", 60)
    dissimilar = [f"{generate_prose(n, 25 + n % 20)} {suffix}" for n in range(800)]
    similar = [
        f"{generate_prose(f'alike {n}', 3 + n % 10)} {suffix}" for n in range(400)
    ]
    result = dedup_lines(make_documents_df(spark, dissimilar + similar)).filter(
        "text != ''"
    )
    assert [row[1] for row in collect_sorted_rows(result)] == [*dissimilar, similar[0]]
    assert sum(n_meetings) < 20 * len(dissimilar + similar)


@pytest.mark.parametrize("percent", [60, 80])
def test_dedup_of_split_candidate_group_matches_brute_force(
    spark, monkeypatch, percent
):
    # Synthetic lines with a common suffix, each with a copy edited up to roughly the threshold.
    rng = random.Random(percent)
    lines = []
    for n in range(100):
        line = f"{generate_prose(n, rng.randint(9, 16))} {generate_prose('passage', percent // 4)}"
        words = line.split()
        n_edits = len(words) * (100 - percent) // 100 + rng.randint(0, 1)
        copies = [_apply_word_edits(rng, line, n_edits), " ".join(words[n_edits:])]
        lines += [line, copies[n % 2]]
    rng.shuffle(lines)
    split_row_counts = []
    original_rarest_signs = line_dedup.rarest_signs

    def rarest_signs_spy(df, min_similarity):
        split_row_counts.append(df.count())
        return original_rarest_signs(df, min_similarity)

    def is_linked(a, b):
        left, right = lines[a].split(), lines[b].split()
        return 100 * _edit_distance(left, right) <= max(len(left), len(right)) * (
            100 - percent
        )

    monkeypatch.setattr(line_dedup, "rarest_signs", rarest_signs_spy)
    # Disable pivots so every link within the candidate group must come from its split buckets.
    monkeypatch.setattr(line_dedup, "_CROWD", len(lines) + 1)
    result = dedup_lines(make_documents_df(spark, lines), LineSimilarity(percent / 100))
    roots = sorted(set(reference_connected_components(len(lines), is_linked)))
    assert [row[0] for row in collect_sorted_rows(result) if not row[-1]] == roots
    assert sum(split_row_counts) >= len(lines) / 2


def _encode_lines(spark, lines):
    words = normalize_words(col("text"))
    df = create_local_df(spark, enumerate(lines), "node BIGINT, text STRING")
    return df.select(
        "node", hash_words_to_chars(words).alias("line"), size(words).alias("length")
    )


def _make_candidate_group(spark, lines):
    return _encode_lines(spark, lines).withColumns(
        {"label": col("node"), "crowd": lit(0)}
    )


def test_small_buckets_are_not_replicated_across_length_bands(spark):
    # Synthetic 90-word lines with a common suffix. Each prefix word occurs in only a few lines.
    rng = random.Random(9)
    vocabulary = sorted(set(generate_prose("vocabulary", 2_000).split()))
    lines = [
        " ".join([*rng.sample(vocabulary, 30), generate_prose("passage", 60)])
        for _ in range(300)
    ]
    keys_per_line = 90 // 5 + 1
    assert (
        0
        < line_keys.rarest_signs(_make_candidate_group(spark, lines), 0.8).count()
        <= keys_per_line * len(lines)
    )


def test_already_connected_candidate_group_produces_no_buckets(spark):
    # Synthetic copies of one line, each with two deliberately corrupted words.
    rng = random.Random(11)
    lines = [_apply_word_edits(rng, generate_prose("crowd", 60), 2) for _ in range(300)]
    connected_df = _make_candidate_group(spark, lines).withColumn("label", col("crowd"))
    assert line_keys.rarest_signs(connected_df, 0.8).count() == 0


@pytest.mark.parametrize("unbanded_rows", [0, 256])
def test_candidates_include_all_similar_pairs_with_or_without_banding(
    spark, monkeypatch, unbanded_rows
):
    # Synthetic copies of one line, deliberately corrupted up to roughly the threshold.
    rng = random.Random(10)
    base_line = f"{generate_prose('passage', 20)} no no no no"
    lines = [_apply_word_edits(rng, base_line, rng.randint(0, 5)) for _ in range(60)]
    lines += [f"{base_line}{' no' * n}" for n in range(12)]
    monkeypatch.setattr(line_keys, "_UNBANDED_ROWS", unbanded_rows)
    pairs_df = line_dedup._pair_across_groups(
        line_keys.rarest_signs(_make_candidate_group(spark, lines), 0.8)
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in pairs_df.select("one.node", "other.node").collect()
    }
    all_pairs = ((a, b) for b in range(len(lines)) for a in range(b))
    similar_pairs = {(a, b) for a, b in all_pairs if _is_similar(lines[a], lines[b])}
    assert len(similar_pairs) > 300 and similar_pairs <= candidate_pairs


def test_unmatchable_lines_do_not_materialize_a_row_per_ngram(spark, monkeypatch):
    # Synthetic lines whose last quarter is identical.
    texts = [
        f"{generate_prose(n, 90)} {generate_prose('footer', 30)}" for n in range(300)
    ]
    spooled_row_counts = []
    original_spool = frames.spool

    def spool_spy(df):
        spooled_df = original_spool(df)
        spooled_row_counts.append(spooled_df.count())
        return spooled_df

    monkeypatch.setattr(frames, "spool", spool_spy)
    assert [
        row[1]
        for row in collect_sorted_rows(dedup_lines(make_documents_df(spark, texts)))
    ] == texts
    assert sum(spooled_row_counts) < 10 * len(texts)


def test_selects_rarest_ngrams_without_sorting_structs(spark, monkeypatch):
    # Synthetic pairs of identical lines. The shared footer's n-grams are too common to be selected.
    lines = [
        f"{generate_prose(n // 2, 40)} {generate_prose('footer', 10)}"
        for n in range(100)
    ]
    plans, original_spool = [], frames.spool

    def spool_spy(df):
        plans.append(physical_plan(df))
        return original_spool(df)

    monkeypatch.setattr(frames, "spool", spool_spy)
    _, members_df = line_keys.rarest_grams(_encode_lines(spark, lines), 0.8)
    buckets = (
        members_df.groupBy("bucket").agg(sort_array(collect_list("node"))).collect()
    )
    assert {tuple(nodes) for _, nodes in buckets} == {
        (n, n + 1) for n in range(0, 100, 2)
    }
    assert "collect_list(struct(" not in " ".join(plans)


def test_ranks_ngrams_only_for_lines_with_frequent_ngrams(spark, monkeypatch):
    # Synthetic lines with copies that have deliberately corrupted words.
    rng = random.Random(12)
    originals = [generate_prose(n, 40) for n in range(200)]
    copies = [_apply_word_edits(rng, line, 3) for line in originals[1:50]]
    cluster = [f"{originals[0]} {generate_prose(f'ending {n}', 3)}" for n in range(10)]
    ranked_line_counts = []
    original_rarest_grams = line_dedup.rarest_grams

    def rarest_grams_spy(df, min_similarity):
        ranked_line_counts.append(df.count())
        return original_rarest_grams(df, min_similarity)

    monkeypatch.setattr(line_dedup, "rarest_grams", rarest_grams_spy)
    result = dedup_lines(make_documents_df(spark, originals + copies + cluster)).filter(
        "text != ''"
    )
    assert [row[1] for row in collect_sorted_rows(result)] == originals
    assert ranked_line_counts == [len(cluster) + 1]


def test_handles_edge_case_rows_and_conflicting_columns(spread_spark):
    line = generate_prose(1, 30)
    other_line = generate_prose(2, 30)
    cases = [
        (
            1,
            f"Page 1/20\n\n---\n{line}\r\nPAGE 7, 31!\n",
            f"Page 1/20\n\n---\n{line}\r\n",
            1,
        ),
        (2, f"---\n\n  {line.upper().replace(' ', ',  ')}", "---\n", 1),
        (3, other_line, other_line, 0),
        (3, other_line, other_line, 0),
        (3, "Über uns", "Über uns", 0),
        (None, f"{other_line}\nÜBER UNS", "", 2),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "again\n" * 50_000, "again\n", 49_999),
    ]
    ids, texts, *_ = zip(*cases)
    docs = with_conflicting_columns(make_documents_df(spread_spark, texts, ids))
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    expected = sort_rows(
        (doc_id, text, n_removed) for doc_id, _, text, n_removed in cases
    )
    assert (
        collect_sorted_rows(result.select("doc_id", "text", "n_removed_lines"))
        == expected
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
