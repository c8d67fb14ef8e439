"""Test the line deduplication prefilter against brute-force n-gram overlap counts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import size

from flowgauge.llm import frames, line_sieve
from flowgauge.llm.line_matching import hash_words_to_chars
from flowgauge.session import create_local_df
from tests.llm.corpus import generate_prose

LARGE_INPUT_OVERRIDES = {
    "_GRAMS_PER_ARRAY": 16,
    "_GRAMS_PER_TASK": 300,
    "_HOT_SAMPLE": 0.5,
    "_HOT_COUNT": 3,
}


def _count_trigrams(words):
    padded = ["", "", *words, "", ""]
    return Counter(zip(padded, padded[1:], padded[2:]))


@pytest.mark.parametrize("sizes", [{}, LARGE_INPUT_OVERRIDES])
def test_lines_with_enough_shared_ngrams_are_paired_or_both_unresolved(
    spread_spark, monkeypatch, sizes
):
    # Synthetic clusters of one to six lines with deliberately corrupted words.
    rng = random.Random(1)
    lines = [["no"] * n for n in (20, 22)]
    for cluster_id in range(80):
        for _ in range(1 + cluster_id % 6):
            words = generate_prose(cluster_id, 5 + cluster_id).split()
            for pos in rng.sample(range(len(words)), rng.randint(0, len(words) // 5)):
                words[pos] = generate_prose(rng.random(), 1)
            lines.append(words)
    base_ids = (n % 7 << 33 | n << 21 for n in range(len(lines)))
    nodes = [~base_id if rng.random() < 0.5 else base_id for base_id in base_ids]
    for name, value in sizes.items():
        monkeypatch.setattr(line_sieve, name, value)
    df = create_local_df(
        spread_spark, zip(nodes, lines), "node BIGINT, words ARRAY<STRING>"
    )
    encoded_df = df.withColumns(
        {"line": hash_words_to_chars(df.words), "length": size("words")}
    )
    original_conf = spread_spark.conf.getAll

    candidates_df, pairs_df = line_sieve.prefilter_lines(encoded_df, 0.8)

    assert spread_spark.conf.getAll == original_conf
    is_unresolved = dict(candidates_df.select("node", "is_open").collect())
    candidate_pairs = set(
        map(frozenset, pairs_df.select("one.node", "other.node").collect())
    )
    trigrams = dict(zip(nodes, map(_count_trigrams, lines)))
    min_overlap = {
        node: len(words) + 2 - 3 * len(words) // 5 for node, words in zip(nodes, lines)
    }
    expected_pairs = {
        frozenset((a, b))
        for a, b in combinations(nodes, 2)
        if (trigrams[a] & trigrams[b]).total() >= max(min_overlap[a], min_overlap[b])
    }
    unresolved_pairs = {
        pair for pair in expected_pairs if all(map(is_unresolved.get, pair))
    }
    assert expected_pairs - unresolved_pairs <= candidate_pairs and set().union(
        *candidate_pairs
    ) <= set(is_unresolved)
    assert len(unresolved_pairs) > 20 and 20 < len(candidate_pairs) < 2 * len(
        expected_pairs - unresolved_pairs
    )


def test_unmatchable_lines_are_not_materialized(spark, monkeypatch):
    # Synthetic lines with no words in common, plus a copy of the first without its last word.
    lines = [[f"{n}-{pos}" for pos in range(20)] for n in range(300)]
    lines.append(lines[0][:-1])
    lines_df = create_local_df(
        spark, enumerate(lines), "node BIGINT, words ARRAY<STRING>"
    )
    encoded_df = lines_df.withColumns(
        {"line": hash_words_to_chars(lines_df.words), "length": size("words")}
    )
    spooled_row_counts = []
    original_spool = frames.spool

    def spool_spy(df):
        spooled_df = original_spool(df)
        spooled_row_counts.append(spooled_df.count())
        return spooled_df

    monkeypatch.setattr(frames, "spool", spool_spy)
    _, pairs_df = line_sieve.prefilter_lines(encoded_df, 0.8)
    assert pairs_df.select("one.node", "other.node").collect() == [(0, 300)]
    assert sum(spooled_row_counts) < 10
