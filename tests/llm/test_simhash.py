"""Test SimHash fingerprints and the Gray-order index against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from flowgauge.llm import plans
from flowgauge.llm.gray_index import gray_rank, find_hamming_links
from flowgauge.llm.simhash import drop_near_duplicates, near_duplicate_groups
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    generate_prose,
    with_conflicting_columns,
)


def _reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hash_array >> bit & 1).sum() > len(hash_array)
    )


def test_simhash_groups_match_brute_force(spark, folder_of, sample_texts):
    long_text = generate_prose(1, 150_000)
    texts = [
        *sample_texts,
        long_text,
        long_text.upper() + " more",
        "a b c d e",
        "x " * 70_000,
    ]
    fingerprints = list(map(_reference_simhash, texts))
    groups = reference_connected_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert groups[-3] == groups[-4]
    expected = [(n, f"{bits:016x}", groups[n]) for n, bits in enumerate(fingerprints)]
    assert (
        collect_sorted_rows(plans.simhash_groups(spark, folder_of(texts))) == expected
    )


@pytest.mark.parametrize(
    "settings", [(4, 10_000), (4, 7), (1, 50), (7, 64), (0, 9)], ids=str
)
def test_index_components_match_brute_force(spread_spark, settings):
    max_distance, segment_rows = settings
    rng = random.Random(max_distance)

    def flip_bits(bits, n_flips, positions=range(64)):
        return bits ^ sum(1 << position for position in rng.sample(positions, n_flips))

    centres = [rng.getrandbits(64) for _ in range(300)]
    boundary_cases = [
        flip_bits(bits, max_distance + i % 2) for i, bits in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randrange(9), range(0, 64, 3)) for _ in range(300)
    ]
    fingerprints = sorted(
        {0, 2**64 - 1, 2**63, *centres, *boundary_cases, *dense_cluster}
    )
    unsigned = np.array(fingerprints, np.uint64)
    signed = unsigned.view(np.int64).tolist()
    fingerprints_df = create_local_df(spread_spark, zip(signed), "fingerprint BIGINT")
    links = {
        frozenset(link)
        for link in find_hamming_links(
            fingerprints_df, max_distance, segment_rows
        ).collect()
    }
    distances = np.bitwise_count(unsigned[:, None] ^ unsigned)
    expected = reference_connected_components(
        len(fingerprints), lambda a, b: distances[a, b] <= max_distance
    )
    assert (
        reference_connected_components(
            len(fingerprints), lambda a, b: {signed[a], signed[b]} in links
        )
        == expected
    )


def test_link_count_is_linear_for_dense_cluster(spark):
    hypercube_df = spark.range(1 << 12).select(col("id").alias("fingerprint"))
    assert find_hamming_links(hypercube_df, max_distance=4).count() <= 5 << 12


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ordered = [
        row.id for row in spark.range(256).orderBy(gray_rank(col("id"))).collect()
    ]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(ordered, ordered[1:]))


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spread_spark):
    first, second, third = (generate_prose(seed, 300) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, first.upper()),
        (5, second),
        (None, third),
    ]
    ids, texts = zip(*rows, (9, None), (8, ""))
    docs_df = with_conflicting_columns(make_documents_df(spread_spark, texts, ids))
    groups = collect_sorted_rows(near_duplicate_groups(docs_df).drop("fingerprint"))
    assert groups == [
        (None, None),
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, third), *sorted([(5, first), (5, second)]), (8, "")]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    for transform in (near_duplicate_groups, drop_near_duplicates):
        assert transform(make_documents_df(spark, [])).collect() == []
