"""Test embedding near-deduplication against a brute-force pairwise comparison."""

import math
from itertools import product

import numpy as np
import pytest

from flowgauge.llm import embedding_dedup, plans
from flowgauge.llm.cap_filters import FilterDesign, ProductCode
from flowgauge.llm.embedding_dedup import group_similar_vectors
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    sort_rows,
    reference_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _generate_vectors_with_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = _l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_returns_exactly_the_directions_above_threshold():
    rng = np.random.default_rng(1)
    code = ProductCode.draw(rng, width=48, n_words=9)
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*code.codebooks)]
    )
    vectors = _l2_normalize(rng.standard_normal((500, 48)))
    expected = np.nonzero(vectors[:, code.blocks.ravel()] @ directions.T >= code.height)
    assert sorted(zip(*code.list_decode(vectors))) == list(zip(*expected))
    assert 0.3 < len(expected[0]) / len(vectors) < 0.7


@pytest.mark.parametrize("n_vectors", [1_000, 1_000_000])
def test_filters_reach_target_recall_at_similarity_threshold(n_vectors):
    rng = np.random.default_rng(2)
    decode = FilterDesign.fitting(
        n_vectors, 64, min_cosine=0.9, recall=0.999, seed=7
    ).decoder()
    vectors = _l2_normalize(rng.standard_normal((2_000, 64)) + 1)
    filter_hits = [
        set(zip(*decode(side)))
        for side in (vectors, _generate_vectors_with_cosine(rng, vectors, 0.9))
    ]
    assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 0.997 * len(
        vectors
    )


def test_link_counts_and_components_match_brute_force(spread_spark):
    rng = np.random.default_rng(3)
    centres = _l2_normalize(rng.standard_normal((120, 64)))
    chain = [centres[:1]]
    for _ in range(12):
        chain.append(_generate_vectors_with_cosine(rng, chain[-1], 0.93))
    cluster_specs = [(1, 0.995), (1, 0.96), (2, 0.95)]
    clusters = [
        _generate_vectors_with_cosine(rng, centres[[i] * 70], cosine)
        for i, cosine in cluster_specs
    ]
    near_threshold = [
        _generate_vectors_with_cosine(rng, centres[10:50], 0.905),
        _generate_vectors_with_cosine(rng, centres[50:90], 0.8999),
    ]
    unit_vectors = np.vstack(
        [centres, *chain, *clusters, *near_threshold, centres[:12], clusters[2][:9]]
    )
    vectors = rng.permutation(np.vstack([unit_vectors, 7 * centres[:5]]))

    adjacency = _l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.9
    components = reference_connected_components(
        len(vectors), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in enumerate(components)
    ]
    df = create_local_df(spread_spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert collect_sorted_rows(group_similar_vectors(df, part_rows=40)) == expected


def test_counts_links_in_dense_cluster_with_few_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(4)
    cluster = _generate_vectors_with_cosine(
        rng, np.tile(_l2_normalize(rng.standard_normal(64)), (2_000, 1)), 0.998
    )
    tile_row_counts = []
    original_deal_into_tiles = embedding_dedup.deal_into_tiles

    def tiling_spy(members, part_rows):
        tile_row_counts.append(original_deal_into_tiles(members, part_rows).count())
        return original_deal_into_tiles(members, part_rows)

    monkeypatch.setattr(embedding_dedup, "deal_into_tiles", tiling_spy)
    df = create_local_df(spark, enumerate(cluster.tolist()), VECTORS_SCHEMA)
    result = group_similar_vectors(df, part_rows=50)
    assert collect_sorted_rows(result.select("n_links", "component_id").distinct()) == [
        (1_999, 0)
    ]
    assert sum(tile_row_counts) < len(cluster)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        *(
            (20 + n, vector, 0, 20 + n, True)
            for n, vector in enumerate(invalid_vectors * 2)
        ),
        (3, [1.0, 0.0], 4, 3, True),
        (3, [1.0, 0.0], 4, 3, True),
        (None, [2.0, 0.1], 4, 3, False),
        (4, [1e300, 1e299], 4, 3, False),
        (5, [1e-300, 0.0], 4, 3, False),
        (None, [-1.0, 0.0], 0, None, True),
        (8, [1.0] * 200_000, 0, 8, True),
        (6, [1.0, 0.0, 0.0, 0.0], 1, 6, True),
        (7, [9.0, 3.0, 3.0, 1.0], 1, 6, False),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, [case[:2] for case in cases], VECTORS_SCHEMA)
    )
    assert collect_sorted_rows(group_similar_vectors(df)) == sort_rows(
        (vec_id, *rest) for vec_id, _, *rest in cases
    )
    assert group_similar_vectors(df.limit(0)).collect() == []


def test_keeps_all_unrelated_embeddings(spark, tiny_dir):
    result = plans.embedding_groups(spark, tiny_dir).collect()
    assert result and all(row.kept and row.n_links == 0 for row in result)
