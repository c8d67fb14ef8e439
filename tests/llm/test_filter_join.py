"""Test candidate pruning in the filter join against reference counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from flowgauge.llm.cap_filters import FilterDesign
from flowgauge.llm.filter_join import (
    max_sketch_distance,
    pack_entries,
    find_candidate_buckets,
    sieve,
    sketch,
)
from flowgauge.session import create_local_df

HOT_BUCKET = 7


def _make_skewed_entries(n_entries=9_000):
    """Generate entries with a third in one hot bucket and most others in singleton buckets."""
    buckets = np.random.default_rng(1).integers(100, 40_000, n_entries)
    buckets[::3] = HOT_BUCKET
    return np.arange(n_entries), buckets


def _build_shards(nodes, buckets, n_batches=10, n_shards=16):
    batches = zip(np.array_split(nodes, n_batches), np.array_split(buckets, n_batches))
    packed = pa.Table.from_batches(pack_entries(*batch, n_shards) for batch in batches)
    return [
        packed.filter(pc.field("shard") == shard) for shard in packed["shard"].unique()
    ]


def test_sieve_drops_exactly_the_singleton_buckets():
    nodes, buckets = _make_skewed_entries()
    bucket_sizes = Counter(buckets)
    actual = pa.concat_tables(map(sieve, _build_shards(nodes, buckets)))
    expected = [
        (node, bucket)
        for node, bucket in zip(nodes, buckets)
        if bucket_sizes[bucket] > 1
    ]
    assert sorted(zip(*actual.to_pydict().values())) == expected


def test_hot_bucket_is_distributed_across_shards():
    nodes, buckets = _make_skewed_entries()
    shard_buckets = (
        pc.list_flatten(shard["buckets"]).to_numpy()
        for shard in _build_shards(nodes, buckets)
    )
    assert (
        max((ids == HOT_BUCKET).sum() for ids in shard_buckets)
        < (buckets == HOT_BUCKET).sum() / 10
    )


def test_pack_entries_returns_no_rows_without_filter_hits():
    assert len(pack_entries(*_make_skewed_entries(0), n_shards=4)) == 0


@pytest.mark.parametrize("cosine", [0.5, 0.9, 1.0])
def test_sketch_hamming_distance_is_within_limit_at_similarity_threshold(cosine):
    angles = np.random.default_rng(2).uniform(0, 2 * np.pi, 5_000)
    design = FilterDesign(width=48, n_words=32, n_codes=1, seed=3)
    left, right = (
        sketch(
            design, pa.array(np.c_[np.cos(theta), np.sin(theta)].tolist())
        ).values.to_numpy()
        for theta in (angles, angles + np.arccos(cosine))
    )
    distances = (
        np.unpackbits((left ^ right).view(np.uint8))
        .reshape(len(angles), -1)
        .sum(axis=1)
    )
    assert distances.max() <= max_sketch_distance(cosine) < distances.mean() + 50


def test_prunes_vectors_that_collide_only_with_dissimilar_vectors(spark):
    rng = np.random.default_rng(4)
    originals = rng.standard_normal((2_000, 64))
    vectors = np.vstack(
        [originals, originals[:20] + 0.2 * rng.standard_normal((20, 64))]
    )
    nodes_df = create_local_df(
        spark, enumerate(vectors.tolist()), "node BIGINT, vector ARRAY<DOUBLE>"
    )
    design = FilterDesign.fitting(
        len(vectors), 64, min_cosine=0.9, recall=0.999, seed=5
    )
    candidates = {
        row.node
        for row in find_candidate_buckets(nodes_df, len(vectors), design, 0.9).collect()
    }
    assert candidates >= {*range(20), *range(2_000, 2_020)} and len(candidates) < 150
