"""Test that tiles have bounded size and cover each comparison in a bucket exactly once."""

from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np

from flowgauge.llm.groups import deal_into_tiles, union_pairs
from flowgauge.session import create_local_df
from tests.llm.corpus import reference_connected_components


def test_nodes_with_different_labels_are_paired_once_in_bounded_tiles(spark):
    labels_by_bucket = {
        "all different": list(range(60)),
        "mostly one": [0] * 300 + [1, 1, 2],
        "one": [0] * 50,
        "small": [0, 0, 1],
    }
    rows = [
        (bucket, *member)
        for bucket, labels in labels_by_bucket.items()
        for member in enumerate(labels)
    ]
    members_df = create_local_df(spark, rows, "bucket STRING, node INT, label INT")
    tile_rows = deal_into_tiles(members_df, part_rows=10).collect()
    tiles = defaultdict(lambda: ([], []))
    for row in tile_rows:
        tiles[row.tile][row.upper].append(row.node)
    pair_counts = Counter(
        (tile.bucket, *sorted(pair))
        for tile, sides in tiles.items()
        for pair in (product(*sides) if tile.crosses else combinations(sides[0], 2))
    )
    for bucket, labels in labels_by_bucket.items():
        assert all(
            pair_counts[bucket, a, b]
            for a, b in combinations(range(len(labels)), 2)
            if labels[a] != labels[b]
        )
    assert max(pair_counts.values()) == 1
    assert max(len(side) for sides in tiles.values() for side in sides) <= 25
    rows_per_bucket = Counter(row.bucket for row in tile_rows)
    assert rows_per_bucket["one"] == 0 and rows_per_bucket["mostly one"] < 400


def test_incremental_union_finds_connected_components():
    pairs = np.random.default_rng(1).integers(0, 200, (150, 2))
    roots = np.arange(200)
    for batch in np.array_split(pairs, 4):
        union_pairs(roots, *batch.T)
    edges = set(map(frozenset, pairs.tolist()))
    assert roots.tolist() == reference_connected_components(
        200, lambda a, b: {a, b} in edges
    )
