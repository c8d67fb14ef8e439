"""Candidate generation: find the vectors that share each spherical-cap filter.

A vector passes a hundred or more filters, and nearly all of its buckets are singletons. Its
*entries*, one per filter, are therefore packed into arrays for a single shuffle, and singletons are
dropped before the remaining entries are expanded into rows. Most of those are random collisions,
which are pruned with compact SimHash sketches, so full vectors are shuffled only to buckets where
they may have a match.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    exists,
    explode,
    sort_array,
    struct,
)

from flowgauge.llm.batches import apply_kernel
from flowgauge.llm.cap_filters import FilterDesign
from flowgauge.llm.frames import materialize

ROUNDING_MARGIN = 1e-9

_DECODE_BATCH_SIZE = 2_048
_ENTRIES_PER_SHARD = 2_000_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PACKED_ENTRIES_SCHEMA = "shard BIGINT, nodes ARRAY<BIGINT>, buckets ARRAY<BIGINT>"

_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS
_SKETCH_FALSE_NEGATIVE_RATE = 1e-9
# Larger buckets rarely arise from random collisions, so their members skip sketch pruning.
_SMALL_BUCKET_SIZE = 8


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    lengths = vectors.value_lengths().to_numpy()
    in_bounds = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(in_bounds.shape)
    matrix[in_bounds] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _shard_of(values: np.ndarray, n_shards: int) -> np.ndarray:
    return (values.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(32)).view(
        np.int64
    ) % n_shards


def pack_entries(
    nodes: np.ndarray, buckets: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack a batch of (node, bucket) entries into one row per ``shard``.

    Two entries are enough to show that a bucket is shared, so at most two go to the bucket's shard.
    The rest are hashed by node to overflow shards with negative ids, avoiding skew from hot buckets.
    """
    order = np.argsort(buckets)
    nodes, buckets = nodes[order], buckets[order]
    shards = _shard_of(buckets, n_shards)
    overflow = 2 + np.flatnonzero(buckets[2:] == buckets[:-2])
    shards[overflow] = ~_shard_of(nodes[overflow], n_shards)
    # Sort by node within each shard so repeated node ids compress well in the shuffle.
    order = np.lexsort((nodes, shards))
    shard_ids, sizes = np.unique(shards, return_counts=True)
    offsets = np.append(0, sizes.cumsum())
    lists = (
        pa.ListArray.from_arrays(offsets, values[order]) for values in (nodes, buckets)
    )
    return pa.record_batch([shard_ids, *lists], ["shard", "nodes", "buckets"])


def sieve(packed: pa.Table) -> pa.Table:
    """Unpack one shard into (``node``, ``bucket``) rows, dropping singleton buckets."""
    nodes, buckets = (
        pc.list_flatten(packed[name]).to_numpy() for name in ("nodes", "buckets")
    )
    entries = pa.table({"node": nodes, "bucket": buckets})
    if packed["shard"][0].as_py() < 0:
        return entries
    _, bucket_idx, sizes = np.unique(buckets, return_inverse=True, return_counts=True)
    return entries.filter(sizes[bucket_idx] > 1)


def _decode(
    design: FilterDesign, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode = design.decoder()
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch.slice(start, _DECODE_BATCH_SIZE)
            rows, filter_ids = decode(as_matrix(chunk["vector"]))
            dimensions = chunk["vector"].value_lengths().to_numpy().astype(np.int64)
            buckets = dimensions[rows] * design.n_filters + filter_ids
            yield pack_entries(chunk["node"].to_numpy()[rows], buckets, n_shards)


def _find_shared_entries(
    nodes: DataFrame, n_nodes: int, design: FilterDesign
) -> DataFrame:
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(
        n_partitions, math.ceil(n_nodes * design.passes_per_vector / _ENTRIES_PER_SHARD)
    )
    packed = nodes.select("node", "vector").mapInArrow(
        partial(_decode, design, n_shards), _PACKED_ENTRIES_SCHEMA
    )
    return materialize(
        packed.groupBy("shard").applyInArrow(sieve, "node BIGINT, bucket BIGINT")
    )


def sketch(design: FilterDesign, vectors: pa.ListArray) -> pa.ListArray:
    """Compute SimHash sketches: one sign bit per random hyperplane, packed into 64-bit words."""
    rng = np.random.default_rng([design.seed, _SKETCH_BITS])
    normals = rng.standard_normal((design.width, _SKETCH_BITS))
    matrix = as_matrix(vectors)
    words = np.packbits(matrix @ normals[: matrix.shape[1]] > 0).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * _SKETCH_WORDS, words)


def max_sketch_distance(min_cosine: float) -> int:
    """Return the sketch Hamming distance that a linked pair exceeds with probability at most 1e-9.

    Each hyperplane separates two vectors with probability angle / pi, so the distance is binomial.
    """
    p_flip = math.acos(min_cosine - ROUNDING_MARGIN) / math.pi
    bits, tail = _SKETCH_BITS + 1, 0.0
    while tail <= _SKETCH_FALSE_NEGATIVE_RATE:
        bits -= 1
        tail += (
            math.comb(_SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (_SKETCH_BITS - bits)
        )
    return bits


def _prune_by_sketch_distance(
    members: DataFrame, sketches: DataFrame, max_distance: int
) -> DataFrame:
    """Keep small-bucket members whose sketch is within ``max_distance`` of another member's."""

    def are_close(left: Column, right: Column) -> Column:
        xor_words = (
            left.sketch[i].bitwiseXOR(right.sketch[i]) for i in range(_SKETCH_WORDS)
        )
        return (left.node != right.node) & (
            sum(map(bit_count, xor_words)) <= max_distance
        )

    with_sketches = members.join(sketches.hint("shuffle_hash"), "node").repartition(
        "bucket"
    )
    buckets = with_sketches.groupBy("bucket", "count").agg(
        collect_list(struct("node", "sketch")).alias("met")
    )
    matched = F.filter(
        "met", lambda left: exists("met", lambda right: are_close(left, right))
    )
    return buckets.select("bucket", "count", explode(matched["node"]).alias("node"))


def find_candidate_buckets(
    nodes: DataFrame, n_nodes: int, design: FilterDesign, min_cosine: float
) -> DataFrame:
    """Return each ``node`` with the ``buckets`` in which it may have a match, largest first.

    A bucket contains the vectors that have the same dimension and pass the same filter.
    """
    entries = _find_shared_entries(nodes, n_nodes, design)
    bucket_sizes = entries.groupBy("bucket").count()
    members = entries.join(
        bucket_sizes.hint("rebalance").hint("shuffle_hash"), "bucket"
    )
    sketch_expr = apply_kernel(partial(sketch, design), col("vector"), "array<bigint>")
    sketches = nodes.select("node", sketch_expr.alias("sketch"))
    is_small = col("count") <= _SMALL_BUCKET_SIZE
    max_distance = max_sketch_distance(min_cosine)
    pruned = _prune_by_sketch_distance(members.filter(is_small), sketches, max_distance)
    sorted_buckets = sort_array(collect_list(struct("count", "bucket")), asc=False)
    by_node = members.filter(~is_small).unionByName(pruned).groupBy("node")
    return materialize(by_node.agg(sorted_buckets["bucket"].alias("buckets")))
