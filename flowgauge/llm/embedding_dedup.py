"""Embedding near-deduplication: bucket vectors by spherical-cap filter and verify pairs per bucket.

Links are counted and reduced to spanning forests locally, so pairs are never shuffled. Three
optimizations avoid quadratic work on large clusters of duplicates:

- Identical vectors are collapsed into one weighted *node*.
- Each node's ``home`` is its largest candidate bucket. Nodes within half the threshold angle of
  that bucket's pivot form a *ball*. By the triangle inequality they are all linked to each other,
  so their links are counted without pairwise comparison.
- Any other pair is compared in its first shared bucket, ordered largest first, so nodes with the
  same home bucket need not be compared anywhere else.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowgauge.llm.batches import chunks
from flowgauge.llm.cap_filters import FilterDesign
from flowgauge.llm.columns import let
from flowgauge.llm.filter_join import ROUNDING_MARGIN, as_matrix, find_candidate_buckets
from flowgauge.llm.frames import materialize
from flowgauge.llm.groups import deal_into_tiles, assign_components, union_pairs
from flowgauge.settings import SEED, SettingsError

_LINK_STATS_SCHEMA = "node BIGINT, n_links BIGINT, root BIGINT"


def _dot(one: Column, other: Column) -> Column:
    products = zip_with(one, other, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    def divide(values: Column, scalar: Column) -> Column:
        return let(
            scalar, lambda divisor: transform(values, lambda value: value / divisor)
        )

    scaled = divide(vector, array_max(transform(vector, lambda value: F.abs(value))))
    return let(scaled, lambda values: divide(values, sqrt(_dot(values, values))))


def _assign_balls(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``home`` and ``ball``: the home bucket's pivot if close enough, else the node itself."""
    with_home = materialize(candidates.withColumn("home", col("buckets")[0]))
    pivots = with_home.groupBy("home").agg(
        F.max(struct("weight", "node", "vector")).alias("pivot")
    )
    cos_half_angle = math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    is_close = (
        _dot(_l2_normalize(col("vector")), _l2_normalize(col("pivot.vector")))
        > cos_half_angle
    )
    node, pivot = col("node"), col("pivot.node")
    ball = when((node != pivot) & is_close, pivot).otherwise(node).alias("ball")
    return materialize(
        with_home.join(pivots.hint("rebalance"), "home").select(
            *with_home.columns, ball
        )
    )


def _share_earlier_bucket(
    earlier: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of row pairs whose ``earlier`` lists share a bucket."""
    buckets, columns = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(earlier), len(buckets)), bool)
    incidence[np.repeat(np.arange(len(earlier)), earlier.value_lengths()), columns] = (
        True
    )
    lhs, rhs = incidence[left], incidence[right]
    common = lhs.any(axis=0) & rhs.any(axis=0) & (incidence.sum(axis=0) > 1)
    return lhs[:, common].astype(np.float32) @ rhs[:, common].astype(np.float32).T > 0


def _verify_tiles(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the total neighbor weight and component root of each linked node in each tile."""
    for tiles in (
        chunk for batch in batches for chunk in chunks(batch.to_struct_array())
    ):
        members = tiles.field("members").flatten()
        vectors = as_matrix(members.field("vector"))
        norms = np.linalg.norm(vectors, axis=1)
        node, weight, ball, upper = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("node", "weight", "ball", "upper")
        )
        sizes = tiles.field("members").value_lengths().to_numpy()
        starts = sizes.cumsum() - sizes
        for start, size, off_diagonal in zip(
            starts, sizes, tiles.field("crosses").to_pylist()
        ):
            rows = np.arange(start, start + size)
            left, right = (
                (rows[~upper[rows]], rows[upper[rows]])
                if off_diagonal
                else (rows, rows)
            )
            cosines = (
                vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
            )
            linked = (cosines >= min_cosine) & (ball[left, None] != ball[right])
            if not linked.any():
                continue
            left, right = left - start, right - start
            linked &= off_diagonal | (left[:, None] < right)
            linked &= ~_share_earlier_bucket(
                members.field("earlier").slice(start, size), left, right
            )
            n_links = np.zeros(size, np.int64)
            roots = np.arange(size)
            n_links[left] += linked @ weight[rows[right]]
            n_links[right] += weight[rows[left]] @ linked
            left_idx, right_idx = np.nonzero(linked)
            union_pairs(roots, left[left_idx], right[right_idx])
            link_stats = {
                "node": node[rows],
                "n_links": n_links,
                "root": node[rows[roots]],
            }
            yield pa.record_batch(link_stats).filter(n_links > 0)


def _find_cross_ball_links(
    candidates: DataFrame, min_cosine: float, part_rows: int
) -> DataFrame:
    is_home_bucket = col("place") == 0
    members = candidates.select(
        "*", posexplode("buckets").alias("place", "bucket")
    ).select(
        "bucket",
        "node",
        "place",
        when(is_home_bucket, col("ball")).otherwise(col("home")).alias("label"),
    )
    # Join the vectors last, so they are shuffled only to tiles that have pairs to compare.
    assignments = deal_into_tiles(members, part_rows).join(
        candidates.hint("shuffle_hash"), "node"
    )
    earlier = F.slice("buckets", 1, col("place")).alias("earlier")
    member = struct("node", "weight", "ball", "upper", "vector", earlier)
    by_tile = (
        assignments.select("tile", member.alias("member"))
        .repartition("tile")
        .groupBy("tile")
    )
    tiles = by_tile.agg(collect_list("member").alias("members")).select(
        "tile.crosses", "members"
    )
    return tiles.mapInArrow(partial(_verify_tiles, min_cosine), _LINK_STATS_SCHEMA)


def _find_linked_nodes(
    nodes: DataFrame, candidate_buckets: DataFrame, min_cosine: float, part_rows: int
) -> DataFrame:
    """Return each linked node's total neighbor weight (``n_others``) and component ``leader``."""
    candidates = _assign_balls(nodes.join(candidate_buckets, "node"), min_cosine)
    cross_ball = materialize(_find_cross_ball_links(candidates, min_cosine, part_rows))
    balls = candidates.groupBy("ball").agg(
        F.sum("weight").alias("all"), count("*").alias("size")
    )
    intra_ball = candidates.join(
        balls.filter("size > 1").hint("rebalance"), "ball"
    ).selectExpr("node", "`all` - weight AS n_links", "ball AS root")
    link_stats = materialize(intra_ball.union(cross_ball))
    components = assign_components(
        nodes, link_stats.selectExpr("node AS src", "root AS dst")
    )
    return (
        link_stats.groupBy("node")
        .agg(F.sum("n_links").alias("n_others"))
        .join(components, "node")
    )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = SEED,
    part_rows: int = 1_024,
) -> DataFrame:
    """Cluster similar vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked only if their double-precision cosine similarity is at least ``min_cosine``.
    Pairs at the threshold are found with probability ``recall``, more similar pairs with higher
    probability, and identical vectors always. ``n_links`` counts the other directly linked rows.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. ``kept`` is true for rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. Duplicate rows each produce an output
    row and are linked to each other. Other columns are ignored. ``part_rows`` only controls the
    size of each unit of work. Empty input returns an empty DataFrame.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise SettingsError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    vector = col(vector_column)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    row_id = struct(isnull(id_column).alias("anonymous"), col(id_column).alias("id"))
    # Use two hashes, because a single 64-bit hash would collide across billions of vectors.
    key = struct(
        xxhash64("vector").alias("one"), xxhash64(lit(1), "vector").alias("other")
    )
    rows = vectors.select(
        row_id.alias("own"), explode(array(valid_vector)).alias("vector")
    )
    keyed = rows.filter("vector IS NOT NULL").withColumn("key", key)
    distinct = keyed.groupBy("key").agg(
        first("vector").alias("vector"),
        count("*").alias("weight"),
        F.min("own").alias("first"),
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    shared_lengths = (
        nodes.groupBy(F.size("vector").alias("length")).count().filter("count > 1")
    )
    n_nodes, max_dim = (
        n or 0 for n in shared_lengths.agg(F.sum("count"), F.max("length")).first()
    )
    design = FilterDesign.fitting(n_nodes, max_dim, min_cosine, recall, seed)
    comparable = nodes.filter(F.size("vector") <= max_dim)
    candidate_buckets = find_candidate_buckets(comparable, n_nodes, design, min_cosine)
    linked = _find_linked_nodes(
        comparable, candidate_buckets, min_cosine, part_rows
    ).drop("first")
    node_stats = nodes.join(linked, "node", "left").select(
        "key",
        (col("weight") - 1 + coalesce("n_others", lit(0))).alias("n_links"),
        coalesce("leader", "first").alias("leader"),
    )
    invalid = rows.filter("vector IS NULL").select("own", lit(0), "own")
    result = (
        keyed.join(materialize(node_stats), "key")
        .select("own", "n_links", "leader")
        .union(invalid)
    )
    return result.select(
        col("own.id").alias(id_column),
        "n_links",
        col("leader.id").alias("component_id"),
        (col("own") == col("leader")).alias("kept"),
    )
