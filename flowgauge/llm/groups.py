"""Skew-tolerant helpers for turning candidate buckets into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flowgauge.llm.frames import materialize
from flowgauge.operators.graph import find_component_representatives

_MAIN_ROWS_PER_OTHER = 32


def deal_into_tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """Partition the pairwise comparisons within each ``bucket`` into tiles of bounded size.

    A bucket is split into parts of at most about ``part_rows`` nodes, and a ``tile`` holds one or
    two parts. ``tile.crosses`` is true if it holds two, and ``upper`` marks the rows of the second.
    Every pair of nodes in a bucket is compared in exactly one tile, except that pairs within the
    most frequent ``label`` may be skipped. A hot bucket dominated by one label therefore takes
    linear work, and a single-label bucket takes none.
    """
    n_all = col("n_all")
    n_main = col("main.count")
    # When few rows have other labels, smaller parts spread the most frequent label at little cost.
    main_rows = least(lit(part_rows), _MAIN_ROWS_PER_OTHER * (n_all - n_main))
    layouts = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_all"), F.max(struct("count", "label")).alias("main")
        )
        .filter(n_main < n_all)
        .select(
            "bucket",
            col("main.label").alias("main_label"),
            when(n_all > main_rows, ceil(n_main / main_rows))
            .otherwise(0)
            .alias("main_parts"),
            ceil((n_all - n_main) / part_rows).alias("other_parts"),
        )
    )
    main_parts = col("main_parts")
    other_parts = col("other_parts")
    node_hash = xxhash64("node")
    in_main = (main_parts > 0) & (col("label") == col("main_label"))
    main_part = other_parts + pmod(node_hash, main_parts)
    part = when(in_main, main_part).otherwise(pmod(node_hash, other_parts))
    n_partners = when(in_main, other_parts).otherwise(other_parts + main_parts)
    replicated = members.join(layouts.hint("rebalance"), "bucket").select(
        *members.columns,
        part.alias("part"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    part_id = col("part")
    partner_id = col("partner")
    tile = struct(
        "bucket",
        least(part_id, partner_id).alias("lower_part"),
        greatest(part_id, partner_id).alias("upper_part"),
        (part_id != partner_id).alias("crosses"),
    )
    return replicated.select(
        *members.columns, tile.alias("tile"), (part_id > partner_id).alias("upper")
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place; ``roots`` maps every item to the lowest index in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``first``, and its component's minimum as ``leader``."""
    components = find_component_representatives(links).withColumnRenamed(
        "leader", "component"
    )
    members = materialize(
        nodes.select("node", "first").join(components.hint("shuffle_hash"), "node")
    )
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    return members.join(leaders.hint("rebalance"), "component").drop("component")
