"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Neighbours in Gray order share most of their leading bits. The index groups them level by level, and
each node stores the bits common to all its fingerprints as a mask and a pattern. If the patterns of
two nodes already exceed the distance threshold, that pair of subtrees is pruned (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

The threshold grows with the prefix length. Split the ring of 64 bits into k + 1 blocks. For any two
fingerprints within distance k, some rotation has no differing bits in its first block, at most one
in its first two, and so on (Qin and Xiao, "Pigeonring", 2018). Building one index per rotation
therefore keeps the search exact, and each index splits into independent subtrees.

The top level of an index is a DataFrame of *segments*, which are pruned in a join. The levels
below a segment are built and searched in NumPy, on arrays of bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from flowgauge.llm.frames import materialize
from flowgauge.llm.groups import union_pairs
from flowgauge.operators.ordered import add_row_numbers
from flowgauge.settings import SettingsError

SEGMENT_ROWS = 1 << 16
_FANOUT = 4
_FRONTIER_ROWS = 1 << 15


def _block_start(block: int, max_distance: int) -> int:
    return 64 * block // (max_distance + 1)


def _max_prefix_lengths(rotation: int, max_distance: int) -> list[int]:
    """Return, for each ``d``, the length of the prefix that may differ in at most ``d`` bits."""
    start = _block_start(rotation, max_distance)
    blocks = range(rotation + 1, rotation + max_distance + 2)
    return [_block_start(block, max_distance) - start for block in blocks]


def _rotate_left(bits: Column, shift: int) -> Column:
    return shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, 64 - shift))


def gray_rank(bits: Column) -> Column:
    """Return the position of a bit pattern in the binary reflected Gray code."""
    return reduce(
        lambda rank, shift: rank.bitwiseXOR(shiftrightunsigned(rank, shift)),
        (1, 2, 4, 8, 16, 32),
        bits,
    )


def _build_index_levels(
    fingerprints: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's masks and patterns over Gray-ordered fingerprints, from the leaves up."""
    and_bits = or_bits = fingerprints
    levels = []
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        starts = np.arange(0, len(and_bits), _FANOUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
    return levels


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, prefix_lengths: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two indexes together, or one against itself, and yield the unpruned leaf pairs."""
    height = 0
    while _FANOUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_index_levels(left, height)
    right_levels = _build_index_levels(right, height)
    left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    frontier = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while frontier:
        level, left_idx, right_idx = frontier.pop()
        left_mask, left_pattern = left_levels[level]
        right_mask, right_pattern = right_levels[level]
        is_valid = (left_idx < len(left_mask)) & (right_idx < len(right_mask))
        if left is right:
            is_valid &= left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        common_mask = left_mask[left_idx] & right_mask[right_idx]
        diff_bits = (left_pattern[left_idx] ^ right_pattern[right_idx]) & common_mask
        for threshold, prefix_length in enumerate(prefix_lengths):
            close = (
                np.bitwise_count(diff_bits >> np.uint64(64 - prefix_length))
                <= threshold
            )
            left_idx = left_idx[close]
            right_idx = right_idx[close]
            diff_bits = diff_bits[close]
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (left_idx[:, None] * _FANOUT + left_child).ravel()
        right_idx = (right_idx[:, None] * _FANOUT + right_child).ravel()
        for start in range(0, len(left_idx), _FRONTIER_ROWS):
            chunk = slice(start, start + _FRONTIER_ROWS)
            frontier.append((level - 1, left_idx[chunk], right_idx[chunk]))


def _search_segments(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the links within each segment or pair of segments."""
    for batch in batches:
        rotations = batch["rotation"].to_pylist()
        for rotation, segment, partner in zip(
            rotations, batch["own"], batch["partner"]
        ):
            rotated = left = right = segment.values.to_numpy().view(np.uint64)
            if partner.is_valid:
                right = partner.values.to_numpy().view(np.uint64)
                rotated = np.concatenate([left, right])
            roots = np.arange(len(rotated))
            for left_idx, right_idx in _find_close_pairs(
                left, right, _max_prefix_lengths(rotation, max_distance)
            ):
                union_pairs(roots, left_idx, right_idx + len(rotated) - len(right))
            shift = _block_start(rotation, max_distance)
            original = (
                rotated >> np.uint64(shift) | rotated << np.uint64(-shift % 64)
            ).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(rotated)))
            yield pa.record_batch(
                {"src": original[non_roots], "dst": original[roots[non_roots]]}
            )


def _build_segments(
    fingerprints: DataFrame, max_distance: int, segment_rows: int
) -> DataFrame:
    """Split each rotation's Gray order into segments with ``members``, ``mask`` and ``pattern``."""
    shifts = (
        _block_start(rotation, max_distance) for rotation in range(max_distance + 1)
    )
    rotated = array(*(_rotate_left(col("fingerprint"), shift) for shift in shifts))
    ranked = fingerprints.select(posexplode(rotated).alias("rotation", "bits")).select(
        "rotation", gray_rank(col("bits")).alias("rank")
    )
    numbered, _ = add_row_numbers(ranked, ["rotation", "rank"], "position")

    def gray_code(rank: Column) -> Column:
        return rank.bitwiseXOR(shiftrightunsigned(rank, 1))

    bits = gray_code(col("rank"))
    return numbered.groupBy(
        "rotation", expr(f"position DIV {segment_rows} AS segment")
    ).agg(
        transform(sort_array(collect_list("rank")), gray_code).alias("members"),
        bitwise_not(bit_and(bits).bitwiseXOR(bit_or(bits))).alias("mask"),
        bit_and(bits).alias("pattern"),
        F.min("rank").alias("first_rank"),
        F.max("rank").alias("last_rank"),
    )


def _candidate_segment_pairs(segments: DataFrame, max_distance: int) -> DataFrame:
    """Pair each ``segment`` with the ``later`` segments that the top index level cannot prune.

    Fingerprints must match on the first block, so the later segment starts in the subtree in which
    the earlier one ends.
    """
    prefix_lengths = lit(
        [
            _max_prefix_lengths(rotation, max_distance)
            for rotation in range(max_distance + 1)
        ]
    )

    def extract_prefix(bits: Column, threshold: int) -> Column:
        prefix_length = prefix_lengths[col("rotation")][threshold]
        return call_function("shiftrightunsigned", bits, 64 - prefix_length)

    def key_by_subtree(rank_column: str, alias: str) -> DataFrame:
        node = struct("segment", "mask", "pattern").alias(alias)
        return segments.select(
            "rotation", extract_prefix(col(rank_column), 0).alias("subtree"), node
        )

    diff_bits = expr("(one.pattern ^ other.pattern) & one.mask & other.mask")
    pairs = key_by_subtree("last_rank", "one").join(
        key_by_subtree("first_rank", "other"), ["rotation", "subtree"]
    )
    for threshold in range(max_distance + 1):
        pairs = pairs.filter(
            bit_count(extract_prefix(diff_bits, threshold)) <= threshold
        )
    ordered_pairs = pairs.filter("one.segment < other.segment")
    return ordered_pairs.select(
        "rotation", "one.segment", col("other.segment").alias("later")
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return ``src``/``dst`` links between distinct fingerprints.

    The links form the same connected components as all pairs within ``max_distance`` would. Each
    work unit reduces its pairs to a spanning forest, so a dense cluster yields about as many links
    as it has fingerprints. ``segment_rows`` bounds the size of a work unit and does not affect the
    components.
    """
    if not 0 <= max_distance < 64:
        raise SettingsError("max_distance must lie between 0 and 63")
    segments = materialize(_build_segments(fingerprints, max_distance, segment_rows))
    left = segments.select("rotation", "segment", col("members").alias("own"))
    right = left.toDF("rotation", "later", "partner")
    pairs = _candidate_segment_pairs(segments, max_distance).join(
        left, ["rotation", "segment"]
    )
    work_units = pairs.join(right, ["rotation", "later"]).unionByName(
        left, allowMissingColumns=True
    )
    repartitioned = work_units.repartition("rotation", "segment", "later")
    return repartitioned.mapInArrow(
        partial(_search_segments, max_distance), "src BIGINT, dst BIGINT"
    )
