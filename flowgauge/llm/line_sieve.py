"""A cheap prefilter over all lines that leaves few candidates for the rarest-n-gram search.

Similar lines share a known minimum number of n-grams. Most lines have too few common n-grams to
reach it, so any match must share a rare one, and sorting all n-grams makes the two adjacent.
N-grams are shuffled as arrays of integers, which is much cheaper than one row per n-gram.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flowgauge.llm.frames import materialize
from flowgauge.llm.line_keys import gram_width, extract_ngrams, min_shared_grams

# Performance tuning only; these values do not affect which lines are matched.
# An n-gram is rare if it occurs at most this many times.
_RARE_GRAM_THRESHOLD = 3
# N-grams are sorted in several passes, so only one pass's shuffle files are on disk at a time.
_PASSES = 2
_GRAMS_PER_ARRAY = 1 << 17
_GRAMS_PER_TASK = 3_000_000
# Hot n-grams are detected from a sample of the lines and salted across all arrays to avoid skew.
_HOT_SAMPLE = 0.005
_HOT_COUNT = 16
_MOST_HOT = 100_000
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def _low_bits(value: Column, n_bits: int) -> Column:
    return value.bitwiseAND((1 << n_bits) - 1)


def _pack_bits(high: Column, low: Column, n_low_bits: int) -> Column:
    return shiftleft(high, n_low_bits).bitwiseOR(low)


@dataclass(frozen=True)
class _Layout:
    """Bit widths of the line and array ids, and the number of sort tasks per pass."""

    slot_bits: int
    array_bits: int
    n_tasks: int

    @property
    def settings(self) -> dict[str, str]:
        """Spark settings that let a task build all arrays at once and still fit in memory."""
        return {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                2 << self.array_bits
            ),
            "spark.sql.shuffle.partitions": str(self.n_tasks),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
            # Without codegen, the array would be copied for each entry that reads its neighbours.
            "spark.sql.codegen.wholeStage": "true",
        }


def _plan_layout(lines: DataFrame, width: int) -> tuple[Column, DataFrame, _Layout]:
    """Return a compact node id (``slot``), the lines in size-bounded partitions, and the layout."""
    node = col("node")
    unsigned_id = greatest(node, bitwise_not(node))
    row_index = _low_bits(unsigned_id, _ROW_BITS)
    prefix = _pack_bits(shiftright(unsigned_id, _ROW_BITS), (node < 0).cast("long"), 1)
    partition_stats = lines.groupBy(spark_partition_id()).agg(
        F.sum(col("length") + width - 1).alias("n_grams"),
        F.max(row_index).alias("row"),
        F.max(prefix).alias("series"),
    )
    stats = partition_stats.agg(
        F.sum("n_grams"), *map(F.max, ("n_grams", "row", "series"))
    ).first()
    n_grams, max_partition_grams, max_row_index, max_prefix = (
        value or 0 for value in stats
    )
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    slot_bits = max_row_index.bit_length() + max_prefix.bit_length()
    # Two slots must fit in one long, excluding the bits stored in the array id.
    array_bits = max(
        (n_grams // (_PASSES * _GRAMS_PER_ARRAY)).bit_length(), 2 * slot_bits - 63
    )
    # Arrays are unevenly distributed, so start with small partitions and let AQE coalesce them.
    n_tasks = max(n_cores, math.ceil(4 * n_grams / (_PASSES * _GRAMS_PER_TASK)))
    slot = _pack_bits(prefix, row_index, max_row_index.bit_length()).alias("slot")
    indexed_lines = lines.select(slot, "line")
    if max_partition_grams > _PASSES * _GRAMS_PER_TASK:
        indexed_lines = indexed_lines.repartition(
            math.ceil(n_grams / _GRAMS_PER_TASK), "slot"
        )
    return slot, indexed_lines, _Layout(slot_bits, array_bits, n_tasks)


def _find_hot_grams(lines: DataFrame, width: int) -> DataFrame:
    sample = extract_ngrams(lines.select("line").sample(_HOT_SAMPLE, seed=0), width)
    counts = sample.groupBy("bucket").count().filter(col("count") >= _HOT_COUNT)
    return materialize(counts.orderBy(desc("count")).limit(_MOST_HOT))


def _sorted_entries(
    grams: DataFrame, hot_grams: DataFrame, layout: _Layout
) -> DataFrame:
    """Build sorted ``entries`` arrays of packed (n-gram hash, slot); hot n-grams use hash 0."""
    bucket = col("bucket")
    slot = col("slot")
    is_hot = col("count").isNotNull()
    salted_hash = when(is_hot, xxhash64(bucket, slot)).otherwise(xxhash64(bucket))
    gram_hash = when(is_hot, 0).otherwise(shiftright(bucket, layout.slot_bits))
    entries = grams.join(broadcast(hot_grams), "bucket", "left").select(
        _low_bits(salted_hash, layout.array_bits).alias("array"),
        _pack_bits(gram_hash, slot, layout.slot_bits).alias("entry"),
    )
    return entries.groupBy("array").agg(
        sort_array(collect_list("entry")).alias("entries")
    )


def _generate_pairs(arrays: DataFrame, layout: _Layout) -> DataFrame:
    """Pair a ``slot`` with each later ``partner`` on a rare n-gram, or itself on a common one."""

    def entry_at(offset: Column | int) -> Column:
        return get("entries", col("at") + offset)

    def gram_at(offset: Column | int) -> Column:
        return shiftright(entry_at(offset), layout.slot_bits)

    run_checks = (
        gram_at(-lag) == gram_at(_RARE_GRAM_THRESHOLD - lag)
        for lag in range(_RARE_GRAM_THRESHOLD + 1)
    )
    is_hot = gram_at(0) == 0
    is_common = reduce(operator.or_, run_checks, is_hot)
    offsets = when(is_common, lit([0])).otherwise(
        lit(list(range(1, _RARE_GRAM_THRESHOLD)))
    )
    exploded = arrays.select("entries", posexplode("entries").alias("at", "entry"))
    repeated = exploded.filter(
        is_hot | (gram_at(0) == gram_at(-1)) | (gram_at(0) == gram_at(1))
    )
    matches = repeated.withColumn("step", explode(offsets)).filter(
        gram_at(0) == gram_at(col("step"))
    )
    return matches.select(
        _low_bits(col("entry"), layout.slot_bits).alias("slot"),
        _low_bits(entry_at(col("step")), layout.slot_bits).alias("partner"),
    )


def _count_pairs(pairs: DataFrame, layout: _Layout) -> DataFrame:
    """Count each (``slot``, ``partner``) pair, shuffling the pairs as packed arrays."""
    slot, pair = col("slot"), col("pair")
    remaining_bits = max(layout.slot_bits - layout.array_bits, 0)
    packed = pairs.select(
        _low_bits(slot, layout.array_bits).alias("array"),
        _pack_bits(
            col("partner"), shiftright(slot, layout.array_bits), remaining_bits
        ).alias("pair"),
    )
    arrays = packed.groupBy("array").agg(collect_list(pair).alias("pairs"))
    counts = (
        arrays.select("array", explode("pairs").alias("pair"))
        .groupBy("array", pair)
        .count()
    )
    return counts.select(
        _pack_bits(
            _low_bits(pair, remaining_bits), col("array"), layout.array_bits
        ).alias("slot"),
        shiftright(pair, remaining_bits).alias("partner"),
        "count",
    )


def _filter_candidate_lines(
    lines: DataFrame, pair_counts: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep lines whose best match may share the ``n_lacking`` n-grams needed beyond common ones.

    Most pairs co-occur only once in a pass, by chance, so those pairs are skipped and every line
    is assumed to have that much overlap.
    """
    is_common = col("slot") == col("partner")
    count = col("count")
    endpoints = pair_counts.filter(is_common | (count > 1)).select(
        explode(array_distinct(array("slot", "partner"))).alias("end"),
        when(is_common, count).alias("n_common"),
        when(~is_common, count).alias("n_rare"),
    )
    bounds = endpoints.groupBy(col("end").alias("slot")).agg(
        F.sum("n_common").alias("n_common"), F.max("n_rare").alias("n_rare")
    )
    n_rare_required = min_shared_grams(min_similarity) - coalesce("n_common", lit(0))
    with_bounds = lines.join(bounds.hint("shuffle_hash"), "slot", "left")
    candidates = with_bounds.filter(
        n_rare_required <= _PASSES * coalesce("n_rare", lit(1))
    )
    return candidates.select(*lines.columns, n_rare_required.alias("n_lacking"))


def prefilter_lines(
    lines: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the near-duplicate candidate lines and the candidate pairs (``one``, ``other``).

    A line is flagged ``is_open`` if its common n-grams alone could reach the similarity threshold.
    Any two similar lines either form a candidate pair or are both flagged ``is_open``.
    """
    width = gram_width(min_similarity)
    slot, indexed_lines, layout = _plan_layout(lines, width)
    grams = extract_ngrams(indexed_lines, width)
    hot_grams = _find_hot_grams(lines, width)

    def count_pairs_in_pass(pass_index: int) -> DataFrame:
        in_pass = pmod("bucket", lit(_PASSES)) == pass_index
        arrays = _sorted_entries(grams.filter(in_pass), hot_grams, layout)
        return materialize(
            _count_pairs(_generate_pairs(arrays, layout), layout), layout.settings
        )

    pair_counts = reduce(DataFrame.union, map(count_pairs_in_pass, range(_PASSES)))
    candidates = materialize(
        _filter_candidate_lines(lines.select("*", slot), pair_counts, min_similarity)
    )
    candidate_slots = candidates.select("slot").hint("shuffle_hash")
    rare_counts = pair_counts.filter("slot != partner").join(
        candidate_slots, "slot", "left_semi"
    )
    pairs = rare_counts.groupBy("slot", "partner").agg(F.sum("count").alias("n_rare"))
    line_info = struct("node", "length", "n_lacking")
    for join_key, side in (("slot", "one"), ("partner", "other")):
        endpoints = candidates.select(
            col("slot").alias(join_key), line_info.alias(side)
        )
        pairs = pairs.join(endpoints.hint("shuffle_hash"), join_key).filter(
            f"n_rare >= {side}.n_lacking"
        )
    both_open = expr("one.n_lacking <= 0 AND other.n_lacking <= 0")
    candidate_pairs = materialize(pairs.filter(~both_open).select("one", "other"))
    return (
        candidates.select(*lines.columns, (col("n_lacking") <= 0).alias("is_open")),
        candidate_pairs,
    )
