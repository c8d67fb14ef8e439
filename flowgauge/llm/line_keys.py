"""Join keys built so that any two lines within the allowed edit distance share at least one."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from flowgauge.llm.frames import materialize
from flowgauge.llm.line_matching import TOKEN_BYTES, allowed_edits

# N-grams are counted one shard at a time, so only that shard's shuffle files are on disk at once.
_PASSES = 3
# The number of length bands between a line and its longest possible match.
_BANDS = 8
# Up to this size, comparing lengths within a bucket is cheaper than copying its members into bands.
_UNBANDED_ROWS = 256
_RUN = r"(.)\1*+"


def gram_width(min_similarity: float) -> int:
    """Return the n-gram width in tokens. If too wide, the allowed edits could change all n-grams."""
    return max(n for n in (1, 2, 3) if n * (1 - min_similarity) <= 1)


def extract_ngrams(lines: DataFrame, width: int) -> DataFrame:
    """Hash every ``width``-token n-gram of each ``line``, padded at both ends, to a ``bucket``."""
    padding = lit(bytes(TOKEN_BYTES * (width - 1)))
    padded = lines.withColumn(
        "signs", concat(padding, col("line").cast("binary"), padding)
    )
    gram_bytes = lit(TOKEN_BYTES * width)
    starts = explode(
        sequence(lit(1), F.length("signs") - gram_bytes + 1, lit(TOKEN_BYTES))
    )
    gram = substr("signs", "start", gram_bytes)
    exploded = padded.withColumn("start", starts)
    return exploded.select(*lines.drop("line").columns, xxhash64(gram).alias("bucket"))


def _prefix_length(width: int, min_similarity: float) -> Column:
    """Return how many n-grams the allowed edits can change in ``length`` tokens, plus one."""
    return floor(width * (col("length") * (1 - min_similarity) + 1e-6)).cast("int") + 1


def min_shared_grams(min_similarity: float) -> Column:
    """Return the minimum n-gram overlap between a line of ``length`` tokens and a similar line."""
    width = gram_width(min_similarity)
    return col("length") + width - _prefix_length(width, min_similarity)


def _count_grams(grams: DataFrame) -> DataFrame:
    """Count repeated n-grams per ``bucket`` and singleton n-grams per ``node``."""
    counts = grams.groupBy("bucket").agg(
        count("*").alias("count"), F.min("node").alias("node")
    )
    is_singleton = col("count") == 1
    node = when(is_singleton, col("node"))
    bucket = when(~is_singleton, col("bucket"))
    grouped = counts.groupBy(node.alias("node"), bucket.alias("bucket"))
    return materialize(grouped.agg(F.sum("count").alias("count")))


def _frequency_sort_key() -> Column:
    """Pack an n-gram's ``count`` (high bits) and ``bucket`` into a long that sorts rarest first.

    Any ordering shared by all lines finds all pairs, and longs sort much faster than structs.
    """
    frequency = shiftleft(floor(log2("count") * 512), 48)
    return frequency.bitwiseOR(shiftrightunsigned("bucket", 16))


def _bucket_members(prefixes: DataFrame) -> DataFrame:
    """Return each ``bucket``, with its position ``at``, where a ``node`` may form a new pair.

    All ``buckets`` arrays use the same ordering. If all members of a bucket have the same preceding
    bucket, they are already paired there, so a shared passage needs few buckets, not one per word.
    """
    entries = materialize(prefixes).select(
        "*", posexplode("buckets").alias("at", "bucket")
    )
    previous = coalesce(get("buckets", col("at") - 1), col("node"))
    bucket_stats = entries.groupBy("bucket").agg(
        (F.min(previous) < F.max(previous)).alias("differ")
    )
    required_buckets = bucket_stats.filter("differ").select("bucket").hint("rebalance")
    return entries.drop("buckets").join(required_buckets.hint("shuffle_hash"), "bucket")


def rarest_grams(
    lines: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Apply an n-gram prefix filter; return candidate lines and their ``node``/``bucket`` rows.

    An edit changes at most ``width`` n-grams, so no more than ``width * (1 - min_similarity) *
    length`` n-grams of a ``line`` are missing from a similar one. If each line's prefix holds one
    n-gram more than that, rarest first, their rarest shared n-gram is in both prefixes. Singleton
    n-grams count towards the prefix length but need no bucket, which leaves most lines without any.
    Only the remaining lines are joined with the n-gram counts.
    """
    width = gram_width(min_similarity)
    grams = extract_ngrams(lines.select("node", "line"), width)
    shards = (grams.filter(pmod("bucket", lit(_PASSES)) == n) for n in range(_PASSES))
    counts = reduce(DataFrame.union, map(_count_grams, shards))
    singletons = (
        counts.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("count").alias("n_lone"))
    )
    n_remaining = _prefix_length(width, min_similarity) - coalesce(
        "n_lone", lit(0)
    ).cast("int")
    with_counts = lines.join(
        singletons.hint("shuffle_hash"), "node", "left"
    ).withColumn("n_wanted", n_remaining)
    candidates = materialize(with_counts.filter("n_wanted > 0").drop("n_lone"))
    repeated_grams = (
        extract_ngrams(candidates.select("node", "line"), width)
        .join(counts.select("bucket", "count").hint("shuffle_hash"), "bucket")
        .select("node", _frequency_sort_key().alias("rank"))
        .repartition("node")
        .groupBy("node")
        .agg(collect_list("rank").alias("grams"))
    )
    buckets = array_distinct(F.slice(sort_array("grams"), 1, col("n_wanted")))
    candidate_grams = repeated_grams.join(
        candidates.drop("line").hint("shuffle_hash"), "node"
    )
    prefixes = candidate_grams.withColumn("buckets", buckets).drop("grams", "n_wanted")
    return candidates.drop("n_wanted"), materialize(
        _bucket_members(prefixes).drop("at")
    )


def _split_by_length(members: DataFrame, min_similarity: float) -> DataFrame:
    """Add each member's maximum match length as ``reach``, and split large buckets by length band.

    If a bucket's token is the rarest that two lines share, they share none of the ``at`` tokens
    before it, and the remaining tokens bound the longer length. Members of a large bucket are paired
    only in the longer line's band. ``is_guest`` marks copies of a line in bands above its own.
    """
    band_width = (-math.log(min_similarity) or 1) / _BANDS
    length = col("length")
    max_match_length = greatest(
        length, floor((length - col("at") + 1e-5) / min_similarity)
    )
    own_band, max_band = (
        floor(log(column) / band_width) for column in ("length", "reach")
    )
    nonempty_bands = when(count("*") > _UNBANDED_ROWS, collect_set(own_band)).alias(
        "bands"
    )
    is_mixed = (F.min("label") < F.max("label")).alias("is_mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(nonempty_bands, is_mixed)
        .filter("is_mixed")
        .drop("is_mixed")
    )
    with_bounds = members.withColumn("reach", max_match_length).join(
        buckets.hint("rebalance"), "bucket"
    )
    bands = F.filter("bands", lambda band: band.between(own_band, max_band))
    banded = with_bounds.withColumn("band", explode_outer(bands))
    band_columns = {
        "bucket": xxhash64("bucket", "band"),
        "is_guest": coalesce("band", own_band) > own_band,
    }
    return banded.withColumns(band_columns).drop("at", "band", "bands")


def _token_occurrence_hashes(line: Column) -> Column:
    """Hash each token of a line together with its cluster (``crowd``) and occurrence number."""
    runs = regexp_extract_all(array_join(sort_array(split(line, "")), ""), lit(_RUN), 0)

    def hash_run(run: Column) -> Column:
        occurrences = sequence(lit(1), F.length(run))
        return transform(
            occurrences, lambda n: xxhash64("crowd", substring(run, 1, 1), n)
        )

    return flatten(transform(runs, hash_run))


def rarest_signs(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket each ``node`` by the tokens of its ``line`` that are rarest in its cluster (``crowd``).

    Lines that share a passage but differ elsewhere still collide on its n-grams, because all other
    n-grams could be changed by a third as many edits. An edit changes only one token, so token
    prefixes come from the differing text and separate these lines. Each occurrence of a token in a
    line counts as a distinct token.

    Any token ordering shared by a whole cluster finds all its pairs. A cluster is identified by its
    most frequent ``label``, whose shortest and longest lines approximate the shared passage: their
    tokens are ranked last without being counted. Single-label buckets are dropped.
    """
    output_columns = lines.drop("line", "crowd").columns
    reference_lines = (agg(struct("length", "line"))["line"] for agg in (F.min, F.max))
    passage = array_union(*map(_token_occurrence_hashes, reference_lines))
    passages = (
        lines.filter("label = crowd").groupBy("crowd").agg(passage.alias("passage"))
    )
    hashed = lines.join(materialize(passages), "crowd").withColumn(
        "signs", _token_occurrence_hashes(lines.line)
    )
    prefix_length = _prefix_length(1, min_similarity)
    own_tokens = array_except("signs", "passage").alias("own")
    shared_tokens = F.slice(
        sort_array(array_intersect("signs", "passage")), 1, prefix_length
    )
    token_sets = materialize(
        hashed.select(
            "crowd", *output_columns, own_tokens, shared_tokens.alias("shared")
        )
    )
    tokens = token_sets.select("crowd", "node", explode("own").alias("bucket"))
    counts = tokens.groupBy("bucket").count().hint("rebalance")
    rankings = (
        tokens.join(counts.hint("shuffle_hash"), "bucket")
        .repartition("crowd", "node")
        .groupBy("crowd", "node")
        .agg(
            sort_array(collect_list(struct("count", "bucket")))["bucket"].alias(
                "ranked"
            )
        )
    )
    ranked = token_sets.join(rankings.hint("shuffle_hash"), ["crowd", "node"], "left")
    buckets = F.slice(concat(coalesce("ranked", "own"), "shared"), 1, prefix_length)
    members = _bucket_members(ranked.select(*output_columns, buckets.alias("buckets")))
    return _split_by_length(materialize(members), min_similarity)


def build_segment_keys(
    lines: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe ``bucket`` keys for the segments of each line's ``letters``.

    A line that allows k edits is split into k + 1 segments. A similar line of equal or shorter
    length contains one of them intact, shifted by no more positions than there are segments on
    either side (Pass-Join; Li, Deng, Wang and Feng, 2011). This is selective for short lines, which
    have no rare n-grams, but the number of probes grows with the cube of the length.
    """
    length = F.length("letters")
    target_length = col("full")
    segment = col("piece")
    max_edits = allowed_edits(target_length, target_length, min_similarity)
    start, end = (
        floor(n * target_length / (max_edits + 1)).cast("int")
        for n in (segment, segment + 1)
    )

    def explode_segments(lengths: Column) -> DataFrame:
        eligible = lines.withColumn("full", lengths).filter(
            target_length - length <= max_edits
        )
        return eligible.withColumn("piece", explode(sequence(lit(0), max_edits)))

    def hash_segments(segments: DataFrame, offset: Column) -> DataFrame:
        bucket = xxhash64(
            target_length, segment, substr("letters", offset + 1, end - start)
        )
        in_bounds = segments.filter(offset.between(0, length - (end - start)))
        return in_bounds.select("node", "letters", bucket.alias("bucket"))

    lengths = sequence(length, ceil(length / min_similarity).cast("int"))
    n_after = max_edits - segment
    shifts = sequence(
        greatest(-segment, length - target_length - n_after),
        least(segment, length - target_length + n_after),
    )
    shifted = explode_segments(explode(lengths)).withColumn("shift", explode(shifts))
    return hash_segments(explode_segments(length), start), hash_segments(
        shifted, start + col("shift")
    )
