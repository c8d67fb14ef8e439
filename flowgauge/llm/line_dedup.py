"""Fuzzy line deduplication: keep the first line of each group of near-duplicates in a corpus.

Only DataFrame functions are used. Identical lines are reduced to one *variant* before the search.
A prefilter pairs the variants that share enough rare word n-grams. Variants made mostly of common
n-grams are bucketed by their rarest ones, so no similar pair is missed. Hot buckets of dissimilar
lines are split by single words, again without missing a similar pair. Candidates are verified by
edit similarity, and verified links form connected components. Document texts are shuffled once,
to join them with the line numbers to keep.

Lines with too few words to allow an edit are compared by character. Short ones are joined on
segments of their text; long ones go through the main search with one token per character.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flowgauge.llm.columns import document_key, let
from flowgauge.llm.frames import join_as_struct, materialize, expand_struct
from flowgauge.llm.groups import deal_into_tiles, assign_components
from flowgauge.llm.line_keys import build_segment_keys, rarest_grams, rarest_signs
from flowgauge.llm.line_matching import (
    allowed_edits,
    has_words,
    is_edit_similar,
    normalize_words,
    hash_words_to_chars,
)
from flowgauge.llm.line_sieve import prefilter_lines
from flowgauge.operators.graph import find_component_representatives

# Performance tuning only: the minimum bucket size that gets a pivot, and the rows per bucket part.
_CROWD = 6
_PART_ROWS = 256
# Lines up to this many characters use the segment join. Both searches find the same links.
_SHORT_LINE_LENGTH = 48


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold for linking two lines that differ after normalisation.

    Their word-level edit similarity must be at least ``min_similarity``. If both have too few words
    to allow an edit (four or fewer by default), character-level similarity is used instead.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def allows_an_edit(self, length: Column) -> Column:
        """Return whether a line of ``length`` words still meets the threshold after one edit."""
        return allowed_edits(length, length, self.min_similarity) > 0

    def is_plausible(self, one: Column, other: Column) -> Column:
        """Return whether two candidates use the same ``length`` unit and pass the length filter."""
        same_unit = (one["node"] < 0) == (other["node"] < 0)
        max_edits = allowed_edits(one["length"], other["length"], self.min_similarity)
        return (
            same_unit
            & (max_edits > 0)
            & (F.abs(one["length"] - other["length"]) <= max_edits)
        )


def _build_variants(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one ``node`` per distinct encoded ``line``.

    ``first`` is its first occurrence and ``n_places`` its occurrence count. Lines that are compared
    by character also have their normalised text in ``letters``.
    """
    letters = when(~similarity.allows_an_edit(col("length")), array_join("words", " "))
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    variants = (
        lines.withColumn("words", normalize_words(col("line")))
        .withColumns(
            {"line": hash_words_to_chars(col("words")), "length": F.size("words")}
        )
        .groupBy(
            xxhash64("line").alias("line_hash"),
            "line",
            "length",
            letters.alias("letters"),
        )
        .agg(
            F.min(struct("key", "line_no")).alias("first"), count("*").alias("n_places")
        )
    )
    return materialize(
        variants.drop("line_hash").withColumn("node", monotonically_increasing_id())
    )


def _find_candidates(
    variants: DataFrame, char_variants: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the variants that may have a match, and the candidate pairs from their rare n-grams.

    A line tokenised by character uses the bitwise complement of its ``node``, which is negative.
    """
    # A line too short to allow an edit may still match a line with one more word.
    word_lines = variants.filter(
        similarity.allows_an_edit(col("length") + 1) & (col("length") > 0)
    )
    char_lines = char_variants.filter(
        F.length("letters") > _SHORT_LINE_LENGTH * similarity.min_similarity
    ).select(
        bitwise_not("node"),
        "n_places",
        hash_words_to_chars(split("letters", "")),
        F.length("letters"),
    )
    lines = word_lines.select("node", "n_places", "line", "length").union(char_lines)
    return prefilter_lines(lines, similarity.min_similarity)


def _plausible_pairs(
    candidate_pairs: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    nodes = col("one.node"), col("other.node")
    plausible = candidate_pairs.filter(
        similarity.is_plausible(col("one"), col("other"))
    )
    return plausible.select(
        least(*nodes).alias("src"), greatest(*nodes).alias("dst")
    ).distinct()


def _verify_pairs(
    candidate_pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return ``src``/``dst`` links for the ``one``/``other`` pairs that meet the threshold."""
    pairs = _plausible_pairs(candidate_pairs, similarity)
    for side in ("src", "dst"):
        lines = candidates.select(
            col("node").alias(side), col("line").alias(f"{side}_line")
        )
        pairs = pairs.join(lines.hint("shuffle_hash"), side)
    is_similar = is_edit_similar(
        pairs.src_line, pairs.dst_line, similarity.min_similarity
    )
    return pairs.filter(is_similar).select("src", "dst")


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair every member of a large bucket with its most frequent line, the likely original.

    In very large buckets, members are also paired with the shortest line, which has the least
    content beyond what they all share.
    """
    keyed = members.withColumn("one", struct("node", "length"))
    size = count("*")
    most_frequent = when(size >= _CROWD, F.max(struct("n_places", "one"))["one"])
    shortest = when(size >= _PART_ROWS, F.min(struct("length", "one"))["one"])
    pivots = keyed.groupBy("bucket").agg(array(most_frequent, shortest).alias("pivots"))
    pivot_rows = (
        pivots.select("bucket", explode("pivots").alias("other"))
        .dropna()
        .hint("rebalance")
    )
    pairs = keyed.join(pivot_rows, "bucket").filter("one.node != other.node")
    return pairs.select("one", "other").distinct()


def _split_hot_buckets(
    members: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Split buckets whose members average more comparisons across labels than words.

    Hot buckets with the same most frequent ``label`` hold mostly the same lines, so they are merged
    into one cluster (``crowd``), which is re-bucketed by single words.
    """
    label_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"), F.sum("length").alias("n_words")
    )
    n_comparisons = F.sum("size") ** 2 - F.sum(col("size") ** 2)
    buckets = label_stats.groupBy("bucket").agg(
        (n_comparisons > F.sum("n_words")).alias("is_crowded"),
        F.max(struct("size", "label"))["label"].alias("crowd"),
    )
    hot_buckets = materialize(buckets.filter("is_crowded").select("bucket", "crowd"))
    max_match_length = ceil(col("length") / similarity.min_similarity)
    unsplit = members.withColumns({"reach": max_match_length, "is_guest": lit(False)})
    if hot_buckets.isEmpty():
        return unsplit
    hot_members = members.join(hot_buckets, "bucket").drop("bucket").distinct()
    lines = materialize(
        hot_members.join(candidates.select("node", "line").hint("shuffle_hash"), "node")
    )
    rebucketed = materialize(rarest_signs(lines, similarity.min_similarity))
    return unsplit.join(hot_buckets, "bucket", "left_anti").unionByName(rebucketed)


def _pair_across_groups(members: DataFrame) -> DataFrame:
    """Pair bucket members that differ in ``label`` and have lengths within each other's ``reach``.

    Pairs where both members were replicated from a lower length band (``is_guest``) are skipped.
    """
    keyed = members.withColumn("one", struct("node", "length")).drop("length")
    tiles = materialize(deal_into_tiles(keyed, _PART_ROWS))
    left = tiles.alias("left")
    right = tiles.alias("right")
    is_ordered = expr(
        "IF(tile.crosses, left.upper < right.upper, left.node < right.node)"
    )
    needs_comparison = expr(
        "left.label != right.label AND NOT (left.is_guest AND right.is_guest)"
    )
    in_length_range = expr(
        "left.one.length <= right.reach AND right.one.length <= left.reach"
    )
    pairs = left.join(right, "tile").filter(
        is_ordered & needs_comparison & in_length_range
    )
    return pairs.select("left.one", col("right.one").alias("other"))


def _find_links(
    candidates: DataFrame, members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return links that form the same components as verifying all pairs in every bucket would.

    Pivots connect a large cluster of variants of one line in linear time. After that, only lines
    that are not yet connected need to be compared.
    """
    components = find_component_representatives(
        _verify_pairs(_pair_with_pivots(members), candidates, similarity)
    )
    pivot_links = materialize(
        components.select(col("node").alias("src"), col("leader").alias("dst"))
    )
    labelled = members.join(pivot_links, col("node") == col("src"), "left").select(
        "bucket", "node", "length", coalesce("dst", "node").alias("label")
    )
    pairs = _pair_across_groups(_split_hot_buckets(labelled, candidates, similarity))
    return pivot_links.union(_verify_pairs(pairs, candidates, similarity))


def _find_short_line_links(
    variants: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Link short lines by character-level edit distance, verifying pairs directly in the join."""
    short_lines = variants.filter(F.length("letters").between(1, _SHORT_LINE_LENGTH))
    segments, probes = build_segment_keys(short_lines, similarity.min_similarity)
    src_text = col("one.letters")
    dst_text = col("other.letters")
    src, dst = col("one.node"), col("other.node")
    is_ordered = (src < dst) | (F.length(src_text) < F.length(dst_text))
    max_edits = allowed_edits(
        F.length(src_text), F.length(dst_text), similarity.min_similarity
    )
    is_similar = call_function("levenshtein", src_text, dst_text, max_edits) >= 0
    pairs = probes.alias("one").join(
        segments.alias("other").hint("shuffle_hash"), "bucket"
    )
    return pairs.filter(is_ordered & is_similar).select(
        src.alias("src"), dst.alias("dst")
    )


def _find_first_occurrences(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per document ``key``, the ``line_nos`` that come first in their duplicate groups."""
    variants = _build_variants(texts, similarity)
    few_word_lines = variants.filter("letters IS NOT NULL").select(
        "node", "n_places", "letters"
    )
    char_variants = materialize(few_word_lines.hint("rebalance"))
    candidates, pairs = _find_candidates(variants, char_variants, similarity)
    bucketed = rarest_grams(
        candidates.filter("is_open").drop("is_open"), similarity.min_similarity
    )
    ngram_links = _find_links(*bucketed, similarity).union(
        _verify_pairs(pairs, candidates, similarity)
    )
    nodes = (greatest(side, bitwise_not(side)).alias(side) for side in ("src", "dst"))
    links = ngram_links.select(*nodes).union(
        materialize(_find_short_line_links(char_variants, similarity))
    )
    duplicates = assign_components(variants, links).filter("first != leader")
    occurrences = variants.select(
        "first.key", col("first.line_no").alias("first")
    ).unionByName(
        duplicates.select("first.key", col("first.line_no").alias("follower")),
        allowMissingColumns=True,
    )
    line_nos = array_except(collect_list("first"), collect_list("follower"))
    # A task rarely holds two lines of the same document, so collect lists only after the shuffle.
    # The aggregation is sort-based, which is faster with a numeric hash ahead of the struct key.
    by_document = occurrences.repartition("key").groupBy(
        xxhash64("key").alias("key_hash"), "key"
    )
    return materialize(by_document.agg(line_nos.alias("line_nos")).drop("key_hash"))


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove lines that are duplicates or near-duplicates of an earlier line in the corpus.

    Texts are split on line feeds, and lines are compared ignoring case, punctuation, spacing and
    digit values. In each connected component of equal or linked lines, the one with the lowest
    document id (nulls last) and then the lowest line number is kept verbatim. Lines without a
    letter or digit are always kept.

    Every row is returned, with the number of removed lines in ``removed_column``, which replaces
    any column of that name. A text with all its lines removed becomes empty, and a null text stays
    null. Rows that share an id are ordered by a hash of their text; if the text is equal too, they
    are treated as one document and get the same result. Texts and lines are never truncated. An
    empty input gives an empty result. ``docs`` is read twice.
    """
    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), col(text_column).alias("text"))
    joined, struct_column = join_as_struct(
        docs, key, _find_first_occurrences(texts, similarity), "left"
    )
    first_line_nos = coalesce(
        col(struct_column)["line_nos"], array().cast("array<int>")
    )

    def build_result(lines: Column, retained_nos: Column) -> Column:
        text = array_join(transform(retained_nos, lambda i: lines[i]), "\n")
        n_removed = coalesce(array_size(lines) - array_size(retained_nos), lit(0)).cast(
            "long"
        )
        counts = [n_removed.alias(removed_column)] if removed_column else []
        return struct(text.alias(text_column), *counts)

    def remove_duplicates(lines: Column) -> Column:
        line_nos = sequence(lit(0), array_size(lines) - 1)
        duplicate_nos = F.filter(
            array_except(line_nos, first_line_nos), lambda i: has_words(lines[i])
        )
        return let(
            array_except(line_nos, duplicate_nos),
            lambda retained_nos: build_result(lines, retained_nos),
        )

    return expand_struct(joined, let(split(text_column, "\n"), remove_duplicates)).drop(
        struct_column
    )
