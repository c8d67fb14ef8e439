"""SimHash near-deduplication: link documents whose fingerprints have a small Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from flowgauge.llm.batches import apply_kernel
from flowgauge.llm.columns import document_key
from flowgauge.llm.frames import join_as_struct, materialize
from flowgauge.llm.gray_index import SEGMENT_ROWS, find_hamming_links
from flowgauge.llm.groups import assign_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, np.int64))


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words,
    including duplicates, is hashed with XXH64; a shorter text forms a single shingle. A bit is set
    if it is set in more than half of the hashes, so null text or text without words gets 0.
    """
    return apply_kernel(
        partial(_fingerprints, shingle_words), text.cast("binary"), "bigint"
    )


def _fingerprint_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
    segment_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``fingerprint`` per row, and ``first`` and ``leader`` per fingerprint."""
    fingerprints = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            fingerprint(col(text_column), shingle_words).alias("fingerprint"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    nodes = distinct.withColumn("node", col("fingerprint"))
    components = assign_components(
        nodes, find_hamming_links(distinct, max_distance, segment_rows)
    )
    groups = nodes.join(components.drop("first"), "node", "left")
    return fingerprints, groups.withColumn("leader", coalesce("leader", "first"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Return each row's id, :func:`fingerprint` and near-duplicate group (``component_id``).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; the search
    is exact. ``component_id`` is the lowest id in the connected component, or null if all its ids
    are null. Null and empty texts share a fingerprint and therefore a group. Duplicate rows each
    get a result, and other columns are ignored. Texts are read once and never shuffled, and
    fingerprints are deduplicated before the search. Empty input returns an empty result.
    """
    fingerprints, groups = _fingerprint_groups(
        docs, shingle_words, max_distance, id_column, text_column, segment_rows
    )
    components = groups.select("fingerprint", col("leader.id").alias("component_id"))
    return fingerprints.join(materialize(components), "fingerprint").select(
        col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, with its columns unchanged.

    The row with the lowest id is kept, nulls last; ties are broken by the lowest text hash.
    """
    _, groups = _fingerprint_groups(
        docs, shingle_words, max_distance, id_column, text_column, SEGMENT_ROWS
    )
    canonical_keys = materialize(
        groups.filter("first = leader").select(col("first").alias("key"))
    )
    deduplicated, struct_column = join_as_struct(
        docs, document_key(id_column, text_column), canonical_keys, "inner", once=True
    )
    return deduplicated.drop(struct_column)
