"""Byte-level BPE encoding and decoding, vectorised over the distinct pieces in a batch of texts.

A regex pre-tokenizes each text into pieces, which are bucketed by length into padded matrices.
Each step merges the leftmost lowest-ranked pair in every row and shifts the remaining ids left.
Only the two pairs adjacent to the merge are looked up again in the hash table, and finished rows
are removed from the matrix.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowgauge.llm.batches import apply_kernel
from flowgauge.llm.columns import text_or_empty
from flowgauge.llm.frames import expand_struct
from flowgauge.settings import require

# Pre-tokenization pattern used by the public byte-level vocabularies with 50,256 ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as the padding id and as the rank of pairs that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
# Merging one pair per step is quadratic, so a single one-megabyte piece would take hours.
_WIDEST_MATRIX = 4_096


class _PairTable:
    """An open-addressing hash table from two token ids to the rank of their concatenation."""

    _VACANT = -1
    _GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (3 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, self._VACANT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        for key, slot, rank in zip(keys.tolist(), slots.tolist(), merged.tolist()):
            while self._keys[slot] != self._VACANT:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = keys.view(np.uint64) * self._GOLDEN_RATIO >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``_NO_RANK``, in the same shape as the inputs."""
        keys, slots = self._locate(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[
                (slot_keys != keys[probing]) & (slot_keys != self._VACANT)
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into pieces and return the flattened pieces with each text's offsets."""
    split = regex.compile(pattern).findall
    pieces = pa.array(
        (split(text or "") for text in texts.to_pylist()), pa.list_(pa.binary())
    )
    return pieces.flatten().dictionary_encode(), pieces.offsets.to_numpy()


class ByteBpe:
    """A byte-level BPE vocabulary with Arrow kernels for encoding and decoding.

    A token's rank is its id. Special tokens are not supported and are encoded as ordinary text.
    Letter and number classes follow the Unicode version of the installed ``regex`` package.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        byte_tokens = [bytes([value]) for value in range(256)]
        if not all(token in ranks for token in byte_tokens):
            raise ValueError("a byte-level vocabulary must rank all 256 single bytes")
        tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        self._byte_ids = np.array([ranks[token] for token in byte_tokens], np.int32)
        self._pairs = _PairTable(ranks)

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to a matrix, yielding row indices and token ids as rows finish.

        The first and last columns must be padding.
        """
        active_rows = np.arange(len(ids))
        ranks = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            if not (can_merge := merged != _NO_RANK).all():
                yield active_rows[~can_merge], ids[~can_merge]
                active_rows = active_rows[can_merge]
                ids = ids[can_merge]
                ranks = ranks[can_merge]
                merge_pos = merge_pos[can_merge]
                merged = merged[can_merge]
            prefix_mask = (
                np.arange(ranks.shape[1], dtype=np.int32) <= merge_pos[:, None]
            )
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            rows = np.arange(len(ids))[:, None]
            ids[rows, merge_pos[:, None]] = merged[:, None]
            adjacent = merge_pos[:, None] + [-1, 0]
            ranks[rows, adjacent] = self._pairs.lookup(
                ids[rows, adjacent], ids[rows, adjacent + 1]
            )

    def _merge_long_row(self, ids: np.ndarray) -> np.ndarray:
        """Merge one padded row like :meth:`_merge_rows`, batching equal-rank pairs in one step.

        Batching is only valid up to the first merge that creates a lower-ranked pair, so each step
        stops there.
        """
        ranks = self._pairs.lookup(ids[:-1], ids[1:])
        while (min_rank := ranks.min()) != _NO_RANK:
            pos = np.flatnonzero(ranks == min_rank)
            overlap_start = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-1) > 1, pos, 0)
            )
            pos = pos[(pos - overlap_start) % 2 == 0]
            merged = np.full(len(pos), min_rank)
            prev_ids = np.where(np.diff(pos, prepend=-2) == 2, min_rank, ids[pos - 1])
            new_ranks = self._pairs.lookup(
                np.array([prev_ids, merged]), np.array([merged, ids[pos + 2]])
            )
            if len(conflicts := np.flatnonzero(new_ranks.min(axis=0) < min_rank)):
                pos = pos[: conflicts[0] + 1]
            ids[pos] = min_rank
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            adjacent = (pos - np.arange(len(pos)))[:, None] + [-1, 0]
            ranks[adjacent] = self._pairs.lookup(ids[adjacent], ids[adjacent + 1])
        return ids[ids != _NO_RANK]

    def encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        starts = _offsets(lengths)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
        piece_indices = [np.flatnonzero(vocab_ids != _NO_RANK)]
        tokens = [vocab_ids[vocab_ids != _NO_RANK]]

        # Use two length buckets per power of two to keep padding below a third of each matrix.
        buckets = np.ceil(2 * np.log2(np.maximum(lengths, 1)))
        for bucket in np.unique(buckets[vocab_ids == _NO_RANK]):
            members = np.flatnonzero((buckets == bucket) & (vocab_ids == _NO_RANK))
            positions = np.arange(-1, lengths[members].max() + 1)
            in_bounds = (positions >= 0) & (positions < lengths[members, None])
            matrix = np.full(in_bounds.shape, _NO_RANK, np.int32)
            matrix[in_bounds] = byte_ids[(starts[members, None] + positions)[in_bounds]]
            if len(positions) > _WIDEST_MATRIX:
                for member, row in zip(members, matrix):
                    tokens.append(self._merge_long_row(row))
                    piece_indices.append(np.full(len(tokens[-1]), member))
                continue
            for row_indices, merged_rows in self._merge_rows(matrix):
                is_token = merged_rows != _NO_RANK
                piece_indices.append(
                    np.repeat(members[row_indices], is_token.sum(axis=1))
                )
                tokens.append(merged_rows[is_token])

        token_to_piece = np.concatenate(piece_indices)
        ordered_ids = np.concatenate(tokens)[np.argsort(token_to_piece, kind="stable")]
        token_counts = np.bincount(token_to_piece, minlength=len(pieces))
        return pa.ListArray.from_arrays(_offsets(token_counts), ordered_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        pieces, text_offsets = pretokenize(texts, self.pattern)
        ids = self.encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list to bytes, or to null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pa.array(
            _offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


def load_vocabulary(
    name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
) -> ByteBpe:
    """Load ``<name>.tiktoken`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require(TOKENIZER_DIR=directory)
    fields = Path(directory, f"{name}.tiktoken").read_bytes().split()
    return ByteBpe(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))), pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: ByteBpe,
    text_column: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each full text, plus the ``decoded`` bytes if ``decode_again`` is set.

    Every row is encoded, including duplicates, without a shuffle. Null or empty text produces an
    empty array. Existing columns with the output names are replaced. Empty input returns an empty
    DataFrame.
    """
    text = text_or_empty(text_column)
    if not decode_again:
        return docs.withColumn(
            "token_ids", apply_kernel(vocabulary.encode, text, "array<int>")
        )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["token_ids", "decoded"]
        )

    return_type = "struct<token_ids: array<int>, decoded: binary>"
    return expand_struct(docs, apply_kernel(encode_and_decode, text, return_type))


def decode(
    df: DataFrame, vocabulary: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` by applying :meth:`ByteBpe.decode` to each row's token ids.

    The column is binary because a token sequence may start or end inside a multi-byte character.
    """
    return df.withColumn(
        "decoded", apply_kernel(vocabulary.decode, col(ids_column), "binary")
    )
