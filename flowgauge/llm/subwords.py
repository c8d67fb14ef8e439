"""Bag-of-subwords text features: hashed words and their character n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NGRAM_LENGTHS = range(3, 7)
# Added to every bag's size, so that one incidental n-gram cannot dominate a very short text.
PADDING = 300
_STRIP_CHARS = string.punctuation + "«»¿¡“”„‘’…"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordBags:
    """A sparse text-by-bucket averaging matrix, factored into text-word and word-bucket mappings.

    Each distinct word is split into n-grams only once, however often it occurs.
    """

    n_buckets: int
    words_per_text: np.ndarray
    words: np.ndarray
    subwords_per_word: np.ndarray
    subwords: np.ndarray
    bag_sizes: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's bag, counting padding as 0."""
        word_sums = _segment_sums(values[self.subwords], self.subwords_per_word)
        return (
            _segment_sums(word_sums[self.words], self.words_per_text) / self.bag_sizes
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Distribute each text's value over its buckets; the transpose of :meth:`average`."""
        scaled_values = np.repeat(values / self.bag_sizes, self.words_per_text)
        word_sums = np.bincount(self.words, scaled_values, len(self.subwords_per_word))
        subword_values = np.repeat(word_sums, self.subwords_per_word)
        return np.bincount(self.subwords, subword_values, self.n_buckets)

    def columns(self, buckets: np.ndarray) -> np.ndarray:
        """Return dense matrix columns: the relative frequency of each given bucket in each bag."""
        bucket_to_column = np.full(self.n_buckets, -1, np.int32)
        bucket_to_column[buckets] = np.arange(len(buckets))
        column_ids = bucket_to_column[self.subwords]
        matches_per_word = _segment_sums(
            (column_ids >= 0).astype(np.int32), self.subwords_per_word
        )
        offsets = np.append(0, matches_per_word.cumsum()).astype(np.int32)
        matches = pa.ListArray.from_arrays(offsets, column_ids[column_ids >= 0]).take(
            self.words
        )
        text_ids = np.repeat(np.arange(len(self.bag_sizes)), self.words_per_text)
        frequencies = np.zeros((len(self.bag_sizes), len(buckets)), np.float32)
        np.add.at(
            frequencies,
            (text_ids[pc.list_parent_indices(matches)], matches.flatten()),
            1,
        )
        frequencies /= self.bag_sizes[:, None]
        return frequencies


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths."""
    sums = np.zeros(len(lengths))
    sums[lengths > 0] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[lengths > 0]
    )
    return sums


def _hash_subwords(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hash buckets of all subwords, and the number of subwords per word."""
    delimited = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(delimited).to_numpy().astype(np.int64)
    text = "".join(delimited.to_pylist()) + " " * max(NGRAM_LENGTHS)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n_chars, ends = lengths.sum(), np.cumsum(lengths)
    remaining_chars = np.repeat(ends, lengths) - np.arange(n_chars)

    # One row per character, with a column for each n-gram that starts there and one for the word.
    buckets = np.full((n_chars, len(NGRAM_LENGTHS) + 1), -1, np.int32)
    hashes = np.zeros(n_chars, np.uint64)
    hash_sums = np.zeros(n_chars, np.uint64)
    bucket_shift = np.uint64(64 - bucket_bits)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ chars[length - 1 :][:n_chars]
        ) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            in_bounds = remaining_chars >= length
            buckets[in_bounds, NGRAM_LENGTHS.index(length)] = (
                hashes[in_bounds] >> bucket_shift
            )
            hash_sums += hashes * in_bounds
    starts = ends - lengths
    buckets[starts, -1] = (
        np.add.reduceat(hash_sums, starts) * _MULTIPLIER >> bucket_shift
    )
    is_valid = buckets >= 0
    return buckets[is_valid], np.add.reduceat(is_valid.sum(axis=1), starts)


def subword_bags(texts: pa.Array, bucket_bits: int) -> SubwordBags:
    """Build subword bags from full texts, lowercasing words and trimming outer punctuation."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    trimmed = pc.utf8_trim(tokens.flatten(), _STRIP_CHARS)
    is_word = pc.not_equal(trimmed, "")
    encoded = trimmed.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words_per_text = np.bincount(text_ids, minlength=len(texts))
    words = encoded.indices.to_numpy()
    subwords, subwords_per_word = _hash_subwords(encoded.dictionary, bucket_bits)
    bag_sizes = _segment_sums(subwords_per_word[words], words_per_text) + PADDING
    return SubwordBags(
        1 << bucket_bits, words_per_text, words, subwords_per_word, subwords, bag_sizes
    )
