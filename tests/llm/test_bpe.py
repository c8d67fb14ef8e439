"""Tests that byte-level BPE matches tiktoken and round-trips the input text."""

import random
import unicodedata
from hashlib import sha256
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from flowgauge.llm import bpe, plans
from flowgauge.llm.batches import chunks
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    physical_plan,
    generate_prose,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary("byte_bpe_50k")


def test_document_encoding_matches_tiktoken(
    spark, folder_of, sample_texts, public_encoder
):
    texts = [
        *sample_texts,
        generate_prose(1, 400_000),
        "a" * 200_001,
        " " * 3_000 + "x",
        "é漢" * 900,
    ]
    texts.append(generate_prose(2, 8_000).replace(" ", ""))

    def compute_expected(text):
        token_ids = public_encoder()(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        )
        return len(token_ids), *digests

    result = plans.bpe_round_trip(spark, folder_of(texts))
    assert collect_sorted_rows(result) == [
        (i, *compute_expected(text or "")) for i, text in enumerate(texts)
    ]
    assert "Exchange" not in physical_plan(result)
    assert physical_plan(result).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_unicode_encoding_matches_tiktoken(public_encoder, name):
    rng = random.Random(5)
    code_points = [
        *range(0x3000),
        *rng.sample(range(0x3000, 0xD800), 2_000),
        *range(0x10000, 0x1FC00),
    ]
    # The two libraries follow different Unicode versions, so they differ on the newest characters.
    assigned_chars = (
        char for char in map(chr, code_points) if unicodedata.category(char) != "Cn"
    )
    texts = [f"a{char}'s 1{char}\n\n{char}" for char in assigned_chars]
    actual = bpe.load_vocabulary(name).encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual) if ids != public_encoder(name)(text)
    ] == []


@settings(deadline=None, max_examples=300, database=None)
@given(
    tokens=strategies.lists(strategies.text("ab", min_size=2, max_size=5), unique=True),
    texts=strategies.lists(strategies.text("ab ", max_size=30), max_size=6),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, texts):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    encoding_kwargs = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    expected = list(
        map(tiktoken.Encoding("made up", **encoding_kwargs).encode_ordinary, texts)
    )
    for max_matrix_width in (100, 0):
        with patch.object(bpe, "_WIDEST_MATRIX", max_matrix_width):
            assert (
                bpe.ByteBpe(ranks).encode(pa.array(texts, pa.string())).to_pylist()
                == expected
            )


def test_decode_returns_bytes_or_null_for_invalid_ids(
    spark, vocabulary, public_encoder
):
    partial_emoji_ids = public_encoder()("😀")[:1]
    id_lists = [
        public_encoder()("a b"),
        [],
        partial_emoji_ids,
        None,
        [None],
        [-1],
        [1, 50_256],
    ]
    df = create_local_df(spark, enumerate(id_lists), "n INT, token_ids ARRAY<INT>")
    decoded = [
        value
        for _, value in collect_sorted_rows(
            bpe.decode(df, vocabulary).drop("token_ids")
        )
    ]
    assert decoded == [b"a b", b"", "😀".encode()[:3], None, None, None, None]


def test_encode_handles_edge_case_rows_and_conflicting_columns(
    spark, vocabulary, public_encoder
):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "a", None], ids=[1, 1, None])
    )
    token_ids = public_encoder()("a")
    for encoded in (
        bpe.encode(docs, vocabulary, decode_again=round_trip)
        for round_trip in (False, True)
    ):
        actual = collect_sorted_rows(encoded.select("doc_id", "token_ids", "record"))
        assert actual == [
            (None, [], "mine"),
            (1, token_ids, "mine"),
            (1, token_ids, "mine"),
        ]
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark, vocabulary):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        bpe.encode(docs, vocabulary, decode_again=True).first().decoded == "a�".encode()
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.ByteBpe({b"a": 0})


def test_chunks_respect_max_bytes_and_preserve_input():
    texts = pa.array(["x" * size for size in (10, 500, 10, 10, 40, 40, 0)])
    text_chunks = list(chunks(texts, max_bytes=100))
    assert pa.concat_arrays(text_chunks) == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in text_chunks)
