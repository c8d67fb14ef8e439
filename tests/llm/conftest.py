"""Shared fixtures for the corpus operator tests."""

import base64
import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from flowgauge.llm.bpe import SPLIT_PATTERN
from tests.builders import write_table
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, make_document_rows


@pytest.fixture(scope="session")
def public_encoder():
    """A factory that loads the reference tiktoken encoder for a named vocabulary."""

    @cache
    def load_encoder(name="byte_bpe_50k"):
        lines = (
            Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        encoding_kwargs = {
            "pat_str": SPLIT_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return tiktoken.Encoding(name, **encoding_kwargs).encode_ordinary

    return load_encoder


@pytest.fixture(scope="session")
def sample_texts(tiny_dir):
    """Document texts from the smallest dataset, followed by the edge-case texts."""
    return (
        pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
    )


@pytest.fixture
def folder_of(tmp_path):
    """A factory that writes texts to a ``documents`` table and returns its data directory."""

    def write_documents(*args, **kwargs):
        rows = make_document_rows(*args, **kwargs)
        write_table(tmp_path / "data" / "documents.parquet", DOCUMENTS_SCHEMA, rows)
        return str(tmp_path / "data")

    return write_documents
