"""Test that incrementally maintained token totals match a full recomputation."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from flowgauge.llm import token_counts
from flowgauge.llm.bpe import load_vocabulary
from flowgauge.llm.token_counts import TokenLedger, count_tokens
from flowgauge.session import create_local_df
from flowgauge.sinks import keyed
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)

COUNTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, tokenizer STRING, n_tokens BIGINT"
)


def _reference_totals(rows):
    groups = defaultdict(list)
    for _, *group_key, n_tokens in rows:
        groups[tuple(group_key)].append(n_tokens or 0)
    return sort_rows(
        (*group_key, len(counts), sum(counts)) for group_key, counts in groups.items()
    )


def test_token_counts_match_tiktoken(spark, sample_texts, public_encoder):
    names = ["byte_bpe_50k", "byte_bpe_multi_50k"]
    texts = [*sample_texts, generate_prose(1, 100_000)]
    tokenizers = {name: load_vocabulary(name) for name in names}
    assert collect_sorted_rows(
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, texts)), tokenizers
        )
    ) == [
        (n, "web", "en", name, len(public_encoder(name)(text or "")))
        for n, text in enumerate(texts)
        for name in names
    ]
    assert count_tokens(make_documents_df(spark, []), tokenizers).collect() == []


def test_totals_reflect_inserts_updates_and_deletes(spread_spark, tmp_path):
    rng = random.Random(1)
    current_rows = []
    values = [[None, "a", "b"], [None, "en"], [None, "v1", "v2"], [None, 0, 5, 2**40]]
    batches = {7: range(30), -2: range(20, 60), 3: range(100, 110), 4: range(50)}
    for batch_id, ids in batches.items():
        counts = [tuple(map(rng.choice, [[None, *ids], *values])) for _ in range(60)]
        counts += counts[:3]
        deleted_ids = rng.choices([None, *ids], k=10)
        upserted_keys = {(row[0], row[3]) for row in counts}
        current_rows = [
            row
            for row in current_rows
            if row[0] not in deleted_ids and (row[0], row[3]) not in upserted_keys
        ]
        current_rows += counts

        ledger = TokenLedger(spread_spark, str(tmp_path))
        assert ledger.commit(
            batch_id,
            with_conflicting_columns(
                create_local_df(spread_spark, counts, COUNTS_SCHEMA)
            ),
            create_local_df(spread_spark, zip(deleted_ids), "doc_id BIGINT"),
        )
        assert collect_sorted_rows(ledger.totals()) == _reference_totals(current_rows)


def test_compacted_deltas_supersede_source_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MERGED_AT_ONCE", 2)
    ledger = TokenLedger(spark, str(tmp_path))
    latest_by_id = {}
    for batch_id, ids in enumerate([(1, 2, 3), (2, 4), (1, 5), (2, 5), (3, 4, 5)]):
        counts = [
            (doc_id, f"source{batch_id}", "en", "v1", doc_id + batch_id)
            for doc_id in ids
        ]
        latest_by_id.update(zip(ids, counts))
        ledger.commit(batch_id, create_local_df(spark, counts, COUNTS_SCHEMA))
    assert collect_sorted_rows(ledger.totals()) == _reference_totals(
        latest_by_id.values()
    )
    input_dirs = {
        Path(path).parent for path in ledger._held(ledger._commits()).inputFiles()
    }
    assert sorted(input_dir.name for input_dir in input_dirs) == ["deltas", "merged"]


def test_batch_is_applied_exactly_once_despite_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("failure made up for the test")

    def make_batch(source, n_tokens):
        return create_local_df(
            spark, [(1, source, "en", "v1", n_tokens)], COUNTS_SCHEMA
        )

    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit(0) and collect_sorted_rows(ledger.totals()) == []
    assert ledger.commit(1, make_batch("old", 10))
    snapshot_df = ledger.totals()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_counts, "make_folder", fail)
        ledger.commit(2, make_batch("new", 99))
    assert collect_sorted_rows(ledger.totals()) == [("old", "en", "v1", 1, 10)]
    assert ledger.commit(2, make_batch("new", 12))
    assert not ledger.commit(1, make_batch("old", 10))
    assert collect_sorted_rows(ledger.totals()) == [("new", "en", "v1", 1, 12)]
    assert (
        ledger.commit(3, deletes=make_batch("any", 0))
        and collect_sorted_rows(ledger.totals()) == []
    )
    assert collect_sorted_rows(snapshot_df) == [("old", "en", "v1", 1, 10)]
