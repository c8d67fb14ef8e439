"""Token counts by source, language and tokenizer version, updated incrementally from deltas."""

import uuid
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
)

from flowgauge.llm.batches import apply_kernel
from flowgauge.llm.bpe import ByteBpe, pretokenize
from flowgauge.llm.columns import text_or_empty
from flowgauge.llm.frames import materialize
from flowgauge.session import create_local_df
from flowgauge.sinks.keyed import get_active_commits, n_covered
from flowgauge.storage import list_children, make_folder

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_MEASURES = ("n_docs", "n_tokens")
_TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_docs BIGINT, n_tokens BIGINT"
)
_DELTAS_SCHEMA = f"doc_id BIGINT, {_TOTALS_SCHEMA}"


def count_tokens(
    docs: DataFrame, tokenizers: Mapping[str, ByteBpe], text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang`` and ``n_tokens`` per input row and ``tokenizer``.

    Full texts are counted in one pass and pretokenized once per pattern. A null or empty text has 0
    tokens. Duplicate rows are each counted, and other columns are ignored. Empty input returns an
    empty result.
    """
    encoders = list(tokenizers.values())

    def count_batch(texts: pa.Array) -> pa.Array:
        patterns = {encoder.pattern for encoder in encoders}
        splits = {pattern: pretokenize(texts, pattern) for pattern in patterns}
        counts = np.empty((len(texts), len(encoders)), np.int64)
        for i, encoder in enumerate(encoders):
            pieces, offsets = splits[encoder.pattern]
            sizes = (
                encoder.encode_pieces(pieces.dictionary)
                .value_lengths()
                .take(pieces.indices)
            )
            counts[:, i] = np.diff(np.append(0, sizes.to_numpy().cumsum())[offsets])
        return pa.array(counts.tolist(), pa.list_(pa.int64()))

    counts = apply_kernel(count_batch, text_or_empty(text_column), "array<bigint>")
    tokenizer_counts = explode(map_from_arrays(lit(list(tokenizers)), counts))
    return docs.select(
        "doc_id", "source", "lang", tokenizer_counts.alias("tokenizer", "n_tokens")
    )


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    """Sum signed deltas by key, dropping keys that net to zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURES)
    )
    return sums.filter("n_docs != 0 OR n_tokens != 0")


class _Commit(NamedTuple):
    sequence: int
    attempt: str
    batch_id: int


class TokenLedger:
    """Document and token totals stored in ``folder``. Supports one writer at a time.

    Each batch is converted to signed deltas: negative for the stored counts of deleted or updated
    documents, and positive for the incoming counts. Their sums are added to the previous totals, so
    no text is reread and no total is recomputed. Every 16th batch also compacts its deltas with
    those of the previous 15, every 256th with the previous 255, and so on. A batch therefore reads
    at most a few dozen folders, however long the commit history is.

    Commits are atomic and idempotent. Each attempt writes to its own folder, which becomes visible
    only once a commit marker references it. A failed attempt therefore changes nothing, readers
    never see a partial batch, and a replayed batch is detected by its marker.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def totals(self) -> DataFrame:
        """Return current ``n_docs`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``."""
        return self._read(self._commits()[-1:], "totals", _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        ``deletes`` lists each ``doc_id`` to delete across all tokenizers; unknown and duplicate ids
        are harmless. ``counts``, as returned by :func:`count_tokens`, are then upserted by document
        and tokenizer, which can also change a document's source or language. Rows in one batch that
        share an id are all counted, and are updated or deleted together. Null is a valid id,
        source, language or tokenizer, and a null count is treated as 0. An empty batch leaves the
        totals unchanged.
        """
        history = self._commits()
        if any(commit.batch_id == batch_id for commit in history):
            return False
        commit = _Commit(len(history), uuid.uuid4().hex, batch_id)
        deltas = self._deltas(history, counts, deletes)
        deltas.sortWithinPartitions("doc_id").write.parquet(
            self._path(commit, "deltas")
        )
        changes = self._read([commit], "deltas", _DELTAS_SCHEMA).drop("doc_id")
        totals = _sum_deltas(
            self._read(history[-1:], "totals", _TOTALS_SCHEMA).union(changes),
            *_GROUP_COLUMNS,
        )
        totals.write.parquet(self._path(commit, "totals"))
        self._merge([*history, commit])
        make_folder(self.spark, f"{self.folder}/commits/{'_'.join(map(str, commit))}")
        return True

    def _deltas(
        self,
        history: list[_Commit],
        counts: DataFrame | None,
        deletes: DataFrame | None,
    ) -> DataFrame:
        upserts = empty_df = create_local_df(self.spark, [], _DELTAS_SCHEMA)
        if counts is not None:
            measures = {"n_docs": lit(1), "n_tokens": coalesce("n_tokens", lit(0))}
            upserts = materialize(counts.withColumns(measures).to(empty_df.schema))
        deleted_ids = (empty_df if deletes is None else deletes).select("doc_id")
        if not history:
            return _sum_deltas(upserts, "doc_id", *_GROUP_COLUMNS)

        # Stored deltas are sorted by id, so the range filter skips nearly all of them for new ids.
        affected_ids = upserts.select("doc_id").union(deleted_ids)
        min_id, max_id = affected_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        in_range = col("doc_id").between(min_id, max_id) | isnull("doc_id")
        stored = self._held(history).filter(in_range)
        changes = (
            upserts.select("doc_id", struct("tokenizer").alias("revised"))
            .unionByName(deleted_ids, allowMissingColumns=True)
            .groupBy(col("doc_id").alias("ordered_id"))
            .agg(
                collect_set("revised").alias("revised"),
                expr("any(revised IS NULL) AS gone"),
            )
        )
        retractions = (
            stored.join(
                changes.hint("rebalance"), col("doc_id").eqNullSafe(col("ordered_id"))
            )
            .filter(col("gone") | array_contains("revised", struct("tokenizer")))
            .select(
                "doc_id", *_GROUP_COLUMNS, *(-col(measure) for measure in _MEASURES)
            )
        )
        return _sum_deltas(upserts.union(retractions), "doc_id", *_GROUP_COLUMNS)

    def _held(self, commits: list[_Commit], skipped: int = 0) -> DataFrame:
        """Read the deltas after the first ``skipped`` commits, preferring compacted files."""
        paths = (
            self._path(
                commits[number - 1], "merged" if n_covered(number) > 1 else "deltas"
            )
            for number in get_active_commits(len(commits))
            if number > skipped
        )
        return self.spark.read.schema(_DELTAS_SCHEMA).parquet(*paths)

    def _merge(self, commits: list[_Commit]) -> None:
        """Compact the latest commit's deltas with earlier ones, if compaction is due."""
        *history, latest = commits
        if (n_merged := n_covered(len(commits))) > 1:
            prior_deltas = self._held(history, skipped=len(commits) - n_merged)
            merged = _sum_deltas(
                prior_deltas.union(self._read([latest], "deltas", _DELTAS_SCHEMA)),
                "doc_id",
                *_GROUP_COLUMNS,
            )
            merged.orderBy("doc_id").write.parquet(self._path(latest, "merged"))

    def _commits(self) -> list[_Commit]:
        markers = (
            name.split("_")
            for name in list_children(self.spark, f"{self.folder}/commits")
        )
        return sorted(
            _Commit(int(seq), attempt, int(batch)) for seq, attempt, batch in markers
        )

    def _path(self, commit: _Commit, table: str) -> str:
        return f"{self.folder}/attempts/{commit.attempt}/{table}"

    def _read(self, commits: list[_Commit], table: str, columns: str) -> DataFrame:
        if not commits:
            return create_local_df(self.spark, [], columns)
        paths = (self._path(commit, table) for commit in commits)
        return self.spark.read.schema(columns).parquet(*paths)
