"""Toxicity: fit a subword classifier on a bounded sample of labelled texts, and score all texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from flowgauge.llm.batches import apply_kernel
from flowgauge.llm.columns import text_or_empty
from flowgauge.llm.frames import materialize
from flowgauge.llm.subword_model import SubwordModel, TrainingConfig, fit
from flowgauge.session import create_local_df


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_per_label`` full texts per label by hash, within ``max_bytes`` total."""

    def sample_per_label(df: DataFrame) -> DataFrame:
        non_toxic, toxic = (
            df.filter(col("label") == label).orderBy("lot") for label in (0, 1)
        )
        return non_toxic.limit(max_per_label).union(toxic.limit(max_per_label))

    # Sample ids first so only their texts are shuffled. An id may have many texts, so sample twice.
    sampled_ids = sample_per_label(labels.withColumn("lot", xxhash64("id")))
    labelled = texts.join(broadcast(sampled_ids), "id").distinct()
    candidates = materialize(labelled.withColumn("lot", xxhash64("id", "text")))
    sizes = sample_per_label(
        candidates.select("lot", octet_length("text"), "label")
    ).drop("label")
    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, n_bytes in sorted(sizes.collect()):
        if n_bytes <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= n_bytes
    hashes_df = create_local_df(texts.sparkSession, zip(selected_hashes), "lot BIGINT")
    return candidates.join(broadcast(hashes_df), "lot").toArrow().sort_by("lot")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = 4_000,
    max_sample_bytes: int = 32 << 20,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SubwordModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``.

    Training uses a deterministic sample of full texts, bounded by ``max_examples_per_label`` and
    ``max_sample_bytes``. The bias is then corrected to match the class prior across all labelled
    documents. The text is the only feature.

    Null labels, and labels whose id is null or matches no document, are ignored. An id with
    conflicting labels is treated as toxic, and duplicate rows count once. With no labels, every
    score is 0.5.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    raw_labels = labels.select(id_column, col(label_column).cast("int")).toDF(
        "id", "label"
    )
    id_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    doc_labels = materialize(id_labels.join(texts.select("id").distinct(), "id"))
    sample = _sample_examples(
        texts, doc_labels, max_examples_per_label, max_sample_bytes
    )
    sample_labels = sample["label"].to_numpy()
    model = fit(sample["text"].combine_chunks(), sample_labels, training)

    class_sizes = doc_labels.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    sampling_rates = (np.bincount(sample_labels, minlength=2) + 1) / (
        np.array(class_sizes) + 1
    )
    return replace(model, bias=model.bias - np.log(sampling_rates))


def score_toxicity(
    docs: DataFrame, model: SubwordModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, the probability from 0 to 1 that the full text is toxic.

    Rows, including duplicates, are scored independently without a shuffle. A null or empty text
    scores the same as a text with no known subwords. Empty input returns an empty result.
    """
    score = apply_kernel(model.score, text_or_empty(text_column), "double")
    return docs.withColumn("toxicity", score)
