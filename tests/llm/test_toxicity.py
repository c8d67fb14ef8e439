"""The toxicity classifier on held-out texts. The insults are made up for the test."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowgauge.llm import plans, toxicity
from flowgauge.llm.subword_model import fit
from flowgauge.llm.subwords import subword_bags
from flowgauge.llm.toxicity import score_toxicity, train_toxicity_model
from flowgauge.session import create_local_df
from tests.builders import collect_sorted_rows, write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["blockheaded", "nincompoop", "dunderhead"]


def _generate_text(seed, insults):
    rng = random.Random(seed)
    words = generate_prose(seed, rng.randint(40, 200)).split()
    words += rng.choices(insults, k=len(words) // 40) if insults else []
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def examples():
    labels = [int(n % 5 == 0) for n in range(600)]
    return [
        _generate_text(n, INSULTS if label else []) for n, label in enumerate(labels)
    ], labels


@pytest.fixture(scope="module")
def model(examples):
    return fit(pa.array(examples[0]), np.array(examples[1]))


@pytest.mark.parametrize(
    ("insults", "is_toxic"),
    [
        ([], False),
        (INSULTS, True),
        (["Blokheaded!", "nincompooop", "dunderheadz"], True),
    ],
)
def test_classifies_unseen_texts_and_misspellings(model, insults, is_toxic):
    scores = model.score(
        pa.array([_generate_text(n, insults) for n in range(1_000, 1_200)])
    ).to_numpy()
    assert np.mean((scores >= 0.5) == is_toxic) >= 0.95


def test_score_matches_reference_forward_pass(model, examples):
    texts = pa.array([*examples[0][:20], *EDGE_CASE_TEXTS])
    hidden = (
        subword_bags(texts, model.bucket_bits).columns(model.buckets) @ model.embeddings
    )
    exp_logits = np.exp(hidden @ model.output + model.bias)
    assert np.allclose(
        model.score(texts), exp_logits[:, 1] / exp_logits.sum(axis=1), atol=1e-5
    )
    unbatched_scores = [
        model.score(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert unbatched_scores == model.score(texts).to_pylist()


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    held_out = (
        plans.toxicity_scores(spark, small_dir)
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    is_correct = held_out.predicted == held_out.toxic
    assert is_correct.mean() >= 0.95 and is_correct[held_out.toxic == 1].mean() >= 0.8


def test_held_out_labels_do_not_leak_into_training(
    spark, folder_of, examples, tmp_path
):
    texts, labels = examples
    data_dir = folder_of(texts)
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(len(texts))]
    results = []
    for run_labels in (
        labels,
        [label ^ is_held_out for label, is_held_out in zip(labels, held_out)],
    ):
        write_table(
            tmp_path / "data" / "labels.parquet",
            LABELS_SCHEMA,
            list(enumerate(run_labels)),
        )
        results.append(collect_sorted_rows(plans.toxicity_scores(spark, data_dir)))
    assert results[0] == results[1]
    assert [row[1] for row in results[0]] == held_out


def test_training_sample_respects_size_limits(spark, examples, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        toxicity, "fit", lambda *args: fit_calls.append(args) or fit(*args)
    )
    ids = [n // 10 for n in range(len(examples[0]))]
    docs_df = make_documents_df(spark, examples[0], ids)
    labels_df = create_local_df(spark, [(n, n % 2) for n in ids], LABELS_SCHEMA)
    train_toxicity_model(docs_df, labels_df, max_examples_per_label=7)
    train_toxicity_model(docs_df, labels_df, max_sample_bytes=20_000)
    assert np.bincount(fit_calls[0][1]).tolist() == [7, 7]
    assert 19_000 < sum(map(len, fit_calls[1][0].to_pylist())) <= 20_000


@pytest.mark.parametrize(
    ("marks", "expected"),
    [
        ([], 1 / 2),
        ([(None, 1), (1, None), (99, 1), (1, 7)], 1 / 2),
        ([(1, 0), (1, 0), (2, 0)], 1 / 4),
        ([(1, 0), (1, 1)], 2 / 3),
    ],
)
def test_scores_fall_back_to_smoothed_prior_when_class_is_missing(
    spark, marks, expected
):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["a b", "a b", None, ""], [1, 1, 2, None])
    )
    trained_model = train_toxicity_model(
        docs_df, with_conflicting_columns(create_local_df(spark, marks, LABELS_SCHEMA))
    )
    scores = [row.toxicity for row in score_toxicity(docs_df, trained_model).collect()]
    assert scores == pytest.approx([expected] * 4)


def test_scoring_uses_full_text_and_handles_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 300_000,
        generate_prose(1, 200_000) + " nincompoop" * 9_000,
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, texts), model).select(
            "doc_id", "toxicity"
        )
    )
    assert (
        all(0 <= score < 0.5 for _, score in scores[:-1]) and 0.5 < scores[-1][1] <= 1
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
