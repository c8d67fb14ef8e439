"""Tests for model persistence, online learning, and training on degenerate input."""

import math
import random
from statistics import fmean

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import desc

from flowgauge import jobs
from flowgauge.ml import evaluation, logistic, selection, structure, trees
from flowgauge.ml.examples import usable_flows, with_split, with_vector
from flowgauge.ml.models import (
    LinearModel,
    export_model,
    load_model,
    load_models,
    save_model,
)
from flowgauge.plans.models import model_export
from flowgauge.schema import FEATURES, FLOWS_SCHEMA, MESSAGES_SCHEMA, MODELS_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.settings import SettingsError
from flowgauge.sources.topics import FolderTopic
from flowgauge.streaming.classifier import VersionAccuracy, get_effective_versions
from flowgauge.streaming.learning import OnlineLearner
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    make_flow,
    make_flows_df,
    make_message,
    collect_sorted_rows,
    write_table,
)
from tests.failures import fail_after_next_batch

ZERO_WEIGHTS = (0.0,) * len(FEATURES)


def _make_training_columns(n_rows):
    """Generate column values where long flows are labelled VPN, with some class overlap."""
    rng = random.Random(n_rows)
    durations = (rng.randrange(100) for _ in range(n_rows))
    return [
        {
            "flow_duration": str(d * 1_000),
            "label1": "VPN" if d + rng.gauss(0, 5) > 60 else "Direct",
        }
        for d in durations
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return usable_flows(
        make_flows_df(
            spark, [make_flow(**columns) for columns in _make_training_columns(200)]
        )
    )


def test_latest_saved_model_round_trips_exactly(spark, tmp_path):
    location = str(tmp_path / "models")
    weights = tuple(
        random.Random(0).gauss(0, 10.0**-power) for power in range(len(FEATURES))
    )
    save_model(spark, LinearModel(1.0, ZERO_WEIGHTS), location)
    saved = save_model(spark, LinearModel(-0.1, weights), location)
    assert load_model(spark, location) == saved
    assert (saved.model_id, saved.weights) == (2, weights)


def test_training_on_empty_input_keeps_current_model(spark, empty_dir, tmp_path):
    current = save_model(spark, LinearModel(1.0, ZERO_WEIGHTS), str(tmp_path))
    assert jobs.train(spark, f"{empty_dir}/flows.parquet", str(tmp_path)).isEmpty()
    assert load_model(spark, str(tmp_path)) == current


def test_missing_model_raises_settings_error(spark, tmp_path):
    with pytest.raises(SettingsError, match="no model is saved"):
        load_model(spark, str(tmp_path / "nothing"))


def test_loaded_pipeline_matches_spark_ml_scores(spark, examples, tmp_path):
    vectors_df = with_vector(examples).coalesce(1)
    pipeline = Pipeline(
        stages=[LogisticRegression(featuresCol="vector", maxIter=3)]
    ).fit(vectors_df)
    pipeline.save(str(tmp_path / "pipeline"))
    reference_df = pipeline.transform(vectors_df)
    model = load_model(spark, str(tmp_path / "pipeline"))

    expected = [row.probability[1] for row in reference_df.orderBy("flow_id").collect()]
    scored = collect_sorted_rows(model.score(examples).select("flow_id", "probability"))
    assert [probability for _, probability in scored] == pytest.approx(expected)
    hard_auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        reference_df
    )
    assert evaluation.evaluate(examples, [model]).first().hard_auc == pytest.approx(
        hard_auc
    )
    roc_auc = BinaryClassificationEvaluator(numBins=0).evaluate(reference_df)
    assert evaluation.compute_roc_auc(
        examples, [model]
    ).first().roc_area == pytest.approx(roc_auc)


def test_overwriting_pipeline_preserves_pipeline_format(spark, tmp_path):
    location = str(tmp_path / "export")
    export_model(spark, LinearModel(1.0, ZERO_WEIGHTS), location)
    new_model = LinearModel(-0.1, (1 / 3, *ZERO_WEIGHTS[1:]))
    save_model(spark, new_model, location)
    assert load_model(spark, location) == new_model
    assert PipelineModel.load(location).stages[0].intercept == -0.1


def test_export_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(SettingsError, match="something other"):
        export_model(spark, LinearModel(1.0, ZERO_WEIGHTS), str(tmp_path))


@pytest.mark.parametrize(
    ("n_models", "durations"), [(2, []), (10, [-3, 0, 2, 2, 5, 1e30])]
)
def test_export_reports_metrics_per_model(spark, tmp_path, n_models, durations):
    # Synthetic edge cases: unparseable features, and null or duplicate IDs.
    raw_durations = [*map(str, durations), None, "", "NaN", "1e39", "0x1p3"]
    flows = [
        (n % 2 or None, *make_flow(flow_duration=text).values())
        for n, text in enumerate(raw_durations)
    ]
    models = [
        (max(n, 1), timestamp_at(n), 2.0 - n, [1.0, *ZERO_WEIGHTS[1:]])
        for n in range(n_models)
    ]
    write_table(tmp_path / "flows.parquet", FLOWS_SCHEMA, flows)
    write_table(tmp_path / "saved_models.parquet", MODELS_SCHEMA, models)

    rows = model_export(spark, str(tmp_path)).collect()
    for row, (model_id, _, intercept, weights) in zip(rows, models, strict=True):
        probabilities = [
            1 / (1 + math.exp(-intercept - duration)) for duration in durations
        ]
        n_flagged = sum(probability > 0.5 for probability in probabilities)
        expected_stats = [
            agg(probabilities) if probabilities else None for agg in (min, fmean, max)
        ]
        assert row[:5] == (model_id, intercept, weights, len(durations), n_flagged)
        assert list(row[5:]) == pytest.approx(expected_stats)


def test_effective_versions_are_limited_to_batch_time_range(spark):
    rows = [
        (model_id, timestamp_at(2 * (model_id // 2)), 0.0, ZERO_WEIGHTS)
        for model_id in range(500)
    ]
    effective_df = get_effective_versions(
        create_local_df(spark, rows, MODELS_SCHEMA), BASE_EPOCH + 301, BASE_EPOCH + 303
    )
    intervals_df = effective_df.filter("saved_at < replaced_at").select(
        "model_id", "saved_at", "replaced_at"
    )
    assert collect_sorted_rows(intervals_df) == [
        (301, timestamp_at(300), timestamp_at(302)),
        (303, timestamp_at(302), timestamp_at(304)),
    ]
    assert effective_df.count() == 3


def test_split_is_independent_of_partitioning(spark):
    ids_df = spark.range(500).withColumnRenamed("id", "flow_id")
    reordered_df = ids_df.repartition(3).orderBy(desc("flow_id"))
    assert collect_sorted_rows(with_split(ids_df)) == collect_sorted_rows(
        with_split(reordered_df)
    )


def test_comparing_single_version_returns_empty_df_with_same_schema(examples):
    two_versions_df = evaluation.compare_versions(
        examples, [LinearModel(0.0, ZERO_WEIGHTS)] * 2
    )
    one_version_df = evaluation.compare_versions(
        examples, [LinearModel(0.0, ZERO_WEIGHTS)]
    )
    assert one_version_df.dtypes == two_versions_df.dtypes and one_version_df.isEmpty()


def test_online_learning_improves_model_and_trains_on_each_batch_once(spark, tmp_path):
    rows = [
        make_message(i, i, **columns)
        for i, columns in enumerate(_make_training_columns(450))
    ]
    topic = FolderTopic(str(tmp_path / "topic"), max_files_per_batch=1)

    def make_learner():
        always_positive_model = LinearModel(1.0, ZERO_WEIGHTS, model_id=4)
        return OnlineLearner(
            spark, str(tmp_path / "out"), always_positive_model, inertia=20
        )

    write_table(tmp_path / "topic" / "1.parquet", MESSAGES_SCHEMA, rows[:150])
    make_learner().catch_up(topic)
    write_table(tmp_path / "topic" / "2.parquet", MESSAGES_SCHEMA, rows[150:449])
    fail_after_next_batch(make_learner(), topic)
    write_table(tmp_path / "topic" / "3.parquet", MESSAGES_SCHEMA, rows[449:])
    job = make_learner().catch_up(topic)

    first, second, third = job.results().orderBy("batch_id").collect()
    assert [row.n_scored for row in (first, second, third)] == [150, 299, 1]
    assert second.initial_accuracy_pct < 50 and second.accuracy_pct > 85
    assert second.log_loss < first.log_loss / 2
    assert [model.model_id for model in load_models(spark, job.model_location)] == [
        5,
        6,
        7,
    ]


def test_running_classifier_loads_new_model_version(spark, tmp_path):
    location = str(tmp_path / "models")
    topic = FolderTopic(str(tmp_path / "topic"))
    job = VersionAccuracy(spark, str(tmp_path / "out"), location)
    for i, intercept in enumerate([-1.0, 1.0]):
        saved = save_model(spark, LinearModel(intercept, ZERO_WEIGHTS), location)
        just_after_save = saved.saved_at_micros / 1e6 - BASE_EPOCH + 0.001
        rows = [make_message(i, just_after_save, label1="Tor")]
        write_table(tmp_path / "topic" / f"{i}.parquet", MESSAGES_SCHEMA, rows)
        job.catch_up(topic)
    counts_df = job.results().select("model_id", "n_scored", "n_correct")
    assert collect_sorted_rows(counts_df) == [(1, 1, 0), (2, 1, 1)]


DEGENERATE_DATASETS = {
    "no usable flow": [make_flow(idle_min="NaN")],
    "one flow": [make_flow()],
    "equal flows of one class": [make_flow(label1="VPN")] * 12,
}
LEARNERS = {
    "fit": lambda df: logistic.fit(df).score(df),
    "balanced": lambda df: logistic.fit_balanced(df).score(df),
    "tree": trees.tunnel_tree,
    "types": trees.traffic_type_forest,
    "weights": logistic.list_weights,
    "tuning": selection.cross_validate,
    "backtest": selection.daily_backtest,
    "correlations": structure.correlations,
    "components": structure.principal_components,
    "clusters": structure.behaviour_clusters,
}


@pytest.mark.parametrize("case", DEGENERATE_DATASETS)
def test_training_handles_degenerate_input(spark, pool, case):
    df = usable_flows(make_flows_df(spark, DEGENERATE_DATASETS[case])).coalesce(1)
    results = dict(
        zip(
            LEARNERS, pool.map(lambda learner: learner(df).collect(), LEARNERS.values())
        )
    )
    n_rows = df.count()

    for name in ("fit", "balanced", "tree"):
        assert [row.prediction == row.label for row in results[name]] == [True] * n_rows
    assert [row.predicted_type for row in results["types"]] == ["P2P"] * n_rows
    assert [row.distance for row in results["clusters"]] == [0] * n_rows
    assert [row.weight for row in results["weights"]] == [None] * 77
    assert [row.correlation for row in results["correlations"]] == [None] * 2_926
    assert [float(row.strength) for row in results["tuning"] if row.chosen] == [0.2] * 3
    assert results["backtest"] == results["components"] == []
