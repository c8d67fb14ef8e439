"""Plans for classifier training, scoring and evaluation."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from flowgauge import jobs
from flowgauge.ml import evaluation, logistic, selection, trees
from flowgauge.ml.examples import usable_flows, with_split
from flowgauge.ml.models import LinearModel, export_model, load_model, load_models
from flowgauge.ml.reasons import explain_flagged_flows
from flowgauge.session import create_local_df
from flowgauge.sources.tables import read_table, table_path
from flowgauge.storage import cached, checkpoint, new_scratch_dir

# Many more pipelines in one query would be slow to plan and too large to compile.
_EXPORTS_PER_PASS = 8


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_flows(read_table(spark, data_dir, "flows"))


def _load_model_versions(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    return load_models(spark, table_path(data_dir, "saved_models"))


def _load_current_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return load_model(spark, table_path(data_dir, "saved_models"))


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the tunnel classifier; return per-flow predictions and the metric."""
    return jobs.train(
        spark, table_path(data_dir, "flows"), new_scratch_dir(spark, "models")
    )


def train_balanced_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights to reduce false negatives, and return the predictions."""
    examples_df = with_split(_load_examples(spark, data_dir))
    with cached(
        examples_df.select("flow_id", "label", "split", "features")
    ) as split_df:
        model = logistic.fit_balanced(split_df.filter(col("split") == "train"))
        return checkpoint(model.score(split_df).drop("features"))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shallow tree as an interpretable tunnel classifier; return leaves and predictions."""
    return trees.tunnel_tree(_load_examples(spark, data_dir))


def train_traffic_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict each flow's traffic type from its features alone."""
    return trees.traffic_type_forest(_load_examples(spark, data_dir))


def classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tunnel classifier on all flows and return its weights to show feature importance."""
    return logistic.list_weights(_load_examples(spark, data_dir))


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularization strength using three-fold cross-validation."""
    return selection.cross_validate(_load_examples(spark, data_dir))


def classifier_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a classifier with nightly retraining and return its daily metrics."""
    return selection.daily_backtest(_load_examples(spark, data_dir))


def _compute_prediction_stats(
    vectors_df: DataFrame, pipelines: Sequence[PipelineModel]
) -> list[Row]:
    """Return the scored and flagged counts and the min, mean and max probability per pipeline."""
    scored_df = vectors_df
    retained_cols = ["features"]
    aggregates = []
    for index, pipeline in enumerate(pipelines):
        flagged_col, probability_col = f"flagged_{index}", f"probability_{index}"
        scored_df = pipeline.transform(scored_df).select(
            *retained_cols,
            (col("prediction") == 1).alias(flagged_col),
            vector_to_array("probability")[1].alias(probability_col),
        )
        retained_cols += [flagged_col, probability_col]
        probability_aggs = (
            agg_func(probability_col) for agg_func in (F.min, avg, F.max)
        )
        aggregates.append([count("*"), count_if(flagged_col), *probability_aggs])
    return evaluation.aggregate_to_rows(scored_df, aggregates).collect()


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved model, reload it in Spark ML and return its weights and prediction stats."""
    location = new_scratch_dir(spark, "export")
    exports = []
    for model in _load_model_versions(spark, data_dir):
        export_model(spark, model, location)
        # A loaded pipeline keeps its weights in memory, so its files can safely be overwritten.
        exports.append((model.model_id, PipelineModel.load(location)))
    rows = []
    cache_context = cached if len(exports) > _EXPORTS_PER_PASS else nullcontext
    with cache_context(
        _load_examples(spark, data_dir).select("features")
    ) as examples_df:
        vectors_df = examples_df.withColumn("features", array_to_vector("features"))
        for offset in range(0, len(exports), _EXPORTS_PER_PASS):
            model_ids, pipelines = zip(*exports[offset : offset + _EXPORTS_PER_PASS])
            prediction_stats = _compute_prediction_stats(vectors_df, pipelines)
            for model_id, pipeline, model_stats in zip(
                model_ids, pipelines, prediction_stats, strict=True
            ):
                model_params = (
                    pipeline.stages[0].intercept,
                    pipeline.stages[0].coefficients.toArray(),
                )
                rows.append((model_id, *model_params, *model_stats))
    schema = (
        "model_id BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>, n_scored BIGINT, "
        "n_flagged BIGINT, min_probability DOUBLE, avg_probability DOUBLE, max_probability DOUBLE"
    )
    return create_local_df(spark, rows, schema)


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that raise each flagged flow's score most above the average."""
    return explain_flagged_flows(
        _load_examples(spark, data_dir), _load_current_model(spark, data_dir)
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every usable flow with the current classifier."""
    model = _load_current_model(spark, data_dir)
    scored_df = model.score(_load_examples(spark, data_dir))
    model_id_col = evaluation.model_id(model)
    return scored_df.select(
        "flow_id", model_id_col, "label", "probability", "prediction"
    )


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and hard-label ROC AUC of each saved classifier."""
    return evaluation.evaluate(
        _load_examples(spark, data_dir), _load_model_versions(spark, data_dir)
    )


def score_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved classifier from its scores."""
    return evaluation.compute_roc_auc(
        _load_examples(spark, data_dir), _load_model_versions(spark, data_dir)
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changed predictions, fixes and regressions between consecutive model versions."""
    return evaluation.compare_versions(
        _load_examples(spark, data_dir), _load_model_versions(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current classifier's true and false positives at each decision threshold."""
    return evaluation.sweep_thresholds(
        _load_examples(spark, data_dir), _load_current_model(spark, data_dir)
    )


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the probability calibration of the current classifier."""
    return evaluation.calibration(
        _load_examples(spark, data_dir), _load_current_model(spark, data_dir)
    )


def accuracy_by_traffic_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the current classifier's errors by traffic type and day."""
    return evaluation.errors_by_type_and_day(
        _load_examples(spark, data_dir), _load_current_model(spark, data_dir)
    )


def flagged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sources whose flows the current classifier flags as tunnelled."""
    return evaluation.summarize_flagged_sources(
        _load_examples(spark, data_dir), _load_current_model(spark, data_dir)
    )
