"""Classifier evaluation on usable rows. Each report scans the rows once for all models."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from flowgauge.functions.flows import flow_day, valid_flow_epoch
from flowgauge.functions.numbers import percentage
from flowgauge.ml.models import LinearModel
from flowgauge.operators.ordered import running_sum, with_running_aggregates
from flowgauge.operators.stats import total
from flowgauge.schema import FEATURES
from flowgauge.session import create_local_df

# The (label, prediction) pair for each cell of the confusion matrix.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
_CHANGES_SCHEMA = (
    "model_id BIGINT, previous_model_id BIGINT, n_scored BIGINT, n_newly_flagged BIGINT, "
    "n_newly_cleared BIGINT, n_fixed BIGINT, n_broken BIGINT"
)


def confusion_aggregates(prediction: Column, weight: Column | int = 1) -> list[Column]:
    """Build the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, excluding null predictions."""
    return [
        total(when((col("label") == label) & (prediction == predicted), weight)).alias(
            name
        )
        for name, (label, predicted) in _CONFUSION_CELLS.items()
    ]


def accuracy_pct() -> Column:
    """Compute the percentage of correct predictions from confusion counts."""
    tp, fp, tn, fn = map(col, _CONFUSION_CELLS)
    return percentage(tp + tn, tp + fp + tn + fn)


def hard_auc() -> Column:
    """Compute ROC AUC for 0/1 predictions: the mean of true-positive and true-negative rates."""
    tp, fp, tn, fn = map(col, _CONFUSION_CELLS)
    return (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2


def aggregate_to_rows(
    examples: DataFrame, row_aggs: Iterable[Sequence[Column]]
) -> DataFrame:
    """Compute one row per list of aggregates in a single pass, even if the input is empty."""
    rows = array(*(struct(*aggs) for aggs in row_aggs))
    return examples.agg(rows.alias("rows")).select(inline("rows"))


def model_id(model: LinearModel, name: str = "model_id") -> Column:
    """Return the model's version as a literal column."""
    return lit(model.model_id).cast("bigint").alias(name)


def _with_predictions(examples: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    predictions = array(*(model.prediction() for model in models))
    return examples.select("label", predictions.alias("verdicts"))


def evaluate(examples: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Compute each model's confusion counts, accuracy and ROC AUC from hard predictions."""
    row_aggs = (
        [model_id(model), *confusion_aggregates(col("verdicts")[i])]
        for i, model in enumerate(models)
    )
    counts = aggregate_to_rows(_with_predictions(examples, models), row_aggs)
    return counts.withColumns({"accuracy_pct": accuracy_pct(), "hard_auc": hard_auc()})


def compare_versions(examples: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Count changed, corrected and regressed predictions for each pair of consecutive models."""
    if len(models) < 2:
        return create_local_df(examples.sparkSession, [], _CHANGES_SCHEMA)

    def build_change_aggs(previous: int, current: int) -> list[Column]:
        old = col("verdicts")[previous]
        new = col("verdicts")[current]
        label = col("label")
        return [
            model_id(models[current]),
            model_id(models[previous], "previous_model_id"),
            count("*").alias("n_scored"),
            count_if(new > old).alias("n_newly_flagged"),
            count_if(new < old).alias("n_newly_cleared"),
            count_if((new != old) & (new == label)).alias("n_fixed"),
            count_if((new != old) & (old == label)).alias("n_broken"),
        ]

    row_aggs = (build_change_aggs(*pair) for pair in pairwise(range(len(models))))
    return aggregate_to_rows(_with_predictions(examples, models), row_aggs)


def compute_roc_auc(examples: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Compute the exact ROC AUC of each model.

    This is the probability that a positive flow scores above a negative one, with ties counting as
    half. A cumulative count of the negatives below each distinct margin avoids generating pairs.
    """
    margins = array(*(struct(model_id(m), m.margin().alias("margin")) for m in models))
    margin_counts = (
        examples.select("label", inline(margins))
        .groupBy("model_id", "margin")
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - col("label")).alias("negatives"),
        )
    )
    ranked = with_running_aggregates(
        margin_counts, ["model_id"], ["margin"], up_to=running_sum("negatives")
    )
    model_ids = [(model.model_id,) for model in models]
    all_models = create_local_df(examples.sparkSession, model_ids, "model_id BIGINT")
    concordant_pairs = F.sum(col("positives") * (col("up_to") - col("negatives") / 2))
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        ranked.unionByName(all_models, allowMissingColumns=True)
        .groupBy("model_id")
        .agg(
            total("positives").alias("n_positive"),
            total("negatives").alias("n_negative"),
            try_divide(concordant_pairs, total_pairs).alias("roc_area"),
        )
    )


def sweep_thresholds(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Compute confusion counts, precision and recall for every threshold from 1% to 99%.

    Flows are pre-aggregated by the highest threshold they exceed, which leaves about 200 rows.
    """
    probability = col("probability")
    rounded_pct = rint(100 * probability)
    max_exceeded = when(probability > rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    histogram = (
        model.score(examples).groupBy("label", max_exceeded.alias("exceeded")).count()
    )
    placeholder_row = create_local_df(examples.sparkSession, [(0,)], "count BIGINT")
    prediction = (col("exceeded") >= col("threshold_pct")).cast("int")
    tp, fp, _, fn = map(col, _CONFUSION_CELLS)
    return (
        histogram.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(99))))
        .groupBy("threshold_pct")
        .agg(*confusion_aggregates(prediction, weight=col("count")))
        .withColumn("precision_pct", percentage(tp, tp + fp))
        .withColumn("recall_pct", percentage(tp, tp + fn))
    )


def calibration(
    examples: DataFrame, model: LinearModel, n_bands: int = 10
) -> DataFrame:
    """Compute predicted and observed tunnelled flow rates per equal-width probability band."""
    band = least(floor(col("probability") * n_bands) + 1, lit(n_bands))
    return (
        model.score(examples)
        .groupBy(band.cast("int").alias("band"))
        .agg(
            count("*").alias("n_scored"),
            (100 * avg("probability")).alias("predicted_pct"),
            (100 * avg("label")).alias("observed_pct"),
        )
    )


def errors_by_type_and_day(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Compute false negatives, false positives and accuracy per traffic type and UTC day."""
    label = col("label")
    prediction = col("prediction")
    return (
        model.score(examples)
        .groupBy("label2", flow_day().alias("day"))
        .agg(
            count("*").alias("n_scored"),
            count_if(prediction < label).alias("n_missed"),
            count_if(prediction > label).alias("n_false_alarms"),
            percentage(count_if(prediction == label), count("*")).alias("accuracy_pct"),
        )
    )


def summarize_flagged_sources(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Summarize the volume and time span of flows predicted as tunnelled, per source IP."""
    is_flagged = col("prediction") == 1
    packets = col("features")[FEATURES.index("total_fwd_packet")]
    scored = model.score(examples).select(
        "src_ip",
        "prediction",
        when(is_flagged, packets).alias("packets"),
        when(is_flagged, col("dst_ip")).alias("dst_ip"),
        when(is_flagged, floor(valid_flow_epoch())).alias("epoch"),
    )
    return (
        scored.groupBy("src_ip")
        .agg(
            count("*").alias("n_scored"),
            F.sum("prediction").alias("n_flagged"),
            percentage(F.sum("prediction"), count("*")).alias("flagged_pct"),
            F.sum("packets").alias("flagged_packets"),
            count_distinct("dst_ip").alias("n_destinations"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
        )
        .filter(col("n_flagged") > 0)
    )
