"""Online training of a classifier on labelled streaming messages."""

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from flowgauge.functions.numbers import percentage
from flowgauge.ml.examples import usable_messages, with_vector
from flowgauge.ml.models import LinearModel, collect_model_versions
from flowgauge.schema import MODELS_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.sinks.keyed import KeyedTable, TableSpec
from flowgauge.storage import cached
from flowgauge.streaming.base import StreamJob

_LEARNED_MODELS_SCHEMA = (
    f"{MODELS_SCHEMA}, n_scored BIGINT, accuracy_pct DOUBLE, log_loss DOUBLE, "
    "initial_accuracy_pct DOUBLE, batch BIGINT"
)


def _log_loss(model: LinearModel) -> Column:
    neg_margin = when(col("label") == 1, -1).otherwise(1) * model.margin()
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))


def update_model(
    model: LinearModel, examples: DataFrame, n_examples: int, inertia: int
) -> LinearModel:
    """Return the model after one optimisation step on the examples.

    The curvature of the log loss is at most 1/4, so regressing four times the residuals on the
    features gives a step that cannot increase the training loss (Böhning and Lindsay, 1988). No
    learning rate or feature scaling is needed. A batch of ``inertia`` examples applies half the
    step, and smaller batches are damped further so that a few flows cannot destabilise the model.
    """
    target = 4 * (col("label") - model.probability())
    residuals = with_vector(examples).withColumn("target", target)
    step = LinearRegression(
        featuresCol="vector",
        labelCol="target",
        solver="normal",
        regParam=inertia / n_examples,
    ).fit(residuals)
    step_size = n_examples / (n_examples + inertia)
    weights = np.array(model.weights) + step_size * step.coefficients.toArray()
    return LinearModel(
        model.intercept + step_size * step.intercept, tuple(weights.tolist())
    )


class OnlineLearner(StreamJob):
    """Evaluates the current model on each batch, then trains on it and saves a new version.

    Each batch adds one row to the ``learned_models`` table, which scoring jobs can load.
    A retried batch is skipped if its model version has already been saved.
    """

    name = "online_learner"

    def __init__(
        self, spark: SparkSession, output: str, model: LinearModel, inertia: int = 200
    ) -> None:
        super().__init__(spark, output)
        self.initial_model = model
        self.inertia = inertia
        self.table = KeyedTable(
            spark,
            TableSpec("learned_models", _LEARNED_MODELS_SCHEMA, ("batch",)),
            output,
        )
        self.model_location = self.table.location

    def prepare(self, messages: DataFrame) -> DataFrame:
        return usable_messages(messages).select("label", "features")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_accuracy_agg(model: LinearModel) -> Column:
            return percentage(count_if(model.prediction() == col("label")), count("*"))

        current_model = self._current_model()
        with cached(batch_df):
            metrics = batch_df.agg(
                count("*"),
                build_accuracy_agg(current_model),
                avg(_log_loss(current_model)),
                build_accuracy_agg(self.initial_model),
            ).first()
            n_scored = metrics[0]
            if n_scored == 0 or self.table.ends_with(batch_id):
                return
            new_model = update_model(
                current_model, batch_df, n_scored, self.inertia
            ).as_version(current_model.model_id + 1)
        model_df = create_local_df(
            self.spark,
            [(*new_model.as_row(), *metrics, batch_id)],
            _LEARNED_MODELS_SCHEMA,
        )
        self.table.upsert(model_df, batch_id)

    def results(self) -> DataFrame:
        """Return each batch's metrics from before the update and the model version saved after it.

        ``initial_accuracy_pct`` is the baseline accuracy of the initial model, with no updates.
        """
        history = self.table.read()
        metric_cols = ("n_scored", "accuracy_pct", "log_loss", "initial_accuracy_pct")
        return history.select(col("batch").alias("batch_id"), *metric_cols, "model_id")

    def _current_model(self) -> LinearModel:
        return next(
            iter(collect_model_versions(self.table.read(), current_only=True)),
            self.initial_model,
        )
