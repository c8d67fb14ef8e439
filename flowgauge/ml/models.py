"""Linear tunnel classifier and its versioned model table."""

import time
import uuid
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, exp, expr, lit, unix_micros

from flowgauge.schema import FEATURES, MODELS_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.settings import SettingsError
from flowgauge.sinks.keyed import get_snapshot_glob
from flowgauge.storage import list_children, exists, move, qualify_path, read_or_empty

# Longer sums use aggregate(), since inlining them would be slow to plan and too large to compile.
_MAX_INLINE_TERMS = 24


def _weighted_sum(weights_expr: str) -> str:
    terms = f"zip_with({weights_expr}, features, (w, x) -> w * x)"
    return f"aggregate({terms}, 0D, (so_far, term) -> so_far + term)"


def row_margin() -> Column:
    """Return the log odds of label 1 using each row's ``intercept`` and ``weights`` columns."""
    return col("intercept") + expr(_weighted_sum("weights"))


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per unscaled feature.

    Scoring inlines the weights as literals, so it needs no join, UDF or broadcast and works on
    both batch and streaming DataFrames.
    """

    intercept: float
    weights: tuple[float, ...]
    model_id: int = 0
    saved_at_micros: int = 0

    def __post_init__(self) -> None:
        if len(self.weights) != len(FEATURES):
            raise ValueError(
                f"a model needs {len(FEATURES)} weights, not {len(self.weights)}"
            )

    def margin(self) -> Column:
        """Return the log odds of label 1 from ``features``, summed as doubles in weight order."""
        literals = [f"{float(weight)!r}D" for weight in self.weights]
        nonzero = [index for index, weight in enumerate(self.weights) if weight]
        if len(nonzero) <= _MAX_INLINE_TERMS:
            sum_expr = (
                " + ".join(
                    f"{literals[index]} * features[{index}]" for index in nonzero
                )
                or "0D"
            )
        else:
            sum_expr = _weighted_sum(f"array({', '.join(literals)})")
        return lit(float(self.intercept)) + expr(sum_expr)

    def probability(self) -> Column:
        """Return the probability of label 1."""
        return 1 / (1 + exp(-self.margin()))

    def prediction(self) -> Column:
        """Return the predicted label: 1 if the margin is positive, otherwise 0."""
        return (self.margin() > 0).cast("int")

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to valid examples."""
        return examples.withColumns(
            {"probability": self.probability(), "prediction": self.prediction()}
        )

    def as_row(self) -> tuple:
        """Convert the model to a model table row."""
        return self.model_id, self.saved_at_micros, self.intercept, self.weights

    def as_version(self, model_id: int) -> "LinearModel":
        """Return a copy with the given version number and the current timestamp."""
        return replace(self, model_id=model_id, saved_at_micros=time.time_ns() // 1_000)


def _is_pipeline(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/stages")


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    """Read model versions from a model table or a pipeline ending in a logistic regression."""
    if _is_pipeline(spark, path):
        lr_model = PipelineModel.load(path).stages[-1]
        weights = tuple(lr_model.coefficients.toArray().tolist())
        return create_local_df(
            spark, [LinearModel(lr_model.intercept, weights).as_row()], MODELS_SCHEMA
        )
    if snapshot_glob := get_snapshot_glob(spark, path):
        return spark.read.schema(MODELS_SCHEMA).parquet(snapshot_glob)
    return read_or_empty(spark, path, MODELS_SCHEMA)


def collect_model_versions(
    models_df: DataFrame, current_only: bool
) -> list[LinearModel]:
    """Collect models in ascending version order, or only the latest if ``current_only``."""
    if current_only:
        models_df = models_df.orderBy(desc("model_id")).limit(1)
    rows = models_df.select(
        "intercept", "weights", "model_id", unix_micros("saved_at")
    ).collect()
    models = (
        LinearModel(intercept, tuple(weights), *rest)
        for intercept, weights, *rest in rows
    )
    return sorted(models, key=lambda model: model.model_id)


def load_models(
    spark: SparkSession, path: str, current_only: bool = False
) -> list[LinearModel]:
    """Load the saved models in ascending version order.

    ``path`` points to a model table or a Spark ML pipeline ending in a logistic regression.
    Collecting is safe because the number of models grows with releases, not with traffic.
    """
    models = collect_model_versions(read_model_table(spark, path), current_only)
    if not models:
        raise SettingsError(f"no model is saved at {path}")
    return models


def load_model(spark: SparkSession, path: str) -> LinearModel:
    """Load the current (highest-numbered) model version from ``path``."""
    (current_model,) = load_models(spark, path, current_only=True)
    return current_model


def export_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Export ``model`` as a ``PipelineModel`` any Spark job can load, replacing any prior export.

    The pipeline reads the ``features`` vector and adds ``probability`` and ``prediction``. It is
    fully written to a staging directory before being moved into place. The previous export is
    archived in ``<path>.exports``.
    """
    path = qualify_path(spark, path)
    if any(list_children(spark, path)) and not exists(spark, f"{path}/metadata"):
        raise SettingsError(f"{path} holds something other than a Spark ML model")
    # Use the JVM constructor, since PySpark cannot build this model from existing weights.
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"tunnel_classifier_{model.model_id}",
        Vectors.dense(model.weights),
        float(model.intercept),
    )
    staging_path = f"{path}.exports/{uuid.uuid4().hex}"
    PipelineModel([LogisticRegressionModel(java_model)]).save(staging_path)
    if exists(spark, path):
        move(spark, path, f"{staging_path}-replaced")
    move(spark, staging_path, path)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> LinearModel:
    """Save ``model`` as the current model at ``path``.

    The model is appended as the next version in a single file, so a scoring job that starts during
    the write sees either the old model or the new one. Earlier versions are kept for comparison.
    If ``path`` holds a Spark ML pipeline, the model is exported as a pipeline instead.
    """
    if _is_pipeline(spark, path):
        export_model(spark, model, path)
        return model
    previous = collect_model_versions(read_model_table(spark, path), current_only=True)
    new_version = model.as_version(previous[0].model_id + 1 if previous else 1)
    create_local_df(spark, [new_version.as_row()], MODELS_SCHEMA).write.mode(
        "append"
    ).parquet(path)
    return new_version
