"""Train the tunnel classifier with elastic-net logistic regression."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, stddev_samp, when

from flowgauge.ml.examples import with_vector
from flowgauge.ml.models import LinearModel
from flowgauge.operators.stats import stable_stddev, total
from flowgauge.schema import FEATURES
from flowgauge.session import create_local_df
from flowgauge.storage import cached

# Hyperparameters: regularization strength, L1 ratio and the solver's stopping criteria.
REG_PARAM = 0.02
L1_RATIO = 0.8
MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Fallback for an empty training set: predicts a probability of 0.5 for every flow.
UNTRAINED = LinearModel(0.0, (0.0,) * len(FEATURES))

# With a single class the optimal intercept is infinite. This finite one also saturates the sigmoid.
_SATURATION_MARGIN = 40.0


def fit(
    train: DataFrame, reg_param: float = REG_PARAM, weight: Column | float = 1.0
) -> LinearModel:
    """Minimize mean log loss plus an elastic-net penalty on the standardized features' weights.

    ``train`` is read several times, so it should be cached.
    """
    weighted = train.select("label", "features", lit(weight).alias("weight"))
    if weighted.isEmpty():
        return UNTRAINED
    lr_model = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        family="binomial",
        maxIter=MAX_ITERATIONS,
        regParam=reg_param,
        elasticNetParam=L1_RATIO,
        tol=TOLERANCE,
    ).fit(with_vector(weighted))
    intercept = lr_model.intercept
    if math.isinf(intercept):
        intercept = math.copysign(_SATURATION_MARGIN, intercept)
    return LinearModel(intercept, tuple(lr_model.coefficients.toArray().tolist()))


def fit_balanced(train: DataFrame, reg_param: float = REG_PARAM) -> LinearModel:
    """Run :func:`fit` with balanced class weights, so that both classes contribute equally."""
    n_rows, n_positive = train.agg(count("*"), total("label")).first()
    class_size = when(col("label") == 1, n_positive).otherwise(n_rows - n_positive)
    # A 32-bit weight times a 32-bit feature is exact, so a constant keeps a variance of exactly 0.
    return fit(train, reg_param, (n_rows / 2 / class_size).cast("float"))


def list_weights(examples: DataFrame) -> DataFrame:
    """Fit on all examples and list each term's weight, raw and scaled by its standard deviation.

    The weights are null unless both classes are present.
    """
    with cached(examples.select("label", "features")) as train:
        values = train.select("label", posexplode("features").alias("index", "value"))
        stats_df = values.groupBy("index").agg(
            stable_stddev("value", stddev_samp).alias("std"),
            (F.min("label") < F.max("label")).alias("both_labels"),
        )
        feature_stats = stats_df.collect()
        model = fit(train) if feature_stats and feature_stats[0].both_labels else None

    std_by_position = {row["index"] + 1: row.std for row in feature_stats}
    terms = ("intercept", *FEATURES)
    weights = (model.intercept, *model.weights) if model else (None,) * len(terms)
    rows = [
        (term, i, std_by_position.get(i), weights[i]) for i, term in enumerate(terms)
    ]
    weights_df = create_local_df(
        examples.sparkSession,
        rows,
        "term STRING, position INT, feature_std DOUBLE, weight DOUBLE",
    )
    return weights_df.withColumn("scaled_weight", col("weight") * col("feature_std"))
