"""Unsupervised feature analysis: correlations, principal components and clustering."""

import math
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.ml.wrapper import JavaWrapper
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    broadcast,
    col,
    lit,
    log1p,
    signum,
    sqrt,
    transform,
    zip_with,
)

from flowgauge.ml.examples import with_vector
from flowgauge.schema import FEATURES
from flowgauge.session import create_local_df
from flowgauge.settings import SEED
from flowgauge.storage import cached, checkpoint, limit_partition_size

# Each k-means task reads its cached points twice, at about 630 bytes per point.
_POINTS_PER_TASK = 50_000
_PAIRS_SCHEMA = "feature_a STRING, feature_b STRING, n_flows BIGINT, correlation DOUBLE"
_COMPONENTS_SCHEMA = (
    "component INT, n_features INT, eigenvalue DOUBLE, explained_pct DOUBLE, "
    "cumulative_pct DOUBLE, loadings ARRAY<DOUBLE>"
)


def _as_matrix(df: DataFrame, vector_col: str, width: int) -> RowMatrix:
    return RowMatrix(
        MLUtils.convertVectorColumnsFromML(df.select(vector_col)), numCols=width
    )


def _with_scaled(
    vectors_df: DataFrame, means: np.ndarray, stddevs: np.ndarray
) -> DataFrame:
    # Use the JVM constructor, since PySpark cannot build a scaler from existing statistics.
    scaler = StandardScalerModel(
        JavaWrapper._new_java_obj(
            "org.apache.spark.ml.feature.StandardScalerModel",
            "feature_scaler",
            Vectors.dense(stddevs),
            Vectors.dense(means),
        )
    )
    params = {
        scaler.inputCol: "vector",
        scaler.outputCol: "scaled",
        scaler.withMean: True,
    }
    return scaler.transform(vectors_df, params)


def _standardise(df: DataFrame, width: int) -> tuple[int, np.ndarray, DataFrame]:
    """Return the row count, a mask of non-constant features, and the standardised DataFrame.

    Statistics for all ``width`` features are computed in one pass. The ``scaled`` vector (zero
    mean, unit sample standard deviation) is only guaranteed to be present if a feature varies.
    """
    vectors_df = with_vector(df)
    summary = _as_matrix(vectors_df, "vector", width).computeColumnSummaryStatistics()
    n_rows = summary.count()
    if n_rows < 2:
        return n_rows, np.zeros(width, dtype=bool), df
    stddevs = np.sqrt(summary.variance())
    return n_rows, stddevs > 0, _with_scaled(vectors_df, summary.mean(), stddevs)


def _compute_correlation_matrix(
    df: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, a mask of non-constant features, and the Pearson correlation matrix.

    Entries are only valid for non-constant features. The executors aggregate the rows into one
    ``width`` by ``width`` matrix, and only that is collected to the driver.
    """
    with cached(df):
        n_rows, has_variance, scaled_df = _standardise(df, width)
        if not has_variance.any():
            return n_rows, has_variance, np.identity(width)
        gramian = (
            _as_matrix(scaled_df, "scaled", width).computeGramianMatrix().toArray()
        )
    # The columns are already centred, so correlation equals cosine similarity.
    norms = np.sqrt(np.where(has_variance, gramian.diagonal(), 1))
    matrix = gramian / np.outer(norms, norms)
    # Round off floating-point error so that duplicate columns have a correlation of exactly 1.
    return n_rows, has_variance, matrix.round(14).clip(-1, 1)


def correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the features and label; null if either is constant."""
    names = (*FEATURES, "label")
    values = array_append("features", col("label").cast("float"))
    n_flows, has_variance, matrix = _compute_correlation_matrix(
        examples.select(values.alias("features")), len(names)
    )
    rows = [
        (
            names[i],
            names[j],
            n_flows,
            matrix[i, j] if has_variance[i] and has_variance[j] else None,
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    return create_local_df(examples.sparkSession, rows, _PAIRS_SCHEMA)


def principal_components(examples: DataFrame, n_components: int = 10) -> DataFrame:
    """Return the leading principal components of the non-constant features' correlation matrix."""
    _, has_variance, matrix = _compute_correlation_matrix(
        examples.select("features"), len(FEATURES)
    )
    n_features = int(has_variance.sum())
    eigenvalues, eigenvectors = np.linalg.eigh(
        matrix[np.ix_(has_variance, has_variance)]
    )
    top_indices = np.argsort(-eigenvalues)[:n_components]
    variances = eigenvalues[top_indices].clip(min=0)
    explained_pct = 100 * variances / max(n_features, 1)
    loadings = np.zeros((len(top_indices), len(FEATURES)))
    loadings[:, has_variance] = eigenvectors[:, top_indices].T
    stats = zip(variances, explained_pct, explained_pct.cumsum(), loadings.tolist())
    rows = [
        (component, n_features, *row) for component, row in enumerate(stats, start=1)
    ]
    return create_local_df(examples.sparkSession, rows, _COMPONENTS_SCHEMA)


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def behaviour_clusters(
    examples: DataFrame, k: int = 8, max_iterations: int = 40
) -> DataFrame:
    """Return each flow's k-means cluster and its distance to the cluster centroid.

    Features get a signed log transform so that heavy tails do not dominate the clustering, and are
    then scaled to unit population standard deviation.
    """
    log_features = transform("features", lambda x: signum(x) * log1p(F.abs(x)))
    flows = limit_partition_size(
        examples.select("flow_id", "features"), _POINTS_PER_TASK
    )
    with cached(flows.select("flow_id", log_features.alias("features"))) as df:
        n_rows, has_variance, scaled_df = _standardise(df, len(FEATURES))
        if not has_variance.any():
            return df.selectExpr("flow_id", "0 AS cluster_no", "0D AS distance")
        k_means = KMeans(
            featuresCol="scaled",
            predictionCol="cluster_no",
            k=k,
            maxIter=max_iterations,
            seed=SEED,
        )
        clustered_df = k_means.fit(scaled_df).transform(scaled_df)
        point = col("scaled")
        centroids = clustered_df.groupBy("cluster_no").agg(
            Summarizer.mean(point).alias("centre")
        )
        distance = _euclidean_distance(
            vector_to_array(point), vector_to_array(col("centre"))
        )
        to_population_scale = math.sqrt(n_rows / (n_rows - 1))
        return checkpoint(
            clustered_df.join(broadcast(centroids), "cluster_no").select(
                "flow_id",
                "cluster_no",
                (distance * to_population_scale).alias("distance"),
            )
        )
