"""Model input preparation: builds ``label`` and ``features`` for both training and serving."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, count, lit, pmod, when, xxhash64

from flowgauge.functions.flows import feature_columns, tunnel_label
from flowgauge.functions.numbers import (
    all_finite,
    float32_array,
    only_decimal_characters,
)
from flowgauge.operators.ordered import running_sum, with_running_aggregates
from flowgauge.operators.projection import with_columns_no_pushdown
from flowgauge.schema import FEATURES
from flowgauge.settings import SEED
from flowgauge.sources.messages import decode

TRAIN_SHARE = 0.8
_SPLIT_BUCKETS = 1_000_000


def _with_features(flows: DataFrame, features: Column) -> DataFrame:
    labelled = flows.withColumn("label", tunnel_label())
    assembled = labelled.withColumn("_texts", feature_columns()).drop(*FEATURES)
    return with_columns_no_pushdown(assembled, features=features).drop("_texts")


def is_usable() -> Column:
    """Check whether all of a row's ``features`` are finite 32-bit floats."""
    return all_finite(col("features"))


def usable_flows(flows: DataFrame) -> DataFrame:
    """Add ``label``, assemble the feature columns into ``features``, and drop unusable flows."""
    raw_features = col("_texts")
    features = when(
        only_decimal_characters(raw_features), raw_features.try_cast("array<float>")
    )
    return _with_features(flows, features).filter(is_usable())


def labelled_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages into ``label``, ``features`` and extra ``fields``, keeping unusable rows."""
    return decode(messages, "features", "label1", *fields).withColumn(
        "label", tunnel_label()
    )


def usable_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode and label messages, keeping only those whose features are all finite."""
    return labelled_messages(messages, *fields).filter(is_usable())


def complete_vectors(flows: DataFrame) -> DataFrame:
    """Drop flows with null or NaN features. Infinite values are kept, with ``all_finite`` false."""
    vectors = _with_features(flows, float32_array(col("_texts")))
    # array_contains returns null, not false, when the array contains a null.
    complete = vectors.filter(
        ~array_contains("features", lit(float("nan")).cast("float"))
    )
    return complete.select(
        "flow_id", "label", "features", is_usable().alias("all_finite")
    )


def with_vector(examples: DataFrame) -> DataFrame:
    """Add the features as a ``vector`` column for Spark ML estimators."""
    return examples.withColumn("vector", array_to_vector(col("features")))


def _hash_bucket(seed: int, n_buckets: int) -> Column:
    # Unlike a random number, a hash of the id is stable across repartitioning and retries.
    return pmod(xxhash64("flow_id", lit(seed)), lit(n_buckets))


def with_split(
    flows: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a deterministic, hash-based ``split`` of ``train`` or ``test``."""
    is_train = _hash_bucket(seed, _SPLIT_BUCKETS) < train_share * _SPLIT_BUCKETS
    return flows.withColumn("split", when(is_train, "train").otherwise("test"))


def with_fold(flows: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a deterministic, hash-based ``fold`` from 1 to ``n_folds``."""
    return flows.withColumn("fold", (_hash_bucket(seed, n_folds) + 1).cast("int"))


def index_labels(flows: DataFrame) -> DataFrame:
    """Index classes from 0 by descending frequency, for both label columns and the binary label."""
    labels = flows.select(
        "label1", "label2", tunnel_label().cast("string").alias("binary")
    )
    counts = (
        labels.unpivot([], labels.columns, "column_name", "label_value")
        .dropna()
        .groupBy("column_name", "label_value")
        .agg(count("*").alias("n_flows"))
    )
    ranked = with_running_aggregates(
        counts.withColumn("commonest_first", -col("n_flows")),
        partition_by=["column_name"],
        order_by=["commonest_first", "label_value"],
        position=running_sum(lit(1)),
    )
    return ranked.select(
        *counts.columns, (col("position") - 1).cast("int").alias("label_index")
    )
