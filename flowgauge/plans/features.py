"""Plans for feature preparation and exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.functions.flows import tunnel_label
from flowgauge.ml import examples, structure
from flowgauge.reports import features
from flowgauge.sources.tables import read_table


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.usable_flows(read_table(spark, data_dir, "flows"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector of each flow with no missing or unparseable features."""
    return examples.complete_vectors(read_table(spark, data_dir, "flows"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flow to the training or test set using a deterministic 80/20 split."""
    split_df = examples.with_split(read_table(spark, data_dir, "flows"))
    return split_df.select("flow_id", tunnel_label().alias("label"), "split")


def label_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each label column by descending frequency."""
    return examples.index_labels(read_table(spark, data_dir, "flows"))


def feature_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values lost when casting each feature from string, to explain skipped flows."""
    return features.audit_feature_casts(read_table(spark, data_dir, "flows"))


def feature_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for tunnelled and non-tunnelled flows to find discriminative features."""
    return features.compute_stats_by_class(read_table(spark, data_dir, "flows"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature to show its range and tails."""
    return features.estimate_quantiles(read_table(spark, data_dir, "flows"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training flows and live traffic."""
    live_df = examples.usable_messages(read_table(spark, data_dir, "flow_messages"))
    return features.compute_drift(_load_examples(spark, data_dir), live_df)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature and label correlations to find redundant and predictive features."""
    return structure.correlations(_load_examples(spark, data_dir))


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten principal components of the features and their explained variance."""
    return structure.principal_components(_load_examples(spark, data_dir))


def cluster_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flow to one of eight behaviour clusters, with a within-cluster anomaly score."""
    return structure.behaviour_clusters(_load_examples(spark, data_dir))
