"""Data profiling reports for the 76 features.

Each report explodes a flow into one row per feature and aggregates by feature. Map-side partial
aggregation means only 76 rows per task and group are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    trim,
    try_divide,
)

from flowgauge.functions.flows import feature_columns, feature_name, tunnel_label
from flowgauge.functions.numbers import finite, float32_array, is_finite
from flowgauge.operators.stats import build_stats_aggs, stable_stddev
from flowgauge.schema import FEATURES

# Keeps the relative rank error of each quantile below 0.1%.
_QUANTILE_ACCURACY = 1_000


def _explode_features(array_col: Column | str) -> Column:
    # With an inner explode, the optimizer adds a filter that parses the array a second time.
    return posexplode_outer(array_col).alias("index", "value")


def _fill_missing_features(df: DataFrame) -> DataFrame:
    """Look up feature names by ``index`` and add zero-count rows for missing features."""
    index_df = df.sparkSession.range(len(FEATURES), numPartitions=1)
    count_cols = [name for name in df.columns if name.startswith("n_")]
    joined_df = index_df.select(col("id").cast("int").alias("index")).join(
        df, "index", "left"
    )
    return joined_df.fillna(0, count_cols).select(
        feature_name(col("index")).alias("feature"), "*"
    )


def audit_feature_casts(flows_df: DataFrame) -> DataFrame:
    """Count missing, NaN, infinite, finite and unparseable float values per feature."""
    arrays_df = flows_df.select(feature_columns().alias("texts")).withColumn(
        "values", float32_array(col("texts"))
    )
    value = col("value")
    raw_value = col("texts")[col("index")]
    is_blank = raw_value.isNull() | (trim(raw_value) == "")
    audit_df = (
        arrays_df.select("texts", _explode_features("values"))
        .groupBy("index")
        .agg(
            count_if(value.isNull() & is_blank).alias("n_missing"),
            count_if(isnan(value)).alias("n_nan"),
            count_if(~is_finite(value) & ~isnan(value)).alias("n_infinite"),
            count_if(is_finite(value)).alias("n_finite"),
            count_if(value.isNull() & ~is_blank).alias("n_unreadable"),
            F.min(finite(value)).alias("min_value"),
            F.max(finite(value)).alias("max_value"),
        )
    )
    all_features_df = _fill_missing_features(audit_df).withColumn(
        "index", col("index") + 1
    )
    return all_features_df.withColumnRenamed("index", "position")


def _extract_finite_values(flows_df: DataFrame) -> DataFrame:
    """Return ``(label, index, value)`` rows, with ``value`` null unless finite as a float32."""
    arrays_df = flows_df.select(
        tunnel_label().alias("label"), feature_columns().alias("texts")
    )
    parsed_df = arrays_df.withColumn("values", float32_array(col("texts")))
    return parsed_df.select("label", _explode_features("values")).withColumn(
        "value", finite(col("value").cast("double"))
    )


def compute_stats_by_class(flows_df: DataFrame) -> DataFrame:
    """Compute feature statistics by tunnel label, skipping invalid values rather than rows."""
    grouped = _extract_finite_values(flows_df).groupBy("index", "label")
    stats_df = grouped.agg(
        count("value").alias("n_values"), *build_stats_aggs("value", suffix="value")
    )
    return stats_df.select(feature_name(col("index")).alias("feature"), "*").drop(
        "index"
    )


def estimate_quantiles(
    flows_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles per feature. Results are observed values, never interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        _extract_finite_values(flows_df)
        .groupBy("index")
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return (
        _fill_missing_features(estimates_df)
        .select("*", posexplode(lit(list(percentiles))).alias("slot", "pct"))
        .select(
            "feature", "pct", "n_values", get("estimates", "slot").alias("approx_value")
        )
    )


def compute_drift(baseline_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute each feature's mean shift from baseline to live, in baseline standard deviations.

    Both inputs must contain valid rows with a ``features`` array.
    """

    def compute_moments(df: DataFrame, dataset_name: str) -> DataFrame:
        return (
            df.select(_explode_features("features"))
            .groupBy("index")
            .agg(
                count("*").alias(f"n_{dataset_name}"),
                avg("value").alias(f"{dataset_name}_mean"),
                stable_stddev("value").alias(f"{dataset_name}_std"),
            )
        )

    joined_df = compute_moments(baseline_df, "baseline").join(
        compute_moments(live_df, "live"), "index", "full"
    )
    mean_shift = try_divide(
        col("live_mean") - col("baseline_mean"), col("baseline_std")
    )
    return _fill_missing_features(joined_df).select(
        "feature",
        "n_baseline",
        "n_live",
        "baseline_mean",
        "baseline_std",
        "live_mean",
        "live_std",
        mean_shift.alias("mean_shift"),
    )
