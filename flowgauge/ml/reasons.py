"""Feature attributions for flows flagged by the linear classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from flowgauge.functions.flows import feature_name
from flowgauge.ml.models import LinearModel


def explain_flagged_flows(
    examples: DataFrame, model: LinearModel, n_reasons: int = 3
) -> DataFrame:
    """Return each flagged flow's top features by contribution, ``weight * (value - mean)``.

    One pass computes the means of features with nonzero weights. A second ranks the contributions
    within each row.
    """
    nonzero = lit([index for index, weight in enumerate(model.weights) if weight]).cast(
        "array<int>"
    )
    exploded_df = examples.select(explode(nonzero).alias("index"), "features")
    means = dict(
        exploded_df.groupBy("index").agg(avg(expr("features[index]"))).collect()
    )
    means_col = lit([means.get(index, 0.0) for index in range(len(model.weights))])

    def build_reason(index: Column) -> Column:
        value = col("features")[index]
        contribution = lit(list(model.weights))[index] * (value - means_col[index])
        fields = {
            "order": -contribution,
            "index": index,
            "value": value,
            "size": contribution,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    top_reasons = F.slice(sort_array(transform(nonzero, build_reason)), 1, n_reasons)
    flagged_df = examples.filter(model.prediction() == 1)
    return flagged_df.select(
        "flow_id", posexplode(top_reasons).alias("place", "reason")
    ).select(
        "flow_id",
        (col("place") + 1).alias("position"),
        feature_name(col("reason.index")).alias("feature"),
        col("reason.value").alias("feature_value"),
        means_col[col("reason.index")].alias("feature_mean"),
        col("reason.size").alias("contribution"),
    )
