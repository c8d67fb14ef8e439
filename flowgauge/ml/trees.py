"""Tree models: an interpretable alternative tunnel classifier and a traffic type classifier."""

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, coalesce, col, get, lit

from flowgauge.ml.examples import with_split, with_vector
from flowgauge.schema import TRAFFIC_TYPES
from flowgauge.settings import SEED
from flowgauge.storage import cached, checkpoint


def tunnel_tree(examples: DataFrame, max_depth: int = 5) -> DataFrame:
    """Fit a Gini decision tree on the training split and return each flow's leaf and prediction.

    ``probability`` is the fraction of the leaf's training flows that are tunnelled.
    """
    with cached(
        with_split(examples).select("flow_id", "label", "split", "features")
    ) as split_df:
        train_df = split_df.filter(col("split") == "train")
        if train_df.isEmpty():
            predictions = split_df.withColumns(
                {"leaf": lit(0), "shares": array(lit(1.0))}
            )
        else:
            tree = DecisionTreeClassifier(
                featuresCol="vector",
                leafCol="leaf",
                maxDepth=max_depth,
                maxBins=64,
                seed=SEED,
            ).fit(with_vector(train_df))
            predictions = tree.transform(with_vector(split_df))
            predictions = predictions.withColumn(
                "shares", vector_to_array(col("probability"))
            )
        probability = coalesce(get("shares", 1), lit(0.0))
        return checkpoint(
            predictions.select(
                "flow_id",
                "label",
                "split",
                col("leaf").cast("int"),
                probability.alias("probability"),
                (probability > 0.5).cast("int").alias("prediction"),
            )
        )


def traffic_type_forest(
    examples: DataFrame, n_trees: int = 12, max_depth: int = 8
) -> DataFrame:
    """Fit a random forest on the training split and classify all flows of a known traffic type."""
    types = lit(list(TRAFFIC_TYPES))
    labelled_df = with_split(examples.filter(col("label2").isin(*TRAFFIC_TYPES)))
    with cached(
        labelled_df.select("flow_id", "label2", "split", "features")
    ) as split_df:
        train_df = split_df.filter(col("split") == "train")
        if train_df.isEmpty():
            predictions = split_df.withColumn("prediction", lit(None))
        else:
            # Label metadata fixes the class indices and avoids an extra pass to count the classes.
            label_metadata = {
                "ml_attr": {"type": "nominal", "vals": list(TRAFFIC_TYPES)}
            }
            index = array_position(types, col("label2")) - 1
            indexed_df = train_df.select(
                "features", index.alias("label", metadata=label_metadata)
            )
            forest = RandomForestClassifier(
                featuresCol="vector",
                numTrees=n_trees,
                maxDepth=max_depth,
                # Many features are constant, so the default of 9 per node can miss all useful ones.
                featureSubsetStrategy="onethird",
                seed=SEED,
            ).fit(with_vector(indexed_df))
            predictions = forest.transform(with_vector(split_df))
        predicted_type = types[col("prediction").cast("int")].alias("predicted_type")
        return checkpoint(
            predictions.select("flow_id", "label2", "split", predicted_type)
        )
