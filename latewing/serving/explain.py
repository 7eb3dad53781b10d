"""Prediction explanations: feature attributions and the lowest-risk departure hour."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from latewing.operators.lookup import once_per_key
from latewing.schema import FEATURE_COLUMNS
from latewing.serving.trips import LAST_HOUR
from latewing.sources import files
from latewing.training.classifiers import model_input
from latewing.training.encoder import Encoder
from latewing.training.model import DelayModel
from latewing.training.trees import AveragedTrees, BoostedTrees

# Trees are broadcast at 28 bytes per node. The primary forest has at most 409,400 nodes.
MAX_FOREST_NODES = 10_000_000

_ARRAY_MODELS = {cls.__name__: cls for cls in (AveragedTrees, BoostedTrees)}
_BOOSTED_MODELS = ("GBTClassificationModel", BoostedTrees.__name__)


def find_best_departure_hours(trips: DataFrame, model: DelayModel) -> DataFrame:
    """Return each valid trip's delay probability and the earliest hour that minimizes it.

    Requests that differ only in departure hour share one set of 24 predictions.
    """
    key_columns = [name for name in FEATURE_COLUMNS if name != "dep_hour"]

    def score_all_hours(distinct_trips: DataFrame) -> DataFrame:
        hours = explode(sequence(lit(0), lit(LAST_HOUR)))
        scored = model.classifier.predict(distinct_trips.withColumn("dep_hour", hours))
        hourly_scores = sort_array(collect_list(struct("dep_hour", "probability")))
        return scored.groupBy(*key_columns).agg(
            hourly_scores["probability"].alias("by_hour")
        )

    encoded = model.encoder.encode_trips(trips).select("request_id", *FEATURE_COLUMNS)
    min_probability = array_min("by_hour")
    return once_per_key(encoded, key_columns, score_all_hours).select(
        "request_id",
        "dep_hour",
        get("by_hour", "dep_hour").alias("probability"),
        (array_position("by_hour", min_probability) - 1).cast("int").alias("best_hour"),
        min_probability.alias("best_probability"),
    )


def forest_attributions(trips: DataFrame, model_dir: str) -> DataFrame:
    """Attribute a saved model's delay probability for each valid trip to the eleven features.

    The change in probability at each split on a trip's decision path is attributed to the split
    feature, then averaged over the trees. A trip's ``contribution`` values therefore sum exactly
    to its ``probability`` minus ``base_probability``, the forest's prediction before any split.
    ``influence_rank`` is 1 for the largest absolute contribution.

    Boosted trees work in log odds, so their contributions are rescaled to sum the same way.
    """
    spark = trips.sparkSession
    metadata = files.read_json(spark, f"{model_dir}/classifier.json")
    features = metadata["features"]
    contributions = _path_contributions(
        spark, f"{model_dir}/ensemble", features, metadata["model_class"]
    )
    encoded = Encoder.load(spark, model_dir).encode_trips(trips)
    attributed = once_per_key(
        encoded.select("request_id", *map(model_input, features)),
        features,
        lambda distinct_trips: distinct_trips.withColumn("credits", contributions),
    )

    def build_entry(index: int, name: str) -> Column:
        contribution = col("credits")[name]
        return struct(
            (-F.abs(contribution)).alias("largest_first"),
            lit(index).alias("place"),
            lit(name).alias("feature"),
            col(name).alias("feature_value"),
            contribution.alias("contribution"),
        )

    entries = sort_array(
        array(*(build_entry(i, name) for i, name in enumerate(features)))
    )
    return attributed.select(
        "request_id", "credits", posexplode(entries).alias("position", "entry")
    ).select(
        "request_id",
        "entry.feature",
        "entry.feature_value",
        "entry.contribution",
        (col("position") + 1).alias("influence_rank"),
        "credits.base_probability",
        "credits.probability",
    )


def _path_contributions(
    spark: SparkSession, ensemble_dir: str, features: Sequence[str], model_class: str
) -> Column:
    """Return a struct of per-feature contributions, ``base_probability`` and ``probability``."""
    is_boosted = model_class in _BOOSTED_MODELS
    if model_class in _ARRAY_MODELS:
        trees = [
            (
                tree.feature,
                tree.threshold,
                tree.left,
                tree.left + tree.is_split,
                tree.value,
            )
            for tree in _ARRAY_MODELS[model_class].load(ensemble_dir).trees
        ]
    else:
        trees = _read_trees(spark, ensemble_dir, is_boosted)
    forest = spark.sparkContext.broadcast(trees)
    outputs = [*features, "base_probability", "probability"]

    @pandas_udf(", ".join(f"{name} double" for name in outputs))
    def compute_contributions(inputs: pd.DataFrame) -> pd.DataFrame:
        values = inputs.to_numpy(dtype=float).ravel()
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        contribs = np.zeros(values.size)
        root_sum = 0.0
        leaf_sums = np.zeros(len(inputs))
        for feature, threshold, left, right, node_values in forest.value:
            node = np.zeros(len(inputs), dtype=left.dtype)
            while True:
                flat_index = row_offsets + feature[node]
                child = np.where(
                    values[flat_index] <= threshold[node], left[node], right[node]
                )
                if np.array_equal(child, node):
                    break
                contribs[flat_index] += node_values[child] - node_values[node]
                node = child
            root_sum += node_values[0]
            leaf_sums += node_values[node]
        contribs = contribs.reshape(inputs.shape)
        scores = np.column_stack([np.full(len(inputs), root_sum), leaf_sums])
        if not is_boosted:
            return pd.DataFrame(
                np.hstack([contribs, scores]) / len(forest.value), columns=outputs
            )
        probabilities = (1 + np.tanh(scores)) / 2
        margin_delta = np.diff(scores)
        scale = np.diff(probabilities) / np.where(margin_delta == 0, 1, margin_delta)
        return pd.DataFrame(
            np.hstack([contribs * scale, probabilities]), columns=outputs
        )

    return compute_contributions(struct(*features))


def _read_trees(
    spark: SparkSession, path: str, is_boosted: bool
) -> list[tuple[np.ndarray, ...]]:
    """Load each saved tree as arrays indexed by node id, with leaves pointing to themselves.

    A tree with an empty bootstrap sample has no probability and is skipped, as in scoring.
    For a boosted tree, ``chance`` holds its weighted contribution to half the log odds.
    """
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    if nodes.count() > MAX_FOREST_NODES:
        raise ValueError(f"the forest has more than {MAX_FOREST_NODES} nodes")
    is_leaf = col("leftChild") < 0
    on_time = col("impurityStats")[0]
    delayed = col("impurityStats")[1]
    columns = {
        "feature": when(is_leaf, 0).otherwise(col("split.featureIndex")),
        "threshold": coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)),
        "left": when(is_leaf, col("id")).otherwise(col("leftChild")),
        "right": when(is_leaf, col("id")).otherwise(col("rightChild")),
        "chance": try_divide(delayed, on_time + delayed),
    }
    if is_boosted:
        weights = spark.read.parquet(f"{path}/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        nodes, columns["chance"] = nodes.join(weights, "treeID"), expr(
            "prediction * weight"
        )
    pdf = (
        nodes.withColumns(columns)
        .select("treeID", "id", *columns)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    trees = pdf.sort_values(["treeID", "id"]).groupby("treeID")
    return [tuple(tree[name].to_numpy() for name in columns) for _, tree in trees]
