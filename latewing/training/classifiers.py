"""Random forest and gradient-boosted tree classifiers, fitted on all rows of a feature matrix.

Category codes are treated as ordinal values, so their cardinality is unlimited. Small training sets
use MLlib; large ones use a histogram-based implementation of the same models on binned features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, row_number, when

from latewing.functions.basics import clamp, nan_to_null
from latewing.operators.split import SEED
from latewing.schema import FEATURE_COLUMNS, LABEL, RECORD_ID
from latewing.session import materialize
from latewing.sources import files
from latewing.training.binning import BinnedRows
from latewing.training.boosting import fit_boosted_trees
from latewing.training.growing import fit_random_forest
from latewing.training.trees import AveragedTrees, BoostedTrees, Ensemble

# A delay is predicted when its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

# MLlib caches a bootstrap count and node ID per row and tree: 1.6 KB a row for the primary forest.
# Training sets above this size are binned instead, at 16 bytes per row regardless of tree count.
MAX_MLLIB_ROWS = 100_000

# Every MLlib task shuffles histograms for all tree nodes, so overhead dominates for small tasks.
# Above this size, task count and rows per task both scale with the square root of the row count.
MIN_ROWS_PER_TASK = 10_000

# Fallback probability for a model with no training data.
UNINFORMED_PROBABILITY = 0.5

# Class weights are multiples of this, so their sums are exact regardless of task completion order.
_WEIGHT_STEP = 2.0**-16
_LARGEST_INPUT = 1e300
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        RandomForestClassificationModel,
        GBTClassificationModel,
        AveragedTrees,
        BoostedTrees,
    )
}


class NoTrainingRowsError(ValueError):
    """Raised when fitting a model on an empty training set."""


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a class-balanced random forest. The defaults define the primary model."""

    name: ClassVar[str] = "RandomForest"

    trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 1
    seed: int = SEED

    def params(self) -> dict[str, Any]:
        """Return the hyperparameters to record in the run log."""
        return {
            "model_type": self.name,
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "class_weight": "balanced",
        }

    def estimator(self) -> RandomForestClassifier:
        """Build an MLlib estimator with these hyperparameters."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            weightCol="class_weight",
            cacheNodeIds=True,
            seed=self.seed,
        )

    def grow(self, dataset: BinnedRows, class_sizes: dict[int, int]) -> AveragedTrees:
        """Fit a random forest on a binned dataset with these hyperparameters."""
        weights = (1 / class_sizes.get(0, 1), 1 / class_sizes.get(1, 1))
        return fit_random_forest(
            dataset, weights, self.trees, self.max_depth, self.min_leaf_rows, self.seed
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for unweighted gradient-boosted trees. The defaults define the challenger."""

    name: ClassVar[str] = "GradientBoosting"

    stages: int = 150
    max_depth: int = 5
    learning_rate: float = 0.1
    seed: int = SEED

    def params(self) -> dict[str, Any]:
        """Return the hyperparameters to record in the run log."""
        return {
            "model_type": self.name,
            "n_estimators": self.stages,
            "max_depth": self.max_depth,
            "learning_rate": self.learning_rate,
        }

    def estimator(self) -> GBTClassifier:
        """Build an MLlib estimator with these hyperparameters."""
        return GBTClassifier(
            maxIter=self.stages,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )

    def grow(self, dataset: BinnedRows, class_sizes: dict[int, int]) -> BoostedTrees:
        """Fit gradient-boosted trees on a binned dataset with these hyperparameters."""
        return fit_boosted_trees(
            dataset, self.stages, self.max_depth, self.learning_rate
        )


ModelConfig = Forest | Boosting

# Candidate models for promotion, in registration order.
CANDIDATES = (Forest(), Boosting())

# For jobs that fit or apply many models. It ranks flights about as well as the primary forest.
LIGHT_FOREST = Forest(trees=20, max_depth=8, min_leaf_rows=20)


@dataclass(frozen=True)
class Classifier:
    """A fitted ensemble with its feature order, training set size and number of observed classes.

    With no training data, ``ensemble`` is None, importances are 0 and every probability is 0.5.
    """

    ensemble: RandomForestClassificationModel | GBTClassificationModel | Ensemble | None
    features: tuple[str, ...]
    train_size: int
    classes: int

    @property
    def is_informed(self) -> bool:
        """Whether the training data contained both on-time and delayed flights."""
        return self.classes == 2

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the delay ``probability`` and 0/1 ``prediction``, imputing missing features as 0."""
        if self.ensemble is None:
            return _with_prediction(df, lit(UNINFORMED_PROBABILITY))
        if isinstance(self.ensemble, Ensemble):
            feature_columns = map(model_input, self.features)
            return _with_prediction(df, self.ensemble.probability(*feature_columns))
        scored = self.ensemble.transform(
            df.withColumn("features", _assemble_feature_vector(self.features))
        )
        return _with_prediction(scored, vector_to_array("probability")[1]).drop(
            "features"
        )

    def predict_if_informed(self, df: DataFrame) -> DataFrame:
        """Like ``predict``, but outputs are null unless the model was trained on both classes."""
        if self.is_informed:
            return self.predict(df)
        return _with_prediction(df, lit(None).cast("double"))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its share of the total impurity decrease."""
        if self.ensemble is None:
            return dict.fromkeys(self.features, 0.0)
        if isinstance(self.ensemble, Ensemble):
            return dict(
                zip(self.features, self.ensemble.importances(len(self.features)))
            )
        return dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )

    def save(self, folder: str) -> None:
        """Save the ensemble, metadata and feature importances to a new directory."""
        spark = SparkSession.active()
        if self.ensemble is not None:
            self.ensemble.save(f"{folder}/ensemble")
        files.write_json(
            spark, f"{folder}/feature_importances.json", self.importances()
        )
        metadata = {
            "model_class": self.ensemble and type(self.ensemble).__name__,
            "features": self.features,
            "train_size": self.train_size,
            "classes": self.classes,
        }
        files.write_json(spark, f"{folder}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a classifier written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/classifier.json")
        class_name = metadata["model_class"]
        ensemble = class_name and _MODEL_CLASSES[class_name].load(f"{folder}/ensemble")
        return cls(
            ensemble,
            tuple(metadata["features"]),
            metadata["train_size"],
            metadata.get("classes", 2),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data prepared once for reuse across models. Large datasets are binned.

    MLlib samples per partition, so partitioning and row order depend only on the data and are
    checkpointed. A given seed then produces the same model on any cluster, even after an executor
    is lost. Rows are sorted by category codes first so that adjacent rows reach the same tree
    nodes, which improves cache locality.
    """

    examples: DataFrame | BinnedRows
    features: tuple[str, ...]
    class_sizes: dict[int, int]

    @classmethod
    def of(
        cls,
        feature_matrix: DataFrame,
        features: tuple[str, ...] = FEATURE_COLUMNS,
        labels: DataFrame | None = None,
    ) -> TrainingSet:
        """Count the rows per class and materialize the weighted training examples.

        Pass ``labels``, the same rows without their features, if it is cheaper to count.
        """
        class_stats = class_balance(
            feature_matrix if labels is None else labels
        ).collect()
        class_sizes = {row[LABEL]: row.flights for row in class_stats}
        if (num_rows := sum(class_sizes.values())) > MAX_MLLIB_ROWS:
            train_df = feature_matrix.select(
                RECORD_ID, LABEL, *map(model_input, features)
            )
            return cls(
                BinnedRows.of(train_df, features, num_rows), features, class_sizes
            )
        quantized_weights = {
            row[LABEL]: round(row.class_weight / _WEIGHT_STEP) for row in class_stats
        }
        weight = when(col(LABEL) == 1, quantized_weights.get(1, 1)).otherwise(
            quantized_weights.get(0, 1)
        )
        feature_metadata = {"ml_attr": {"num_attrs": len(features)}}
        examples = (
            feature_matrix.repartition(_get_num_partitions(num_rows), RECORD_ID)
            .sortWithinPartitions(*reversed(features), RECORD_ID, LABEL)
            .select(
                _assemble_feature_vector(features).alias(
                    "features", metadata=feature_metadata
                ),
                col(LABEL).cast("double").alias("label", metadata=_TWO_CLASSES),
                (weight * _WEIGHT_STEP).alias("class_weight"),
            )
        )
        return cls(materialize(examples), features, class_sizes)

    def fit(self, recipe: ModelConfig, allow_empty: bool = False) -> Classifier:
        """Fit a model on all rows.

        An empty training set raises an error unless ``allow_empty`` is set (meant for reporting).
        """
        num_rows = sum(self.class_sizes.values())
        if not num_rows and not allow_empty:
            raise NoTrainingRowsError(f"there are no flights to fit {recipe.name} on")
        if not num_rows:
            return Classifier(None, self.features, 0, 0)
        if isinstance(self.examples, BinnedRows):
            ensemble = recipe.grow(self.examples, self.class_sizes)
        else:
            ensemble = recipe.estimator().fit(self.examples)
            ensemble.setRawPredictionCol("").setPredictionCol("")
        return Classifier(ensemble, self.features, num_rows, len(self.class_sizes))


def class_balance(df: DataFrame) -> DataFrame:
    """Return each class's row count, share, size rank and balanced class weight."""
    global_window = Window.partitionBy()
    flights = col("flights")
    total = F.sum("flights").over(global_window)
    return (
        df.groupBy(LABEL)
        .agg(count("*").alias("flights"))
        .withColumns(
            {
                "share": flights / total,
                "class_weight": total / (flights * count("*").over(global_window)),
                "size_rank": row_number().over(
                    global_window.orderBy(flights.desc(), LABEL)
                ),
            }
        )
    )


def fit(
    recipe: ModelConfig,
    feature_matrix: DataFrame,
    features: tuple[str, ...] = FEATURE_COLUMNS,
    allow_empty: bool = False,
) -> Classifier:
    """Fit a single model on all rows of a feature matrix."""
    return TrainingSet.of(feature_matrix, features).fit(recipe, allow_empty)


def model_input(name: str) -> Column:
    """Cast a feature column to a finite double, replacing null and NaN with 0."""
    clamped_value = clamp(
        nan_to_null(col(name).cast("double")), -_LARGEST_INPUT, _LARGEST_INPUT
    )
    return coalesce(clamped_value, lit(0.0)).alias(name)


def _assemble_feature_vector(features: tuple[str, ...]) -> Column:
    return array_to_vector(array(*map(model_input, features)))


def _with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    prediction = (col("probability") > DECISION_THRESHOLD).cast("int")
    return df.withColumn("probability", probability).withColumn(
        "prediction", prediction
    )


def _get_num_partitions(num_rows: int) -> int:
    return math.ceil(max(math.sqrt(num_rows / MIN_ROWS_PER_TASK), 1))
