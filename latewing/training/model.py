"""The delay model: a classifier bundled with the encoder that produced its training features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latewing.layers.flights import filter_gold_eligible, add_schedule_features
from latewing.training.classifiers import Classifier, ModelConfig, TrainingSet
from latewing.training.encoder import DurationUnit, Encoder


@dataclass(frozen=True)
class DelayModel:
    """A classifier and its encoder, saved and loaded together so that they stay in sync."""

    classifier: Classifier
    encoder: Encoder

    @classmethod
    def fit(
        cls,
        config: ModelConfig,
        flights: DataFrame,
        duration_unit: DurationUnit,
        allow_empty: bool = False,
    ) -> DelayModel:
        """Fit the encoder and the classifier on labelled flights, without a holdout set."""
        encoder = Encoder.fit(flights, duration_unit)
        training_set = TrainingSet.of(
            encoder.feature_matrix(flights), labels=filter_gold_eligible(flights)
        )
        return cls(training_set.fit(config, allow_empty), encoder)

    def score_flights(self, flights: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to flights, using only their schedule data."""
        return self.classifier.predict(
            self.encoder.encode_flights(add_schedule_features(flights))
        )

    def score_trips(self, trips: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to decoded trip requests."""
        return self.classifier.predict(self.encoder.encode_trips(trips))

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.classifier.save(folder)
        self.encoder.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DelayModel:
        """Load a model written by ``save``."""
        return cls(Classifier.load(spark, folder), Encoder.load(spark, folder))
