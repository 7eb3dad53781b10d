"""Positive-unlabelled (PU) learning.

Uses the non-negative risk estimator of Kiryo et al. (2017), with the class prior from the
best-bin estimator of Garg et al. (2021).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from latewing.llm.learning import Adam, Parameters, sigmoid

HIDDEN_UNITS = 16
STEPS = 600
BATCH = 256

_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
_MIN_FEATURE_SCALE = 0.05
_CONFIDENCE_DELTA = 0.1

# Maps positive and unlabelled logits to the gradients of the risk with respect to those logits.
RiskFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def separation_risk(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return logistic loss gradients, treating all unlabelled examples as negatives.

    This learns a ranking without requiring a class prior.
    """
    return -sigmoid(-positive) / len(positive), sigmoid(unlabelled) / len(unlabelled)


def non_negative_risk(prior: float) -> RiskFunction:
    """Return the gradient function for the non-negative PU risk with sigmoid loss.

    The negative-class risk is estimated as the unlabelled term minus ``prior`` times the positive
    term. The true risk cannot be negative, so a negative estimate indicates overfitting and is
    clamped to zero.
    """

    def compute_gradients(
        positive: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive = sigmoid(positive)
        unlabelled = sigmoid(unlabelled)
        negative_weight = float(unlabelled.mean() >= prior * positive.mean())
        positive_grads = (
            -prior * (1 + negative_weight) * positive * (1 - positive) / len(positive)
        )
        return positive_grads, negative_weight * unlabelled * (1 - unlabelled) / len(
            unlabelled
        )

    return compute_gradients


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from two score histograms.

    Above a threshold that no negative exceeds, the unlabelled fraction equals the prior times the
    positive fraction. Uses the threshold with the lowest upper confidence bound on that ratio.
    """
    histograms = positive_counts, unlabelled_counts
    positive, unlabelled = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    margin = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * counts.sum()))
        for counts in histograms
    )
    positive, unlabelled = positive[positive > 0], unlabelled[positive > 0]
    best_bin = np.argmin((unlabelled + margin) / positive)
    return float(unlabelled[best_bin] / positive[best_bin])


@dataclass(frozen=True)
class Network:
    """Neural network with one hidden layer over standardised features."""

    center: np.ndarray
    spread: np.ndarray
    weights: Parameters

    @classmethod
    def fit(
        cls,
        positives: np.ndarray,
        unlabelled: np.ndarray,
        risk_fn: RiskFunction,
        seed: int,
    ) -> Network:
        """Train by minimising the risk on mini-batches of positive and unlabelled examples."""
        rng = np.random.default_rng(seed)
        num_features = positives.shape[1]
        weights = {
            "hidden": rng.normal(
                0, 0.3 / num_features**0.5, (num_features, HIDDEN_UNITS)
            ),
            "hidden_bias": np.zeros(HIDDEN_UNITS),
            "output": rng.normal(0, 0.3, HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }
        network = cls(
            unlabelled.mean(axis=0),
            unlabelled.std(axis=0) + _MIN_FEATURE_SCALE,
            weights,
        )
        optimiser = Adam(weights, _WEIGHT_DECAY)
        for step in range(STEPS):
            batch = np.vstack(
                [rng.choice(examples, BATCH) for examples in (positives, unlabelled)]
            )
            inputs, hidden, logits = network._forward(batch)
            logit_grads = np.concatenate(risk_fn(logits[:BATCH], logits[BATCH:]))
            hidden_grads = np.outer(logit_grads, weights["output"]) * (1 - hidden**2)
            gradients = {
                "hidden": inputs.T @ hidden_grads,
                "hidden_bias": hidden_grads.sum(axis=0),
                "output": logit_grads @ hidden,
                "output_bias": logit_grads.sum(keepdims=True),
            }
            optimiser.step(gradients, _LEARNING_RATE * (1 - step / STEPS))
        return network

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability that each example is positive."""
        return sigmoid(self._forward(features)[-1])

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.center) / self.spread
        hidden = np.tanh(inputs @ self.weights["hidden"] + self.weights["hidden_bias"])
        return (
            inputs,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )
