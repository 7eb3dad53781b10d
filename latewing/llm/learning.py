"""Shared utilities for the NumPy networks: the sigmoid function and the Adam optimiser."""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates parameters in place."""

    def __init__(self, parameters: Parameters, decay: float = 0.0) -> None:
        self._parameters = parameters
        self._decay = decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Perform a single optimisation step."""
        self._steps += 1
        for name, gradient in gradients.items():
            self.update(name, gradient, learning_rate, slice(None))

    def update(
        self,
        name: str,
        gradient: np.ndarray,
        learning_rate: float,
        rows: np.ndarray | slice,
    ) -> None:
        """Update selected rows of one parameter without advancing the step count."""
        values = self._parameters[name]
        first_moments = self._means[name]
        second_moments = self._squares[name]
        first_moment = first_moments[rows] = 0.9 * first_moments[rows] + 0.1 * gradient
        second_moment = second_moments[rows] = (
            0.999 * second_moments[rows] + 0.001 * gradient**2
        )
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        delta = bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
        values[rows] -= learning_rate * (delta + self._decay * values[rows])
