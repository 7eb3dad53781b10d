"""Forward and backward passes for a bidirectional GRU with attention pooling.

Inputs are ``vectors``, one embedding per distinct word, and ``windows``, a matrix of indices into
``vectors`` with shape (time steps, windows). The network outputs one logit per window.
"""

import numpy as np

from latewing.llm.learning import Parameters, sigmoid

_DIRECTIONS = slice(None), slice(None, None, -1)
_GATES = 3


def initialize_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights for each direction and gate (update, reset and candidate)."""
    shapes = {
        "input": (2, _GATES, input_size, hidden_size),
        "recurrent": (2, _GATES, hidden_size, hidden_size),
        "heads": (2, hidden_size, 2),
    }
    weights = {name: rng.normal(0, 0.5 / s[-2] ** 0.5, s) for name, s in shapes.items()}
    weights |= {"gate_bias": np.zeros((2, _GATES, 1, hidden_size)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def project_inputs(weights: Parameters, vectors: np.ndarray) -> np.ndarray:
    """Compute gate input projections once per distinct word, as they are position-independent."""
    return vectors @ weights["input"] + weights["gate_bias"]


class ForwardPass:
    """A forward pass over a batch of windows. Gate activations are cached only when training."""

    def __init__(
        self,
        weights: Parameters,
        projected: np.ndarray,
        windows: np.ndarray,
        train: bool = False,
    ) -> None:
        self._weights = weights
        self._windows = windows
        self._train = train
        self._gates: tuple[list, list] = [], []
        self._states = [
            self._read(direction, projected[direction], windows[order])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        heads = sum(
            states @ head for states, head in zip(self._states, weights["heads"])
        )
        attention_scores = heads[..., 0]
        self._opinions = heads[..., 1]
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self._pooled = (self.attention * self._opinions).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def gradients(
        self, vectors: np.ndarray, d_logits: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        """Backpropagate ``d_logits`` and return loss gradients for the weights and ``vectors``."""
        weights = self._weights
        d_values = self.attention * d_logits
        d_heads = np.stack(
            [d_values * (self._opinions - self._pooled), d_values], axis=-1
        )
        d_recurrent = np.zeros_like(weights["recurrent"])
        d_gates = np.stack(
            [
                self._unread(direction, d_heads[order], d_recurrent[direction])[
                    :, order
                ]
                for direction, order in enumerate(_DIRECTIONS)
            ]
        ).reshape(2, _GATES, self._windows.size, -1)
        word_ids = self._windows.ravel()
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, word_ids, (d_gates @ weights["input"].mT).sum(axis=(0, 1)))
        return {
            "input": vectors[word_ids].T @ d_gates,
            "recurrent": d_recurrent,
            "heads": np.stack(self._states).reshape(2, len(word_ids), -1).mT
            @ d_heads.reshape(-1, 2),
            "gate_bias": d_gates.sum(axis=2, keepdims=True),
            "bias": d_logits.sum(keepdims=True),
        }, d_vectors

    def _read(
        self, direction: int, projected: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        recurrent = self._weights["recurrent"][direction]
        states = np.empty((*windows.shape, recurrent.shape[-1]), recurrent.dtype)
        state = np.zeros_like(states[0])
        for step, word_ids in enumerate(windows):
            input_proj = projected.take(word_ids, axis=1)
            hidden_proj = state @ recurrent
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if self._train:
                self._gates[direction].append(
                    (state, update, reset, candidate, hidden_proj[2])
                )
            state = np.add(state, update * (candidate - state), out=states[step])
        return states

    def _unread(
        self, direction: int, d_heads: np.ndarray, d_recurrent: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time and return gradients for each gate and time step.

        Recurrent weight gradients are accumulated into ``d_recurrent`` in place.
        """
        recurrent = self._weights["recurrent"][direction]
        d_states = d_heads @ self._weights["heads"][direction].T
        d_gates = np.empty((_GATES, *d_states.shape), d_states.dtype)
        d_carry = 0
        for step in reversed(range(len(d_states))):
            prev_state, update, reset, candidate, hidden_proj = self._gates[direction][
                step
            ]
            d_state = d_states[step] + d_carry
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_gates[:, step] = d_update, d_reset, d_candidate
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.T @ d_hidden_proj
            d_carry = d_state * (1 - update) + (d_hidden_proj @ recurrent.mT).sum(
                axis=0
            )
        return d_gates
