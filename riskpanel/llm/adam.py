"""Optimizer and activation functions shared by the NumPy neural networks."""

from __future__ import annotations

import numpy as np

type Weights = dict[str, np.ndarray]


class Adam:
    """Adam with decoupled weight decay (AdamW). Updates the given weights in place."""

    def __init__(self, weights: Weights, decay: float = 0.0):
        self._weights = weights
        self._decay = decay
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform a single optimization step."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._mean[name]
            second_moment = self._square[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] *= 1 - learning_rate * self._decay
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Initialize float32 weights from a zero-mean normal distribution."""
    return scale * rng.standard_normal(shape, np.float32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    result = np.tanh(0.5 * logits)
    result *= 0.5
    result += 0.5
    return result


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along an axis."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def scatter_add_rows(
    indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum per-lookup gradients into the gradient of an embedding table with ``num_rows`` rows."""
    indices, values = indices.ravel(), values.reshape(-1, values.shape[-1])
    columns = [np.bincount(indices, column, num_rows) for column in values.T]
    return np.stack(columns, axis=1).astype(values.dtype)
