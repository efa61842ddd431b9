"""Shared utilities for models trained by gradient descent."""

import numpy as np

Weights = dict[str, np.ndarray]


def sum_by_key(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by key into a table of ``size`` rows. This is the gradient of an embedding lookup."""
    order = np.argsort(keys.astype(np.min_scalar_type(size)), kind="stable")
    counts = np.bincount(keys, minlength=size)
    unique_keys = np.flatnonzero(counts)
    table = np.zeros((size, *rows.shape[1:]), rows.dtype)
    table[unique_keys] = np.add.reduceat(
        rows.take(order, axis=0), (np.cumsum(counts) - counts)[unique_keys]
    )
    return table


class Adam:
    """Updates weights in place (Kingma and Ba, "Adam: a method for stochastic optimization", 2015)."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(weight), np.zeros_like(weight))
            for name, weight in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient update, changing each weight by at most roughly ``learning_rate``."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
