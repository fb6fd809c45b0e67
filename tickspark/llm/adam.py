"""The Adam optimizer (Kingma and Ba, 2015)."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Adam optimizer that updates the arrays in `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for param, gradient, mean, mean_square in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - _SQUARE_DECAY) * (gradient**2 - mean_square)
            denominator = (
                np.sqrt(mean_square / (1 - _SQUARE_DECAY**self._steps)) + _EPSILON
            )
            param -= learning_rate * mean / (1 - _MEAN_DECAY**self._steps) / denominator
