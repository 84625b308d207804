"""Adam optimiser for training the small models in this package."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """In-place Adam optimiser (Kingma and Ba, ICLR 2015) with linear learning rate decay to 0 over `steps`."""

    def __init__(
        self, weights: Mapping[str, np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - _SQUARE_DECAY**self._taken) ** 0.5 / (
            1 - _MEAN_DECAY**self._taken
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            self._weights[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
