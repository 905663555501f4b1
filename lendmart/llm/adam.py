"""The Adam optimiser (Kingma and Ba, 2015), for small models trained in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BETA1 = 0.9
BETA2 = 0.99


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * np.sqrt(1 - BETA2**self._steps) / (1 - BETA1**self._steps)
        )
        for param, exp_avg, exp_avg_sq, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            exp_avg += (1 - BETA1) * (grad - exp_avg)
            exp_avg_sq += (1 - BETA2) * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
