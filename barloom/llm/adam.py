"""The Adam optimizer of Kingma and Ba (2015), with linear learning rate decay to zero."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Optimizer that updates ``weights`` in place over a schedule of ``steps`` gradient steps."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update, given one gradient per weight array."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - _SQUARE_DECAY**self._taken) ** 0.5 / (
            1 - _MEAN_DECAY**self._taken
        )
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            self._weights, gradients, self._moments
        ):
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
