"""The Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay, for models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates ``parameters`` in place, with a learning rate that decays linearly to zero over ``steps`` steps."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, decay: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._decay = decay
        self._steps = steps
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step. ``gradients`` must be in the same order as the parameters."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**self._taken)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._taken)) + 1e-4)
            )
            param -= learning_rate * (update + self._decay * param)
