"""Adam optimiser for training the small models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int):
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.done = 0
        self.means = [np.zeros_like(param) for param in weights]
        self.squares = [np.zeros_like(param) for param in weights]

    def step(self, grads: Sequence[np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for param, grad, exp_avg, exp_avg_sq in zip(
            self.weights, grads, self.means, self.squares
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self.done)) + 1e-8
            param -= learning_rate * exp_avg / (1 - 0.9**self.done) / denom
