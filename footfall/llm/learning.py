"""Gradient descent utilities shared by the classifiers."""

import numpy as np

# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


class Adam:
    """In-place Adam optimizer whose ``learning_rate`` decays linearly over the second half of ``total_steps``."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, total_steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = total_steps
        self._taken = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one update, given a gradient for each parameter array."""
        step_size = self._rate * min(1, 2 * (1 - self._taken / self._steps))
        self._taken += 1
        step_size *= (1 - _SQUARE_DECAY**self._taken) ** 0.5 / (
            1 - _MEAN_DECAY**self._taken
        )
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (np.square(gradient) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
