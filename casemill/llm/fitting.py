"""Shared training utilities for the small NumPy models: an optimizer, minibatching and activation functions."""

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np


class Adam:
    """Updates parameters in place (Kingma and Ba 2015, "Adam: a method for stochastic optimization")."""

    def __init__(self, params: Sequence[np.ndarray], rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in params
        ]
        self._rate = rate
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def minibatches(
    num_rows: int, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the row indices for each step, reshuffling all rows every epoch. Yields nothing if there are no rows."""
    epochs = (
        np.array_split(rng.permutation(num_rows), -(-num_rows // batch_size))
        for _ in count()
    )
    return islice(
        (batch for epoch in epochs for batch in epoch), num_steps if num_rows else 0
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
