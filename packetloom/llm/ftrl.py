"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013), with temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An example's unique feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with elastic net: ``l1`` zeroes out weights and ``l2`` shrinks them."""

    learning_rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def _weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / (
            (self.smoothing + np.sqrt(squared_grads)) / self.learning_rate + self.l2
        )

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: np.ndarray,
        feature_count: int,
        class_count: int,
    ) -> np.ndarray:
        """Fit and return weights of shape (feature_count, class_count). A step updates only its example's features."""
        linear_terms, squared_grads = np.zeros(
            (2, feature_count, class_count), np.float32
        )
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                feature_indices, values = examples[index]
                linear = linear_terms.take(feature_indices, axis=0)
                old_squared = squared_grads.take(feature_indices, axis=0)
                weights = self._weights(linear, old_squared)
                error = np.exp(log_softmax(values @ weights))
                error[labels[index]] -= 1
                gradient = np.outer(values, error)
                squared_grads[feature_indices] = new_squared = old_squared + gradient**2
                linear_terms[feature_indices] = (
                    linear
                    + gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.learning_rate
                    * weights
                )
        return self._weights(linear_terms, squared_grads)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy (Guo et al., 2017), or 1 if there are no examples.

    Labels are smoothed with one pseudo-count; otherwise a perfectly classified sample would push confidence to 1.
    """
    example_count, class_count = logits.shape
    if not example_count:
        return 1.0
    targets = np.full(logits.shape, 1 / (class_count * (example_count + 1)))
    targets[np.arange(example_count), labels] += example_count / (example_count + 1)
    return float(
        min(
            np.geomspace(0.02, 50, 200),
            key=lambda temperature: -(
                targets * log_softmax(logits / temperature)
            ).sum(),
        )
    )
