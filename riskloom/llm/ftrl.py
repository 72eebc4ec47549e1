"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A training example: a sparse vector with unique feature indices, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013): elastic-net penalty, per-coordinate learning rates."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit a ``(n_features, n_classes)`` weight matrix. L1 leaves many weights exactly zero."""
        z, grad_sq = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                active, values, label = examples[i]
                active_z = z.take(active, axis=0)
                active_grad_sq = grad_sq.take(active, axis=0)
                weights = self._leader(active_z, active_grad_sq)
                errors = softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                grad_sq[active] = new_grad_sq = active_grad_sq + gradient**2
                sigma = (np.sqrt(new_grad_sq) - np.sqrt(active_grad_sq)) / self.rate
                z[active] = active_z + gradient - sigma * weights
        return self._leader(z, grad_sq)

    def _leader(self, z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        """Solve for the weights that minimise the cumulative linearised loss plus the penalties.

        ``z`` accumulates adjusted gradients, as in the paper, and ``grad_sq`` squared gradients.
        """
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(grad_sq)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out rows, or 1 if there are none.

    Targets are smoothed as in Platt scaling, so perfect predictions do not drive it to zero.
    """
    n_rows, n_classes = logits.shape
    if n_rows == 0:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)
    shifted_logits = logits - logits.max(axis=1, keepdims=True)

    def log_loss(temperature: float) -> float:
        scaled = shifted_logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(0.02, 50, 161), key=log_loss))
