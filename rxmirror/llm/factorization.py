"""A factorisation machine for binary classification (Rendle, 2010).

Every feature has a linear weight and a latent vector, and each pair of features in a row interacts
through the dot product of their vectors. The pairwise terms add up to half of "the square of the
sum minus the sum of the squares", so scoring a row is linear in its number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's distinct feature indices (at least one) and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MOMENTUM, _SPREAD, _EPSILON = 0.9, 0.999, 1e-8
_INITIAL_SCALE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: ``rank`` is the latent dimension; the rest configure mini-batch Adam."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 128
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """``parameters`` has one column per feature: its linear weight, then its latent vector."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, rows: Sequence[SparseRow]) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _ForwardPass(self, rows).probabilities

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorizationMachine":
        """Fit a model by minimising the summed log loss with per-feature L2 regularisation.

        Each feature adds half its penalty times the squared norm of its parameters. The bias is the
        smoothed log-odds of the labels. With no training rows, the model always predicts 0.5.
        """
        shape = (1 + config.rank, len(l2_penalties))
        if not rows:
            return cls(0.0, np.zeros(shape, np.float32))
        rng = np.random.default_rng(config.seed)
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        parameters = rng.normal(0, _INITIAL_SCALE, shape).astype(np.float32)
        model = cls(bias, parameters)
        weight_decay = (l2_penalties / len(rows)).astype(np.float32)
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, config.steps + 1):
            batch = rng.choice(
                len(rows), min(config.batch_rows, len(rows)), replace=False
            )
            grad = _ForwardPass(model, [rows[i] for i in batch]).gradient(labels[batch])
            grad += weight_decay * parameters
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SPREAD) * (grad * grad - second_moment)
            step_size = config.learning_rate * (1 - (step - 1) / config.steps)
            step_size *= (1 - _SPREAD**step) ** 0.5 / (1 - _MOMENTUM**step)
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        return model


class _ForwardPass:
    """Predictions for a batch of rows, with the intermediate sums cached for the gradient."""

    def __init__(self, model: FactorizationMachine, rows: Sequence[SparseRow]):
        self._width = model.parameters.shape[1]
        self._sizes = np.array([len(features) for features, _ in rows])
        self._features, self._values = map(np.concatenate, zip(*rows, strict=True))
        row_offsets = np.cumsum(self._sizes) - self._sizes
        self._terms = model.parameters.take(self._features, axis=1) * self._values
        self._sums = np.add.reduceat(self._terms, row_offsets, axis=1)
        sum_of_squares = np.add.reduceat(self._terms[1:] ** 2, row_offsets, axis=1)
        pairwise = sum(self._sums[1:] ** 2 - sum_of_squares) / 2
        logits = model.bias + (self._sums[0] + pairwise).astype(np.float64)
        self.probabilities = (1 + np.tanh(logits / 2)) / 2

    def gradient(self, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to the model's ``parameters``."""
        errors = ((self.probabilities - labels) / len(labels)).astype(np.float32)
        grads = np.repeat(self._sums, self._sizes, axis=1) - self._terms
        grads[0] = 1
        grads *= np.repeat(errors, self._sizes) * self._values
        feature_grads = [
            np.bincount(self._features, grad, self._width) for grad in grads
        ]
        return np.array(feature_grads, np.float32)
