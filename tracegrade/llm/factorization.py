"""A second-order factorisation machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.05
_MOMENTUM = 0.9
_SQUARE_DECAY = 0.99


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows in coordinate (COO) format, without duplicate entries."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_dot(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], width)

    def squared(self) -> SparseRows:
        return SparseRows(self.height, self.rows, self.columns, self.values**2)


@dataclass(frozen=True)
class FactorizationMachine:
    """Log odds are ``sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``. A constant feature provides the bias."""

    weights: np.ndarray
    factors: np.ndarray
    """One row per latent factor, one column per feature."""

    def probabilities(self, inputs: SparseRows) -> np.ndarray:
        return self._forward(inputs)[0]

    def gradient(self, inputs: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss: one row for the weights, then one per factor."""
        probabilities, sums = self._forward(inputs)
        errors = (probabilities - labels) / inputs.height
        width = len(self.weights)
        pairwise = np.array(
            [inputs.transposed_dot(errors * factor_sum, width) for factor_sum in sums]
        ).reshape(-1, width)
        self_interactions = self.factors * inputs.squared().transposed_dot(
            errors, width
        )
        return np.vstack(
            [inputs.transposed_dot(errors, width), pairwise - self_interactions]
        )

    def _forward(self, inputs: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        # Compute the pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
        sums = [inputs.dot(factor) for factor in self.factors]
        pairwise = (
            sum(factor_sum**2 for factor_sum in sums)
            - inputs.squared().dot((self.factors**2).sum(axis=0))
        ) / 2
        return (1 + np.tanh((inputs.dot(self.weights) + pairwise) / 2)) / 2, sums


def fit_factorization_machine(
    batches: Iterable[tuple[SparseRows, np.ndarray]],
    steps: int,
    width: int,
    rank: int,
    penalty: float,
    seed: int,
) -> FactorizationMachine:
    """Minimize log loss plus an L2 ``penalty`` with Adam, decaying the learning rate to zero over ``steps`` batches."""
    parameters = np.vstack(
        [np.zeros(width), np.random.default_rng(seed).normal(0, 0.05, (rank, width))]
    )
    model = FactorizationMachine(parameters[0], parameters[1:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step, (inputs, labels) in zip(range(1, steps + 1), batches, strict=False):
        gradient = model.gradient(inputs, labels) + penalty * parameters
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return model
