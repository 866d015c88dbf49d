"""Logistic regression loss functions for the Newton solver."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tracegrade.solvers.blocks import Block, Sums


def _with_intercept(block: Block) -> np.ndarray:
    return np.column_stack([block["inputs"], np.ones(len(block["inputs"]))])


@dataclass(frozen=True)
class SoftmaxLoss:
    """Class-weighted multinomial log loss. Parameters are grouped by class: coefficients, then the intercept."""

    weights: tuple[float, ...]
    width: int
    intercept_penalty: float = 0.0
    design: Callable[[Block], np.ndarray] = _with_intercept

    def derivatives(
        self, design_matrix: np.ndarray, block: Block, theta: np.ndarray
    ) -> Sums:
        classes = np.arange(len(self.weights))
        sample_weight = np.take(self.weights, block["label"])
        one_hot = block["label"] == classes[:, None]
        logits = theta.reshape(len(classes), -1) @ design_matrix.T
        logits -= logits.max(axis=0)
        log_probs = logits - np.log(np.exp(logits).sum(axis=0))
        probs = np.exp(log_probs)
        hessian_blocks = {
            (a, b): (
                design_matrix.T * (sample_weight * probs[a] * ((a == b) - probs[b]))
            )
            @ design_matrix
            for a in classes
            for b in classes[a:]
        }
        hessian = np.block(
            [[hessian_blocks[min(a, b), max(a, b)] for b in classes] for a in classes]
        )
        return (
            -(sample_weight * one_hot * log_probs).sum(),
            ((sample_weight * (probs - one_hot)) @ design_matrix).ravel(),
            hessian,
        )

    def penalty(self) -> np.ndarray:
        # Softmax is invariant to a common shift of the intercepts; penalizing their sum selects the zero-sum solution.
        is_intercept = np.tile(
            np.arange(self.width + 1) == self.width, len(self.weights)
        )
        return np.diag(np.where(is_intercept, self.intercept_penalty, 1.0)) + np.outer(
            is_intercept, is_intercept
        )


@dataclass(frozen=True)
class BinaryLoss:
    """One-vs-rest log loss for the ``positive`` class. Parameters are the coefficients, then the intercept."""

    positive: int
    weights: tuple[float, ...]
    width: int
    design: Callable[[Block], np.ndarray] = _with_intercept

    def derivatives(
        self, design_matrix: np.ndarray, block: Block, theta: np.ndarray
    ) -> Sums:
        sample_weight = np.take(self.weights, block["label"])
        sign = np.where(block["label"] == self.positive, 1.0, -1.0)
        losses = np.logaddexp(0, -sign * (design_matrix @ theta))
        error_prob = -np.expm1(-losses)
        return (
            sample_weight @ losses,
            -(sample_weight * sign * error_prob) @ design_matrix,
            (design_matrix.T * (sample_weight * error_prob * (1 - error_prob)))
            @ design_matrix,
        )

    def penalty(self) -> np.ndarray:
        return np.diag([1.0] * self.width + [0.0])
