"""Newton's method for minimizing multiple regularized convex losses at once, with one data pass per iteration.

With dozens to hundreds of parameters, the Hessian is cheap to aggregate and a fit converges in about ten
passes, compared with over a hundred for L-BFGS.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np

from tracegrade.runtime.bounds import TooLargeError
from tracegrade.solvers.blocks import Block, BlockDataset, Sums

# Every task holds a Hessian, whose size is quadratic in the number of parameters.
MAX_PARAMETERS = 4096

_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-9


class Loss(Hashable, Protocol):
    """A loss summed over rows. Losses with equal ``design`` functions share one design matrix per block."""

    design: Callable[[Block], np.ndarray]

    def derivatives(
        self, design_matrix: np.ndarray, block: Block, theta: np.ndarray
    ) -> Sums:
        """Return the loss, gradient and Hessian for one block."""

    def penalty(self) -> np.ndarray:
        """Return the matrix ``P`` of the regularization term ``theta' P theta / 2`` added to the loss."""


class Solution(NamedTuple):
    """Fitted parameters, final objective (loss plus penalty) and iteration count."""

    theta: np.ndarray
    objective: float
    iterations: int


@dataclass
class _LineSearchState:
    """Backtracking line search state: the current parameters, Newton direction and next step size."""

    theta: np.ndarray
    direction: np.ndarray | float = 0.0
    objective: float = np.inf
    slope: float = 0.0
    stride: float = 1.0

    @property
    def trial(self) -> np.ndarray:
        return self.theta + self.stride * self.direction

    def observe(self, objective: float, direction: np.ndarray, slope: float) -> None:
        """Accept the trial point if it meets the Armijo condition; otherwise backtrack by quadratic interpolation."""
        expected_change = self.stride * self.slope
        if objective <= self.objective + _SUFFICIENT_DECREASE * expected_change:
            self.theta = self.trial
            self.direction, self.objective, self.slope, self.stride = (
                direction,
                objective,
                slope,
                1.0,
            )
        else:
            self.stride *= min(
                0.5,
                max(
                    0.1,
                    -expected_change
                    / (2 * (objective - self.objective - expected_change)),
                ),
            )


def _compute_derivatives(
    trials: dict[Loss, np.ndarray], block: Block
) -> Iterator[tuple[Loss, Sums]]:
    for design_fn in {loss.design for loss in trials}:
        design_matrix = design_fn(block)
        for loss, theta in trials.items():
            if loss.design == design_fn:
                yield loss, loss.derivatives(design_matrix, block, theta)


def _newton_step(
    trials: dict[Loss, np.ndarray], loss: Loss, sums: Sums
) -> tuple[float, np.ndarray, float]:
    loss_value, gradient, hessian = sums
    theta, penalty = trials[loss], loss.penalty()
    gradient = gradient + penalty @ theta
    direction = -np.linalg.solve(
        hessian + penalty + 1e-10 * np.eye(len(theta)), gradient
    )
    return (
        float(loss_value + theta @ penalty @ theta / 2),
        direction,
        float(gradient @ direction),
    )


def minimize(
    blocks: BlockDataset,
    initial_params: dict[Loss, np.ndarray],
    tolerance: float,
    max_iterations: int,
    derivatives_fn: Callable[
        [dict, Block], Iterator[tuple[Loss, Sums]]
    ] = _compute_derivatives,
) -> dict[Loss, Solution]:
    """Minimize each loss until the predicted relative decrease in its objective is within ``tolerance``.

    For losses that share more computation than the design matrix, pass ``derivatives_fn`` to evaluate them together.
    """
    if any(len(theta) > MAX_PARAMETERS for theta in initial_params.values()):
        raise TooLargeError(
            f"Newton's method is limited to {MAX_PARAMETERS:,} parameters."
        )
    line_searches = {
        loss: _LineSearchState(theta) for loss, theta in initial_params.items()
    }
    solutions = {}
    for iteration in range(1, max_iterations + 1):
        trials = {
            loss: search.trial
            for loss, search in line_searches.items()
            if loss not in solutions
        }
        if not trials:
            break
        step_results = blocks.reduce(
            trials, partial(derivatives_fn, trials), partial(_newton_step, trials)
        )
        for loss, step_result in step_results.items():
            search = line_searches[loss]
            search.observe(*step_result)
            if not np.isfinite(search.objective + search.slope):
                raise ValueError("The loss is not finite; are the inputs scaled?")
            if -search.slope / 2 <= tolerance * (1 + search.objective):
                solutions[loss] = Solution(
                    search.trial, search.objective + search.slope / 2, iteration
                )
            elif search.stride < _MIN_STEP_SIZE or iteration == max_iterations:
                solutions[loss] = Solution(search.theta, search.objective, iteration)
    return solutions
