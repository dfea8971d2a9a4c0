"""Minimise many loss functions at once, with one Spark pass per iteration.

In each iteration a solver proposes weights, a pass aggregates the loss and its derivatives at those weights,
and the solver updates its state. Solvers for all trials and candidates are batched by size to share passes,
and each is excluded from further passes once it converges.
"""

import logging
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Mapping

import numpy as np

from foldwise.operators.blocks import Block, TrainingSet
from foldwise.runtime import broadcast_model, batch_by_size

log = logging.getLogger(__name__)

# Armijo condition: the fraction of the predicted decrease that a step must achieve to be accepted.
_SUFFICIENT_DECREASE = 1e-4


class Newton:
    """Damped Newton solver for a summed loss plus `penalties * weights^2 / 2`. Reaches the minimum in a few passes."""

    def __init__(self, penalties: np.ndarray, tolerance: float = 1e-10):
        self.penalties = penalties
        self.tolerance = tolerance
        self.solution = self.proposal = np.zeros(len(penalties))
        self.loss = np.inf
        self.expected = 0.0
        self.done = False

    def update(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        l2_gradient = self.penalties * self.proposal
        loss += l2_gradient @ self.proposal / 2
        if loss <= self.loss - _SUFFICIENT_DECREASE * self.expected:
            self.solution, self.loss = self.proposal, loss
            # Slight damping keeps the system solvable with collinear features; it changes the path, not the minimum.
            damping = 1e-10 * hessian.diagonal().mean() + 1e-100
            step = -np.linalg.solve(
                hessian + np.diag(self.penalties + damping), gradient + l2_gradient
            )
            self.expected = -step @ (gradient + l2_gradient)
        else:
            step = (self.proposal - self.solution) / 3
            self.expected /= 3
        self.proposal = self.solution + step
        if self.expected <= self.tolerance * (1 + self.loss):
            self.solution, self.done = self.proposal, True


class QuasiNewton:
    """L-BFGS solver for high-dimensional models, treating each column of weights as an independent problem.

    Each column minimises a summed loss plus `penalties * weights^2 / 2`; `curvature` estimates the diagonal of
    the loss's Hessian. The losses are convex, so even a rejected step provides valid curvature information.
    """

    def __init__(
        self,
        penalties: np.ndarray,
        curvature: np.ndarray | float,
        tolerance: float,
        history_size: int = 12,
    ):
        self.penalties = penalties
        self.tolerance = tolerance
        self.guess = 1 / (curvature + penalties)
        self.solution = self.proposal = np.zeros(penalties.shape)
        self.history = deque(maxlen=history_size)
        self.loss = self.gradient = self.expected = None
        self.reach = np.ones(penalties.shape[1])
        self.moving = np.ones(penalties.shape[1], bool)
        self.done = False

    def update(
        self,
        loss: np.ndarray,
        gradient: np.ndarray,
        curvature: np.ndarray | None = None,
    ) -> None:
        if curvature is not None:
            self.guess = _safe_divide(1.0, curvature + self.penalties)
        l2_gradient = self.penalties * self.proposal
        loss = loss + _column_dots(l2_gradient, self.proposal) / 2
        gradient = gradient + l2_gradient
        if self.loss is None:
            self.loss, self.gradient = loss, gradient
        else:
            step = self.proposal - self.solution
            gradient_delta = gradient - self.gradient
            self.history.append(
                (
                    step,
                    gradient_delta,
                    _safe_divide(1.0, _column_dots(step, gradient_delta)),
                )
            )
            accepted = loss <= self.loss - _SUFFICIENT_DECREASE * self.expected
            self.solution = np.where(accepted, self.proposal, self.solution)
            self.loss, self.gradient = np.where(accepted, loss, self.loss), np.where(
                accepted, gradient, self.gradient
            )
            self.reach = np.where(
                accepted, np.minimum(4 * self.reach, 1), self.reach / 3
            )
        direction = -self._inverse_hessian_times(self.gradient) * self.moving
        predicted_decrease = -_column_dots(direction, self.gradient)
        # Losses are non-negative, so a predicted decrease above the current loss means curvature is underestimated.
        step_size = self.reach * np.minimum(
            _safe_divide(1.5 * self.loss, predicted_decrease), 1
        )
        self.proposal, self.expected = (
            self.solution + step_size * direction,
            step_size * predicted_decrease,
        )
        if len(self.history) > 1:
            self.moving &= predicted_decrease > self.tolerance * self.loss / 10
            self.done = predicted_decrease.sum() <= self.tolerance * (
                1 + self.loss.sum()
            )
        if self.done:
            self.history.clear()
            self.gradient = self.guess = self.proposal = None

    def _inverse_hessian_times(self, gradient: np.ndarray) -> np.ndarray:
        direction, alphas = gradient.copy(), []
        for step, gradient_delta, rho in reversed(self.history):
            alphas.append(rho * _column_dots(step, direction))
            direction -= alphas[-1] * gradient_delta
        direction *= self.guess
        if self.history:
            _, gradient_delta, rho = self.history[-1]
            gamma = _safe_divide(
                1.0, rho * _column_dots(gradient_delta, self.guess * gradient_delta)
            )
            direction *= np.where(gamma > 0, gamma, 1)
        for step, gradient_delta, rho in self.history:
            direction += (
                alphas.pop() - rho * _column_dots(gradient_delta, direction)
            ) * step
        return direction


def _column_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", a, b)


def _safe_divide(numerator: float | np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.zeros_like(denominator),
        where=denominator > 1e-100,
    )


def minimize(
    training: TrainingSet,
    solvers: Mapping[tuple[int, Hashable], object],
    derivatives_fn: Callable[[Block, dict, object], dict],
    context: object,
    max_passes: int,
) -> None:
    """Run the solvers, keyed by `(trial, name)`, until each converges or reaches `max_passes`.

    `derivatives_fn(block, proposals, context)` receives the active solvers' proposals for the block's trial, keyed
    by name, and returns the arguments for each solver's `update`. The context is broadcast once.
    """
    broadcast_context = broadcast_model(training.rows.sparkSession, context)

    def evaluate_block(block: Block, proposals: dict) -> dict | None:
        return (
            derivatives_fn(block, proposals[block.trial], broadcast_context.value)
            if block.trial in proposals
            else None
        )

    passes = Counter()
    for batch in batch_by_size(
        {key: solver.proposal for key, solver in solvers.items()}
    ):
        while active_keys := [
            key for key in batch if not solvers[key].done and passes[key] < max_passes
        ]:
            passes.update(active_keys)
            proposals = defaultdict(dict)
            for trial, name in active_keys:
                proposals[trial][name] = solvers[trial, name].proposal
            for trial, sums in training.sum_blocks(evaluate_block, proposals).items():
                for name, totals in sums.items():
                    solvers[trial, name].update(*totals)
    broadcast_context.destroy()
    if n_unconverged := sum(not solver.done for solver in solvers.values()):
        log.warning(
            "%d of %d fits had not converged after %d passes",
            n_unconverged,
            len(solvers),
            max_passes,
        )
    else:
        log.info(
            "%d fits converged within %d passes",
            len(solvers),
            max(passes.values(), default=0),
        )
