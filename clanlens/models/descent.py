"""Quasi-Newton optimisers that can run as a batch and share each pass over the data.

Each search is a generator that yields a point, receives the loss and gradient there, and finally
returns its result. The steps match MLlib's, so the same iteration limit gives the same model.
"""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.linalg import norm

_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE, _CURVATURE = 1e-4, 0.9


class Trial(NamedTuple):
    """A point with its smooth loss and gradient, and L1-penalised objective and pseudo-gradient."""

    point: np.ndarray
    loss: float
    gradient: np.ndarray
    objective: float
    steepest: np.ndarray


def run_batched_searches(
    searches: Sequence[Generator], loss_fn: Callable
) -> list[Trial]:
    """Run all searches. ``loss_fn`` returns (loss, gradient) for each row of a matrix of points."""
    pending = {i: next(search) for i, search in enumerate(searches)}
    results = {}
    while pending:
        for i, evaluation in zip(
            list(pending), loss_fn(np.array(list(pending.values())))
        ):
            try:
                pending[i] = searches[i].send(evaluation)
            except StopIteration as stop:
                results[i] = stop.value
                del pending[i]
    return [results[i] for i in range(len(searches))]


def minimize(
    start: np.ndarray, l1: np.ndarray, l2: np.ndarray, max_iter: int
) -> Generator:
    """Minimise ``loss + l1 @ |x| + l2 @ x**2 / 2`` with L-BFGS, or OWL-QN if ``l1`` is nonzero."""

    def evaluate(point: np.ndarray) -> Generator:
        loss, gradient = yield point
        loss = loss + l2 @ point**2 / 2
        gradient = gradient + l2 * point
        l1_subgradient = np.where(
            point == 0, -np.clip(gradient, -l1, l1), np.sign(point) * l1
        )
        return Trial(
            point, loss, gradient, loss + l1 @ abs(point), gradient + l1_subgradient
        )

    initial = current = yield from evaluate(start)
    history = deque(maxlen=10)
    recent_objectives = deque([np.inf], 20)
    iteration = 0
    restarted = False
    line_search = _orthant_line_search if l1.any() else _wolfe_line_search
    while (
        iteration < max_iter
        and norm(current.steepest) > max(_TOLERANCE * current.objective, 1e-8)
        and max(recent_objectives) - current.objective > _TOLERANCE * initial.objective
    ):
        trial = yield from line_search(
            evaluate,
            current,
            _lbfgs_direction(current.steepest, history),
            not iteration,
        )
        if (
            trial is None
            or (trial.point - current.point) @ (trial.gradient - current.gradient) <= 0
        ):
            if restarted:
                break
            history.clear()
            restarted = True
            continue
        history.append((trial.point - current.point, trial.gradient - current.gradient))
        recent_objectives.append(trial.objective)
        current = trial
        iteration = iteration + 1
        restarted = False
    return current


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _wolfe_line_search(
    attempt: Callable, here: Trial, direction: np.ndarray, is_first: bool
) -> Generator:
    """Search for a trial that meets the strong Wolfe conditions by bracketing and zooming."""
    initial_slope = here.gradient @ direction
    step_size = 1 / norm(direction) if is_first else 1.0
    low, high = (0.0, here.loss, initial_slope), None
    for _ in range(20):
        trial = yield from attempt(here.point + step_size * direction)
        slope = trial.gradient @ direction
        if not trial.loss < min(
            here.loss + _SUFFICIENT_DECREASE * step_size * initial_slope, low[1]
        ):
            high = step_size, trial.loss, slope
        elif abs(slope) <= -_CURVATURE * initial_slope:
            return trial
        else:
            if slope * (high[0] - low[0] if high else 1) >= 0:
                high = low
            low = step_size, trial.loss, slope
        step_size = _cubic_minimum(*sorted([low, high])) if high else 1.5 * step_size
    return None


def _cubic_minimum(left: tuple, right: tuple) -> float:
    """Minimise the cubic through two (step size, loss, slope) points, clipped away from both."""
    (a, loss_a, slope_a), (b, loss_b, slope_b) = left, right
    d1 = slope_a + slope_b - 3 * (loss_a - loss_b) / (a - b)
    d2 = np.sqrt(max(d1**2 - slope_a * slope_b, 0))
    fraction = (slope_b + d2 - d1) / (slope_b - slope_a + 2 * d2 or 1)
    return b - (b - a) * np.clip(fraction, 0.1, 0.9)


def _orthant_line_search(
    attempt: Callable, here: Trial, direction: np.ndarray, is_first: bool
) -> Generator:
    """Run a backtracking variant of `_wolfe_line_search` that zeroes coefficients crossing 0."""
    direction = np.where(direction * here.steepest < 0, direction, 0)
    orthant = np.sign(np.where(here.point == 0, -here.steepest, here.point))
    initial_slope = here.steepest @ direction
    step_size, shrink_factor = (
        (0.5 / norm(here.gradient), 0.1) if is_first else (1.0, 0.5)
    )
    for iteration in range(20):
        point = here.point + step_size * direction
        trial = yield from attempt(np.where(np.sign(point) == orthant, point, 0))
        # The first step size passes if its required decrease is below the current L1 penalty.
        value = trial.objective if iteration else here.loss
        slope = trial.steepest @ direction
        if value > here.objective + _SUFFICIENT_DECREASE * step_size * initial_slope:
            step_size *= shrink_factor
        elif abs(slope) <= -_CURVATURE * initial_slope:
            return trial
        else:
            step_size *= 2.1 if slope < 0 else shrink_factor
    return None
