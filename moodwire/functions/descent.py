"""L-BFGS (Nocedal and Wright, 2006) with the same settings as Spark ML's optimisers.

The loss and gradient are computed by Spark jobs; the optimiser only holds weight-sized vectors.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_REMEMBERED_STEPS = 10
_REMEMBERED_LOSSES = 20
_TRIALS = 10
_LEAST_DECREASE, _MOST_SLOPE = 1e-4, 0.9
_SPARSE_TRIALS, _SHORTEST_STEP = 20, 1e-10


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


class _OwlqnState(NamedTuple):
    """An OWL-QN iterate: weights, smooth loss, gradient, L1-penalised loss and pseudo-gradient."""

    weights: np.ndarray
    smooth: float
    gradient: np.ndarray
    loss: float
    steepest: np.ndarray


def minimise(
    objective: Objective, weights: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS from `weights` until the gradient or loss converges, up to `max_iterations`."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = [loss]
    while len(losses) <= max_iterations and np.linalg.norm(gradient) > max(
        tolerance * loss, 1e-8
    ):
        direction = _lbfgs_direction(gradient, history)
        step = 1 / np.linalg.norm(direction) if len(losses) == 1 else 1.0
        origin = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        point = _line_search(objective, weights, direction, origin, step)
        if point is None:
            if not history:
                break
            history.clear()
            continue
        history.append((point.step * direction, point.gradient - gradient))
        weights = weights + point.step * direction
        loss = point.loss
        gradient = point.gradient
        losses.append(loss)
        if max(losses[-_REMEMBERED_LOSSES:]) - loss <= tolerance * losses[0]:
            break
    return weights


def minimise_owlqn(
    objective: Callable[[np.ndarray], Generator],
    weights: np.ndarray,
    l1_reg: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> Generator:
    """Minimise with a per-weight L1 penalty `l1_reg` using OWL-QN (Andrew and Gao, 2007).

    `objective` is a generator function that returns the smooth loss and its gradient. This
    generator delegates to it, so a caller can batch the evaluations of many fits in one Spark job.
    """

    def evaluate(weights: np.ndarray) -> Generator:
        smooth_loss, gradient = yield from objective(weights)
        gradient_at_zero = gradient - np.clip(gradient, -l1_reg, l1_reg)
        pseudo_gradient = np.where(
            weights == 0, gradient_at_zero, gradient + np.sign(weights) * l1_reg
        )
        return _OwlqnState(
            weights,
            smooth_loss,
            gradient,
            smooth_loss + _dot(l1_reg, np.abs(weights)),
            pseudo_gradient,
        )

    state = yield from evaluate(weights)
    history = deque(maxlen=_REMEMBERED_STEPS)
    losses = [state.loss]
    while len(losses) <= max_iterations:
        if _dot(state.steepest, state.steepest) ** 0.5 <= max(
            tolerance * state.loss, 1e-8
        ):
            break
        direction = _lbfgs_direction(state.steepest, history, _dot)
        direction[direction * state.steepest >= 0] = 0
        next_state = yield from _backtrack(
            evaluate, state, direction, is_first=len(losses) == 1
        )
        if next_state is None:
            if not history:
                break
            history.clear()
            continue
        weight_delta = next_state.weights - state.weights
        grad_delta = next_state.gradient - state.gradient
        if _dot(weight_delta, grad_delta) > 0:
            history.append((weight_delta, grad_delta))
        state = next_state
        losses.append(state.loss)
        improvement = max(losses[-_REMEMBERED_LOSSES:]) - state.loss
        if len(losses) > _REMEMBERED_LOSSES and improvement <= tolerance * losses[0]:
            break
    return state.weights


def _backtrack(
    evaluate: Callable[[np.ndarray], Generator],
    state: _OwlqnState,
    direction: np.ndarray,
    is_first: bool,
) -> Generator:
    """Run a backtracking line search within the current orthant.

    Returns the first candidate that meets the strong Wolfe conditions, the last candidate if the
    trial limit is reached, or None if the step size falls below the minimum.
    """
    orthant = np.sign(np.where(state.weights == 0, -state.steepest, state.weights))
    step = 0.5 / _dot(state.gradient, state.gradient) ** 0.5 if is_first else 1.0
    slope = _dot(state.steepest, direction)
    for trial in range(_SPARSE_TRIALS):
        candidate_weights = state.weights + step * direction
        candidate = yield from evaluate(
            np.where(np.sign(candidate_weights) == orthant, candidate_weights, 0.0)
        )
        # To match Spark ML, the first trial uses the smooth loss at the starting point.
        loss = candidate.loss if trial else state.smooth
        candidate_slope = _dot(candidate.steepest, direction)
        if (
            loss > state.loss + _LEAST_DECREASE * step * slope
            or candidate_slope > -_MOST_SLOPE * slope
        ):
            step *= 0.1 if is_first else 0.5
        elif candidate_slope < _MOST_SLOPE * slope:
            step *= 2.1
        else:
            return candidate
        if step < _SHORTEST_STEP:
            return None
    return candidate


def _dot(one: np.ndarray, other: np.ndarray) -> float:
    """Compute a single-threaded dot product; multithreading is much slower alongside a busy JVM."""
    return np.einsum("i,i", one, other)


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, ...]],
    dot: Callable = np.matmul,
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over recent weight and gradient deltas."""
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(dot(weight_delta, direction) / dot(weight_delta, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= dot(weight_delta, grad_delta) / dot(grad_delta, grad_delta)
    for (weight_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - dot(grad_delta, direction) / dot(weight_delta, grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    origin: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Return a point that meets the strong Wolfe conditions, or None if the search fails."""
    low = origin
    high = None
    remaining_trials = _TRIALS
    while remaining_trials and origin.slope < 0:
        loss, gradient = objective(weights + step * direction)
        point = _LineSearchPoint(step, loss, gradient @ direction, gradient)
        was_unbracketed = high is None
        if (
            not loss <= origin.loss + _LEAST_DECREASE * step * origin.slope
            or loss >= low.loss
        ):
            high = point
        elif abs(point.slope) <= -_MOST_SLOPE * origin.slope:
            return point
        else:
            if point.slope * (1 if was_unbracketed else high.step - low.step) >= 0:
                high = low
            low = point
        remaining_trials = _TRIALS if was_unbracketed and high else remaining_trials - 1
        step = _cubic_minimum(low, high) if high else 1.5 * step
    return None


def _cubic_minimum(*endpoints: _LineSearchPoint) -> float:
    """Return the step minimising the cubic interpolant, clamped to the interval's middle 80%."""
    left, right = sorted(endpoints, key=lambda point: point.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1 * d1 - left.slope * right.slope, 0.0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
