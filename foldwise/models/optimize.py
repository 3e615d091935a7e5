"""Batched L-BFGS minimisation of independent problems, with optional L1 penalties.

With an L1 penalty this is OWL-QN (Andrew and Gao 2007). Each pass over the data evaluates one trial point per problem.
A problem whose trial point is rejected backtracks without blocking the others.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np

from foldwise.models.blocks import Procedure

LBFGS_HISTORY_SIZE = 10
GRADIENT_TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4
_BACKTRACKING_FACTOR = 0.3
_MIN_STEP_SIZE = 1e-10


def minimise(
    evaluate: Callable[[np.ndarray, np.ndarray], Procedure],
    initial_points: np.ndarray,
    l1: np.ndarray,
    max_passes: np.ndarray,
    tolerance: float,
) -> Procedure:
    """Minimise one problem per row of ``initial_points``.

    A problem converges when a full step reduces its objective by at most ``tolerance`` times the initial objective.
    The current objective is not used as the reference because, on separable data, it tends to zero along with the
    improvements.

    ``evaluate(points, problem_ids)`` is a procedure that returns the smooth losses and gradients of those problems.
    Returns the final points and, for each problem, whether it converged within its ``max_passes``.
    """
    points = initial_points.copy()
    active_ids = np.arange(len(initial_points))
    step_size = np.ones(len(initial_points))
    history = _LbfgsHistory(initial_points.shape)
    loss, gradient = yield from evaluate(points, active_ids)
    objective = loss + _dot(l1, np.abs(points))
    min_improvement = tolerance * objective
    converged = np.ones(len(initial_points), bool)
    for n_passes in count():
        pseudo_gradient = _compute_pseudo_gradient(points, gradient, l1)
        active_ids = active_ids[
            np.abs(pseudo_gradient[active_ids]).max(axis=1) > GRADIENT_TOLERANCE
        ]
        converged[active_ids] = n_passes < max_passes[active_ids]
        active_ids = active_ids[converged[active_ids]]
        if not len(active_ids):
            break

        # Orthant projection: clip a penalised coordinate to zero instead of letting it change sign within a step.
        current_points = points[active_ids]
        is_penalised = l1[active_ids] > 0
        orthant = np.where(
            current_points != 0,
            np.sign(current_points),
            -np.sign(pseudo_gradient[active_ids]),
        )
        trial_points = current_points + step_size[active_ids, None] * history.direction(
            pseudo_gradient[active_ids], active_ids
        )
        trial_points[is_penalised & (trial_points * orthant <= 0)] = 0
        loss, trial_gradient = yield from evaluate(trial_points, active_ids)

        point_delta = trial_points - current_points
        improvement = (
            objective[active_ids] - loss - _dot(l1[active_ids], np.abs(trial_points))
        )
        is_accepted = improvement >= _SUFFICIENT_DECREASE * np.abs(
            _dot(pseudo_gradient[active_ids], point_delta)
        )
        gradient_delta = np.where(
            is_penalised & (point_delta == 0), 0, trial_gradient - gradient[active_ids]
        )
        accepted_ids = active_ids[is_accepted]
        history.record(
            accepted_ids, point_delta[is_accepted], gradient_delta[is_accepted]
        )
        points[accepted_ids] = trial_points[is_accepted]
        gradient[accepted_ids] = trial_gradient[is_accepted]
        objective[accepted_ids] -= improvement[is_accepted]

        meets_tolerance = (
            is_accepted
            & (step_size[active_ids] == 1)
            & (improvement <= min_improvement[active_ids])
        )
        step_size[active_ids] = np.where(
            is_accepted, 1, step_size[active_ids] * _BACKTRACKING_FACTOR
        )
        active_ids = active_ids[
            ~meets_tolerance & (step_size[active_ids] > _MIN_STEP_SIZE)
        ]
    return points, converged


def soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", a, b)


def _compute_pseudo_gradient(
    points: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the gradient of the L1-penalised loss, using the soft-thresholded gradient where a coordinate is zero."""
    return np.where(
        points != 0, gradient + l1 * np.sign(points), soft_threshold(gradient, l1)
    )


class _LbfgsHistory:
    """Each problem's most recent point deltas (``moves``) and gradient deltas (``turns``), newest first.

    Unused slots are zero-filled and do not affect the search direction.
    """

    def __init__(self, shape: tuple[int, int]):
        self.moves = np.zeros((LBFGS_HISTORY_SIZE, *shape))
        self.turns = np.zeros((LBFGS_HISTORY_SIZE, *shape))

    def record(
        self,
        problem_ids: np.ndarray,
        point_delta: np.ndarray,
        gradient_delta: np.ndarray,
    ) -> None:
        has_curvature = _dot(point_delta, gradient_delta) > 0
        for buffer, delta in ((self.moves, point_delta), (self.turns, gradient_delta)):
            buffer[:, problem_ids[has_curvature]] = np.concatenate(
                [delta[None, has_curvature], buffer[:-1, problem_ids[has_curvature]]]
            )

    def direction(self, gradient: np.ndarray, problem_ids: np.ndarray) -> np.ndarray:
        """Compute the search direction with the two-loop recursion (Nocedal 1980)."""
        point_deltas = self.moves[:, problem_ids]
        gradient_deltas = self.turns[:, problem_ids]
        curvature = _dot(point_deltas, gradient_deltas)
        rhos = np.divide(
            1, curvature, out=np.zeros_like(curvature), where=curvature > 0
        )
        direction, alphas = -gradient, []
        for point_delta, gradient_delta, rho in zip(
            point_deltas, gradient_deltas, rhos
        ):
            alphas.append(rho * _dot(point_delta, direction))
            direction -= alphas[-1][:, None] * gradient_delta
        initial_scale = 1 / np.maximum(np.sqrt(_dot(gradient, gradient)), 1)
        direction *= np.divide(
            curvature[0],
            _dot(gradient_deltas[0], gradient_deltas[0]),
            out=initial_scale,
            where=curvature[0] > 0,
        )[:, None]
        for point_delta, gradient_delta, rho, alpha in zip(
            point_deltas[::-1], gradient_deltas[::-1], rhos[::-1], alphas[::-1]
        ):
            direction += (alpha - rho * _dot(gradient_delta, direction))[
                :, None
            ] * point_delta
        return direction
