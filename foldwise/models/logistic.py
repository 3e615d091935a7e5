"""Logistic and multinomial regression with an optional elastic-net penalty."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldwise.functions.algebra import find_independent_columns, invert_submatrices
from foldwise.functions.distributions import logistic
from foldwise.models.base import (
    Learner,
    Share,
    class_flags,
    group_candidates,
    get_parameter_values,
)
from foldwise.models.blocks import Block, Procedure, column_moments, joint_moments
from foldwise.models.encoding import Needs
from foldwise.models.linear import PenalisedFits, RegressionFit
from foldwise.models.optimize import minimise

MAX_NEWTON_STEPS = 25
_NEWTON_TOLERANCE = 1e-7
_QUASI_NEWTON_TOLERANCE = 1e-7
_MIN_CLASS_PROPORTION = 1e-10
_SEPARATION_STEP_THRESHOLD = 0.25
# Small enough for the intermediate arrays to fit in the CPU cache.
_SCORES_PER_BATCH = 2**15
_MIN_SLICE_ROWS = 256

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """Minimises the mean log loss plus penalty * (mixture * |b| + (1 - mixture) * b^2 / 2) on standardised slopes.

    Unpenalised binary models are fitted with Newton's method, which also provides standard errors; their coefficients
    refer to the second class. All other models use a quasi-Newton solver, which logs a warning if it does not converge
    within ``max_passes`` passes over the data.
    """

    penalty: float = 0.0
    mixture: float = 1.0
    max_passes: int = 5000
    slow_up_to_rows = 64

    @property
    def needs(self) -> Needs:
        return Needs(weights=True)

    @classmethod
    def procedures(
        cls, candidates: Sequence[LogisticRegression], workload: Share
    ) -> list[Procedure]:
        class_proportions = np.array(workload.encoding.class_shares)
        if not len(class_proportions):
            raise ValueError("Logistic regression needs a text or boolean outcome.")
        groups = group_candidates(candidates, lambda candidate: candidate.penalty > 0)
        newton_flags = [
            len(class_proportions) == 2
            and not get_parameter_values(group, "penalty").any()
            for group in groups
        ]
        return [
            (_fit_newton if use_newton else _fit_quasi_newton)(group, class_proportions)
            for group, use_newton in zip(groups, newton_flags)
        ]


def prior_scores(shares: Sequence[float]) -> np.ndarray:
    """Return the linear scores whose predicted probabilities equal the class proportions in ``shares``."""
    log_priors = np.log(np.maximum(shares, _MIN_CLASS_PROPORTION))
    return log_priors[1:] - log_priors[0] if len(log_priors) == 2 else log_priors


def _fit_newton(group: dict[int, LogisticRegression], shares: np.ndarray) -> Procedure:
    moments = yield joint_moments
    centre = moments.mean[:-1]
    is_estimated = np.append(True, find_independent_columns(moments.products[:-1, :-1]))
    coefficients = np.append(prior_scores(shares), np.zeros(len(centre)))
    null_loss, score, information = yield partial(
        _compute_newton_sums, centre, coefficients
    )
    loss = null_loss
    damping = 1.0
    converged = False
    for _ in range(MAX_NEWTON_STEPS):
        # Separation can make the information matrix singular, so the affected coefficients are held fixed.
        covariance = invert_submatrices(
            information, is_estimated & find_independent_columns(information)
        )
        step = covariance @ score
        if converged:
            break
        trial_coefficients = coefficients + damping * step
        converged = step @ score < _NEWTON_TOLERANCE
        trial_loss, *trial_derivatives = yield partial(
            _compute_newton_sums, centre, trial_coefficients
        )
        if trial_loss <= loss * (1 + 1e-12):
            coefficients = trial_coefficients
            loss = trial_loss
            score, information = trial_derivatives
            damping = 1.0
        else:
            damping /= 2
    # At a finite optimum the next step leaves the log odds unchanged. Under separation every step shifts some by about 1.
    squared_log_odds_change = (
        moments.n * step[0] ** 2 + step[1:] @ moments.products[:-1, :-1] @ step[1:]
    )
    separated = bool(
        squared_log_odds_change > _SEPARATION_STEP_THRESHOLD
        or (is_estimated & ~find_independent_columns(information)).any()
    )
    if not (converged or separated):
        log.warning("A logistic fit did not converge in %d steps.", MAX_NEWTON_STEPS)
    return RegressionFit(
        list(group),
        2,
        moments.n,
        centre,
        coefficients,
        covariance,
        is_estimated,
        2 * loss,
        2 * null_loss,
        converged,
        separated,
    )


def _compute_newton_sums(
    centre: np.ndarray, coefficients: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    design_matrix = np.column_stack([np.ones(block.size), block.matrix - centre])
    log_odds = design_matrix @ coefficients
    probability = logistic(log_odds)
    loss = block.per_case(
        np.logaddexp(0, np.where(block.target > 0, -log_odds, log_odds))
    ).sum()
    residual = block.per_case(block.target - probability)
    variance = block.per_case(probability * (1 - probability))
    return loss, residual @ design_matrix, (design_matrix.T * variance) @ design_matrix


def _fit_quasi_newton(
    group: dict[int, LogisticRegression], shares: np.ndarray
) -> Procedure:
    moments = yield column_moments
    scale = moments.scale()
    initial_intercepts = prior_scores(shares)
    initial_points = np.zeros((len(group), len(initial_intercepts), len(scale) + 1))
    initial_points[:, :, 0] = initial_intercepts
    is_slope = np.tile(np.arange(len(scale) + 1) > 0, len(initial_intercepts))
    penalty = get_parameter_values(group, "penalty")[:, None] * is_slope
    mixture = get_parameter_values(group, "mixture")[:, None]
    l2 = penalty * (1 - mixture)

    def unscale_coefficients(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = points.reshape(-1, *initial_points.shape[1:])
        slopes = points[:, :, 1:] / scale
        return points[:, :, 0] - slopes @ moments.mean, slopes

    def evaluate(points: np.ndarray, problem_ids: np.ndarray) -> Procedure:
        loss, error_sums, product_sums = yield partial(
            _compute_gradient_sums, len(shares), *unscale_coefficients(points)
        )
        slope_gradient = (product_sums - error_sums[:, :, None] * moments.mean) / scale
        gradient = (
            np.concatenate([error_sums[:, :, None], slope_gradient], axis=2).reshape(
                points.shape
            )
            / moments.n
        )
        return (
            loss / moments.n + (l2[problem_ids] * points**2).sum(axis=1) / 2,
            gradient + l2[problem_ids] * points,
        )

    max_passes = get_parameter_values(group, "max_passes")
    solutions, converged = yield from minimise(
        evaluate,
        initial_points.reshape(len(group), -1),
        penalty * mixture,
        max_passes,
        _QUASI_NEWTON_TOLERANCE,
    )
    if not converged.all():
        log.warning(
            "The fits with penalties %s did not converge.",
            get_parameter_values(group, "penalty")[~converged].tolist(),
        )
    return PenalisedFits(
        list(group), len(shares), *unscale_coefficients(solutions), scale
    )


def _compute_gradient_sums(
    n_classes: int, intercepts: np.ndarray, slopes: np.ndarray, block: Block
) -> tuple[np.ndarray, ...]:
    """Return each candidate's log loss and its gradients for the intercepts and slopes, summed over the block."""
    slices = block.slices(max(_SCORES_PER_BATCH // intercepts.size, _MIN_SLICE_ROWS))
    totals = _compute_slice_gradient_sums(n_classes, intercepts, slopes, next(slices))
    for block_slice in slices:
        for total, subtotal in zip(
            totals,
            _compute_slice_gradient_sums(n_classes, intercepts, slopes, block_slice),
        ):
            total += subtotal
    return totals


def _compute_slice_gradient_sums(
    n_classes: int, intercepts: np.ndarray, slopes: np.ndarray, block: Block
) -> tuple[np.ndarray, ...]:
    scores = block.row_scores(slopes.reshape(intercepts.size, -1)).reshape(
        *intercepts.shape, -1
    )
    scores += intercepts[:, :, None]
    class_indicators = class_flags(block.target, n_classes)
    if n_classes == 2:
        probabilities = logistic(scores)
        log_normaliser = np.maximum(scores, 0) - np.log(
            np.maximum(probabilities, 1 - probabilities)
        )
    else:
        max_score = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_score)
        sum_exp = exp_scores.sum(axis=1, keepdims=True)
        probabilities = exp_scores / sum_exp
        log_normaliser = max_score + np.log(sum_exp)
    errors = block.per_case(probabilities - class_indicators)
    loss = block.per_case(log_normaliser).sum(axis=(1, 2)) - (
        scores * block.per_case(class_indicators)
    ).sum(axis=(1, 2))
    return (
        loss,
        errors.sum(axis=2),
        block.column_sums(errors.reshape(intercepts.size, -1)).reshape(slopes.shape),
    )
