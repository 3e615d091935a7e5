"""Ordinary least squares and elastic-net regression, fitted from cross-products aggregated in a single pass."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from foldwise.functions.algebra import find_independent_columns, invert_submatrices
from foldwise.functions.distributions import critical_value, logistic, softmax
from foldwise.models.base import (
    Learner,
    Share,
    complete_class_probabilities,
    group_candidates,
    get_parameter_values,
)
from foldwise.models.blocks import Block, Procedure, joint_moments
from foldwise.models.encoding import Needs
from foldwise.models.optimize import soft_threshold

_MAX_ADMM_STEPS = 5000
_ADMM_TOLERANCE = 1e-10

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearRegression(Learner):
    """Linear regression with an optional elastic-net penalty.

    Minimises half the mean squared error plus penalty * (mixture * |b| + (1 - mixture) * b^2 / 2), where b holds
    the slopes of the predictors scaled to unit variance (Zou and Hastie 2005).
    """

    penalty: float = 0.0
    mixture: float = 1.0
    takes_one_pass = True

    @property
    def needs(self) -> Needs:
        return Needs(weights=True)

    @classmethod
    def procedures(
        cls, candidates: Sequence[LinearRegression], workload: Share
    ) -> list[Procedure]:
        workload.encoding.require_numeric_outcome(cls.__name__)
        groups = group_candidates(candidates, lambda candidate: candidate.penalty > 0)
        return [
            (
                _fit_elastic_net(group)
                if get_parameter_values(group, "penalty").any()
                else _fit_least_squares(group)
            )
            for group in groups
        ]


def scores_to_predictions(scores: np.ndarray, n_classes: int) -> np.ndarray:
    """Convert linear scores along the last axis to class probabilities, or return them unchanged for regression."""
    if not n_classes:
        return scores
    return (
        complete_class_probabilities(logistic(scores), 2)
        if n_classes == 2
        else softmax(scores)
    )


@dataclass(frozen=True)
class RegressionFit:
    """An unpenalised linear or logistic fit, with the statistics needed for hypothesis tests.

    ``coefficients`` and ``covariance`` cover the intercept and the feature columns centred on ``centre``. Columns that
    are collinear with earlier ones are False in ``estimated`` and have a zero coefficient. For linear regression,
    ``deviance`` is the residual sum of squares. ``separated`` flags a logistic fit whose coefficients diverge because
    the classes are separable.
    """

    candidates: Sequence[int]
    n_classes: int
    n: int
    centre: np.ndarray
    coefficients: np.ndarray
    covariance: np.ndarray
    estimated: np.ndarray
    deviance: float
    null_deviance: float
    converged: bool = True
    separated: bool = False

    @property
    def freedom(self) -> float:
        """Degrees of freedom: residual for a linear fit (t-tests), infinite for a logistic fit (z-tests)."""
        return math.inf if self.n_classes else self.n - int(self.estimated.sum())

    def terms_of(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(matrix)), matrix - self.centre])

    def predict(self, block: Block) -> np.ndarray:
        return scores_to_predictions(
            (self.terms_of(block.matrix) * self.coefficients).sum(axis=1)[
                None, :, None
            ],
            self.n_classes,
        )

    def interval(self, block: Block, level: float) -> np.ndarray:
        """Return confidence intervals for the mean outcome or the second class's probability, with shape (rows, 2)."""
        design_matrix = self.terms_of(block.matrix)
        margin = critical_value(level, [self.freedom]) * np.sqrt(
            np.abs((design_matrix @ self.covariance * design_matrix).sum(axis=1))
        )
        bounds = (design_matrix @ self.coefficients)[:, None] + margin[:, None] * [
            -1,
            1,
        ]
        return logistic(bounds) if self.n_classes else bounds


@dataclass(frozen=True)
class PenalisedFits:
    """Fitted coefficients for a group of penalised candidates.

    ``intercepts`` has shape (candidates, scores) and ``slopes`` has shape (candidates, scores, columns).
    ``scale`` holds each column's scaling factor.
    """

    candidates: Sequence[int]
    n_classes: int
    intercepts: np.ndarray
    slopes: np.ndarray
    scale: np.ndarray

    def predict(self, block: Block) -> np.ndarray:
        scores = np.tensordot(block.matrix, self.slopes, axes=(1, 2)) + self.intercepts
        # Round off floating-point noise: the last digits of a matrix product depend on the row's position in its batch.
        return scores_to_predictions(
            scores.round(10).transpose(1, 0, 2), self.n_classes
        )


def _fit_least_squares(group: dict[int, LinearRegression]) -> Procedure:
    moments = yield joint_moments
    cross_products = moments.products
    is_independent = find_independent_columns(cross_products[:-1, :-1])
    unscaled_covariance = np.pad(
        invert_submatrices(cross_products[:-1, :-1], is_independent), (1, 0)
    )
    unscaled_covariance[0, 0] = 1 / moments.n
    slopes = unscaled_covariance[1:, 1:] @ cross_products[:-1, -1]
    rss = max(cross_products[-1, -1] - slopes @ cross_products[:-1, -1], 0)
    residual_dof = moments.n - 1 - is_independent.sum()
    covariance = unscaled_covariance * (
        rss / residual_dof if residual_dof > 0 else np.nan
    )
    coefficients = np.append(moments.mean[-1], slopes)
    is_estimated = np.append(True, is_independent)
    return RegressionFit(
        list(group),
        0,
        moments.n,
        moments.mean[:-1],
        coefficients,
        covariance,
        is_estimated,
        rss,
        cross_products[-1, -1],
    )


def _fit_elastic_net(group: dict[int, LinearRegression]) -> Procedure:
    moments = yield joint_moments
    scale = moments.scale()[:-1]
    covariance = moments.products / moments.n
    penalty = get_parameter_values(group, "penalty")[:, None]
    mixture = get_parameter_values(group, "mixture")[:, None]
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    slopes = (
        _solve_penalised(
            correlation,
            covariance[:-1, -1] / scale,
            penalty * mixture,
            penalty * (1 - mixture),
        )
        / scale
    )
    intercepts = moments.mean[-1] - slopes @ moments.mean[:-1]
    return PenalisedFits(list(group), 0, intercepts[:, None], slopes[:, None, :], scale)


def _solve_penalised(
    gram: np.ndarray, xty: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """Minimise b' gram b / 2 - xty' b + l1 |b| + l2 b^2 / 2 for each row of penalties using ADMM (Boyd et al. 2011)."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    z, dual = np.zeros((2, len(l1), len(xty)))
    rho = np.full(l1.shape, 0.1)
    tolerance = _ADMM_TOLERANCE * np.abs(xty).max(initial=0)
    for iteration in range(_MAX_ADMM_STEPS):
        x = (
            (xty + rho * z - dual)
            @ eigenvectors
            / (np.abs(eigenvalues) + l2 + rho)
            @ eigenvectors.T
        )
        previous_z = z
        z = soft_threshold(x + dual / rho, l1 / rho)
        dual += rho * (x - z)
        primal_residual = np.abs(x - z).max(axis=1, keepdims=True, initial=0)
        dual_residual = rho * np.abs(z - previous_z).max(
            axis=1, keepdims=True, initial=0
        )
        if max(primal_residual.max(), dual_residual.max()) <= tolerance:
            break
        if iteration % 10 == 0 and iteration < 500:
            rho = np.clip(
                rho
                * 2.0
                ** (
                    1 * (primal_residual > 10 * dual_residual)
                    - (dual_residual > 10 * primal_residual)
                ),
                1e-4,
                1e2,
            )
    else:
        log.warning("An elastic net did not converge in %d steps.", _MAX_ADMM_STEPS)
    return z
