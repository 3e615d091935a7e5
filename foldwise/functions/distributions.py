"""Vectorized tail probabilities and critical values for the normal and Student's t distributions."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, SparkSession

from foldwise.functions.arrow import call_arrow_udf, from_floats, to_floats

# Above this many degrees of freedom, the normal approximation is more accurate than the continued fraction.
_NORMAL_APPROX_MIN_DOF = 1e8
_MAX_TERMS = 2000

_erfc = np.vectorize(math.erfc, otypes=[float])
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -80)))


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)


def normal_quantile(probability: float) -> float:
    return NormalDist().inv_cdf(probability)


def two_sided_p_value(statistic: ArrayLike, dof: ArrayLike = math.inf) -> np.ndarray:
    """Return P(|T| >= |statistic|) for Student's t, or for the normal if ``dof`` is infinite; NaN if undefined."""
    abs_statistic, dof = np.broadcast_arrays(
        np.abs(np.asarray(statistic, float)), np.asarray(dof, float)
    )
    p = np.full(abs_statistic.shape, np.nan)
    is_defined = ~np.isnan(abs_statistic) & (dof > 0)
    p[is_defined] = _erfc(abs_statistic[is_defined] / math.sqrt(2))
    use_student_t = (
        is_defined
        & (dof < _NORMAL_APPROX_MIN_DOF)
        & (abs_statistic > 1e-100)
        & (abs_statistic < 1e100)
    )
    p[use_student_t] = _student_t_tail_probability(
        abs_statistic[use_student_t] ** 2, dof[use_student_t]
    )
    return p


def critical_value(confidence_level: float, dof: ArrayLike) -> np.ndarray:
    """Return the two-sided critical value of Student's t distribution at ``confidence_level``."""
    unique_dof, inverse_indices = np.unique(np.asarray(dof, float), return_inverse=True)
    low = np.full(len(unique_dof), -20.0)
    high = np.full(len(unique_dof), 30.0)
    for _ in range(56):
        middle = (low + high) / 2
        too_small = two_sided_p_value(np.exp(middle), unique_dof) > 1 - confidence_level
        low = np.where(too_small, middle, low)
        high = np.where(too_small, high, middle)
    return np.where(unique_dof > 0, np.exp(high), np.nan)[inverse_indices]


def p_value(spark: SparkSession, statistic: str, dof: str = "double('inf')") -> Column:
    """Return the two-sided p-value of a test statistic. ``statistic`` and ``dof`` are SQL expressions."""

    def compute_p_values(statistics, dofs):
        return from_floats(two_sided_p_value(to_floats(statistics), to_floats(dofs)))

    return call_arrow_udf(spark, compute_p_values, "double", statistic, dof)


def _student_t_tail_probability(t_squared: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta I_x(dof / 2, 1 / 2), using symmetry for fast convergence."""
    half_dof = dof / 2
    x = dof / (dof + t_squared)
    one_minus_x = t_squared / (dof + t_squared)
    log_beta = _log_gamma(half_dof) + math.lgamma(0.5) - _log_gamma(half_dof + 0.5)
    prefactor = np.exp(
        0.5 * np.log(one_minus_x) - half_dof * np.log1p(t_squared / dof) - log_beta
    )
    use_direct = x < (half_dof + 1) / (half_dof + 2.5)
    a = np.where(use_direct, half_dof, 0.5)
    b = np.where(use_direct, 0.5, half_dof)
    tail = (
        prefactor
        / a
        / _beta_continued_fraction(a, b, np.where(use_direct, x, one_minus_x))
    )
    return np.where(use_direct, tail, 1 - tail)


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction 1 + d1 / (1 + d2 / ...) (Abramowitz and Stegun 26.5.8) by Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    converged = np.zeros(x.shape, bool)
    for index in range(1, _MAX_TERMS):
        m = index // 2
        factor = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = factor * x / ((a + index - 1) * (a + index))
        c = 1 + term / c
        d = 1 / (1 + term * d)
        value = np.where(converged, value, value * c * d)
        if index % 2:
            converged |= np.abs(c * d - 1) < 1e-14
        if converged.all():
            break
    return value
