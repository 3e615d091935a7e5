"""Frequency-weighted SQL aggregates. Each falls back to the Spark built-in when no weight is given."""

from __future__ import annotations


def count_where(condition: str, weight: str | None) -> str:
    return (
        f"coalesce(sum(if({condition}, {weight}, 0)), 0)"
        if weight
        else f"count_if({condition})"
    )


def mean(value: str, weight: str | None) -> str:
    if not weight:
        return f"avg({value})"
    return f"try_divide(sum(({weight}) * double({value})), {count_where(f'({value}) IS NOT NULL', weight)})"


def covariance(a: str, b: str, weight: str | None) -> str:
    """Build SQL for the population covariance of two expressions, which must be null in the same rows.

    The weighted form is composed from Spark's built-in covariances, which are numerically stable far from zero.
    """
    if not weight:
        return f"covar_pop({a}, {b})"
    numerator = f"covar_pop(({weight}) * double({a}), {b}) - {mean(a, weight)} * covar_pop({weight}, {b})"
    return f"try_divide({numerator}, avg(if(({b}) IS NULL, null, {weight})))"


def standard_deviation(value: str, weight: str | None, sample: bool = False) -> str:
    if not weight:
        return f"stddev_{'samp' if sample else 'pop'}({value})"
    n = count_where(f"({value}) IS NOT NULL", weight)
    return f"sqrt(abs({covariance(value, value, weight)}) * try_divide({n}, {n} - {int(sample)}))"
