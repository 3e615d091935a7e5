"""Polynomial and LOESS trends of one column against another, evaluated on a grid."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.numbers import is_finite
from foldwise.functions.sql import (
    aggregate,
    to_sql_literal,
    derive,
    project,
    quote,
    explode_structs,
    struct,
)
from foldwise.operators.binning import Extent
from foldwise.operators.groups import with_group_stats
from foldwise.operators.ordering import RangePartitionedTable
from foldwise.operators.regression import least_squares
from foldwise.runtime import materialize

_MAX_PAIRS_PER_BATCH = 2**20


def fit_polynomial_trends(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    degree: int = 1,
    n_points: int = 80,
    level: float = 0.95,
) -> DataFrame:
    """Fit a least-squares polynomial per group and evaluate it over the group's ``x`` range, with a confidence band.

    Degree 3 is equivalent to a cubic B-spline with no interior knots. Groups with too few distinct ``x`` values
    produce no rows.
    """
    xy_df = project(
        df.where(is_finite(x, y)),
        by,
        _x=f"double({quote(x)})",
        _y=f"double({quote(y)})",
    )
    stats_df = aggregate(
        xy_df,
        [*by, "_x"],
        _n="count(*)",
        _mean="avg(_y)",
        _scatter="var_pop(_y) * count(*)",
    )
    with_bounds_df = with_group_stats(
        materialize(stats_df), by, _low="min(_x)", _high="max(_x)", _steps="count(*)"
    )
    scaled_x = "(2 * (_x - _low) / (_high - _low) - 1)"
    powers = range(degree + 1)
    fits_df = least_squares(
        with_bounds_df.where(f"_steps > {degree}"),
        "_mean",
        [f"pow({scaled_x}, {power})" for power in powers],
        [*by, "_low", "_high"],
        weight="_n",
        scatter="_scatter",
        level=level,
    )
    grid_df = derive(fits_df, point=f"explode(sequence(0, {n_points - 1}))")
    grid_df = derive(
        derive(grid_df, _x=f"_low + point * (_high - _low) / {n_points - 1}"),
        _unit=scaled_x,
    )
    fitted_expr = " + ".join(
        f"coalesce(coefficients[{i}], 0) * pow(_unit, {i})" for i in powers
    )
    variance_expr = " + ".join(
        f"margins[{i * len(powers) + j}] * pow(_unit, {i + j})"
        for i in powers
        for j in powers
    )
    return project(
        derive(grid_df, fitted=fitted_expr, _margin=f"sqrt(abs({variance_expr}))"),
        [*by, "point"],
        n="bigint(n)",
        **{x: "_x"},
        fitted="fitted",
        lower="fitted - _margin",
        upper="fitted + _margin",
    )


def fit_loess_trend(
    df: DataFrame, x: str, y: str, span: float = 0.75, n_points: int = 80
) -> DataFrame:
    """Fit a local quadratic regression (Cleveland 1979) with tricube weights on the nearest ``span`` fraction of rows."""
    xy_df = project(
        df.where(is_finite(x, y)),
        [],
        _x=f"double({quote(x)})",
        _y=f"double({quote(y)})",
    )
    stats_by_x = RangePartitionedTable.by_value(
        aggregate(xy_df, ["_x"], _n="count(*)", _mean="avg(_y)"), [], ["_x"]
    )
    n_neighbours_expr = f"floor({span:.12f}BD * sum(_n))"
    summary = aggregate(
        stats_by_x.rows,
        n="sum(_n)",
        near=n_neighbours_expr,
        low="min(_x)",
        high="max(_x)",
    ).first()
    grid = (
        Extent(summary.low, summary.high).grid(n_points)
        if summary.n and summary.n > 1
        else []
    )
    bandwidths = (
        _compute_bandwidths(stats_by_x, grid, max(int(summary.near), 1)) if grid else []
    )
    grid_literal = to_sql_literal(grid, "array<double>")
    bandwidth_expr = f"{to_sql_literal(bandwidths, 'array<double>')}[point]"
    offsets_df = stats_by_x.rows.selectExpr(
        "*", f"posexplode({grid_literal}) AS (point, _centre)"
    )
    offsets_df = derive(
        offsets_df,
        _offset=f"if(abs(_x - _centre) < {bandwidth_expr}, (_x - _centre) / {bandwidth_expr}, 1)",
    )
    fits_df = least_squares(
        offsets_df,
        "_mean",
        ["1", "_offset", "_offset * _offset"],
        ["point"],
        weight="_n * pow(1 - abs(_offset * _offset * _offset), 3)",
        _steps="count_if(_weight > 0)",
    )
    return project(
        fits_df,
        ["point"],
        **{x: f"{grid_literal}[point]"},
        fitted="if(_steps > 2, coefficients[0], null)",
    )


def _compute_bandwidths(
    stats_by_x: RangePartitionedTable, grid: list[float], k: int
) -> list[float]:
    """Return the distance from each grid point to its ``k``-th nearest neighbour.

    The nearest neighbours are contiguous in sorted order. Each value is paired with the one ``k`` - 1 positions
    later to form a window, and the bandwidth is the smallest radius that covers one of these windows.
    """
    window_start = struct(place="n_upto - _n", is_end="false")
    window_end = struct(place=f"n_upto - _n + {k - 1}", is_end="true")
    boundaries_df = stats_by_x.sums(n="_n").rows.selectExpr(
        "_x", "n_total", explode_structs([window_start, window_end])
    )
    sorted_boundaries = RangePartitionedTable.by_value(
        boundaries_df.where("place < n_total"), [], ["place", "is_end"]
    )
    windows_df = sorted_boundaries.maxima(last="if(is_end, null, _x)").rows.where(
        "is_end"
    )
    candidates_df = windows_df.selectExpr(
        "*", f"posexplode({to_sql_literal(grid, 'array<double>')}) AS (point, centre)"
    )
    bandwidths_df = aggregate(
        candidates_df, ["point"], reach="min(greatest(centre - _x, last_upto - centre))"
    )
    return [row.reach for row in sorted(bandwidths_df.collect())]


def smooth_series(x: np.ndarray, y: np.ndarray, span: float = 0.75) -> np.ndarray:
    """Return the local quadratic (LOESS) trend of one series at each of its distinct ``x`` values.

    Weights are tricube, with a bandwidth that covers the nearest ``span`` fraction of the points. The result is NaN
    where fewer than three points have non-zero weight.
    """
    index_batches = np.array_split(
        np.arange(len(x)), len(x) ** 2 // _MAX_PAIRS_PER_BATCH + 1
    )
    return np.concatenate(
        [
            _evaluate_loess(x[indices], y[indices], x, y, span)
            for indices in index_batches
        ]
    )


def _evaluate_loess(
    query_x: np.ndarray, query_y: np.ndarray, x: np.ndarray, y: np.ndarray, span: float
) -> np.ndarray:
    offsets = x - query_x[:, None]
    bandwidths = np.sort(np.abs(offsets))[:, max(int(span * len(x)) - 1, 0), None]
    is_solvable = (np.abs(offsets) < bandwidths).sum(axis=1) >= 3
    scaled_offsets = offsets[is_solvable] / bandwidths[is_solvable]
    design = scaled_offsets[:, :, None] ** np.arange(3)
    weighted_design_t = (
        design * np.maximum(1 - np.abs(scaled_offsets) ** 3, 0)[:, :, None] ** 3
    ).transpose(0, 2, 1)
    trend = np.full(len(query_x), np.nan)
    y_deltas = (y - query_y[is_solvable, None])[:, :, None]
    trend[is_solvable] = (
        query_y[is_solvable]
        + np.linalg.solve(weighted_design_t @ design, weighted_design_t @ y_deltas)[
            :, 0, 0
        ]
    )
    return trend
