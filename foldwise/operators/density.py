"""Gaussian kernel density estimation on a grid, and normal Q-Q plot data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import (
    from_matrix,
    group_indices_by_value,
    to_floats,
    to_matrix,
)
from foldwise.functions.distributions import normal_quantile
from foldwise.functions.numbers import is_finite
from foldwise.functions.sql import (
    aggregate,
    array,
    to_sql_literal,
    derive,
    number,
    project,
    quote,
    quote_all,
    text,
)
from foldwise.operators.binning import compute_extents
from foldwise.operators.joins import join_lookup
from foldwise.operators.quantiles import Distribution
from foldwise.operators.reshape import to_long
from foldwise.runtime import materialize, ship_package

# Rule-of-thumb bandwidths are factor * min(sd, IQR / 1.34) * n^-0.2 (Silverman 1986).
SILVERMAN_FACTOR = 0.9
NORMAL_FACTOR = 1.06
IQR_IN_SDS = 1.34


def kernel_density(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    n_points: int = 512,
    factor: float = SILVERMAN_FACTOR,
) -> DataFrame:
    """Compute the exact kernel density estimate of one or two columns per group, on a grid shared by all groups.

    The result has the grid index ``<column>_point``, the grid value ``<column>`` and ``<column>_bandwidth`` for each
    column, followed by the group size ``n`` and the ``density``. Groups with a constant column are omitted.
    """
    if len(columns) not in (1, 2):
        raise ValueError("A density is estimated for one or two columns.")
    finite_df = project(
        df.where(is_finite(*columns)),
        by,
        **{name: f"double({quote(name)})" for name in columns},
    )
    counts_df = materialize(aggregate(finite_df, [*by, *columns], _copies="count(*)"))
    grids = [extent.grid(n_points) for extent in compute_extents(counts_df, columns)]
    group_columns = [*by, "n", "_widths"]
    input_df = project(
        join_lookup(
            counts_df, _compute_bandwidths(counts_df, columns, by, factor), by
        ).where("array_min(_widths) > 0"),
        [*group_columns, "_copies"],
        _point=array(quote_all(columns)),
        _group=f"to_json(struct({', '.join(quote_all([*by, 'n']))}))",
    )
    ship_package(df.sparkSession)
    schema = project(input_df, group_columns, _sums="_point").schema.toNullable()
    partial_sums_df = input_df.mapInArrow(
        partial(_compute_kernel_sums, group_columns, np.array(grids)), schema
    )
    cells_df = partial_sums_df.selectExpr(
        *quote_all(group_columns), "posexplode(_sums) AS (_cell, _sum)"
    )
    index_exprs = (
        ["_cell"]
        if len(columns) == 1
        else [f"int(_cell div {n_points})", f"_cell % {n_points}"]
    )
    return aggregate(
        cells_df,
        [*by, "_cell"],
        **{f"{name}_point": index for name, index in zip(columns, index_exprs)},
        **{
            name: f"{to_sql_literal(grid, 'array<double>')}[{index}]"
            for name, grid, index in zip(columns, grids, index_exprs)
        },
        **{
            f"{name}_bandwidth": f"max(_widths[{axis}])"
            for axis, name in enumerate(columns)
        },
        n="max(n)",
        density="sum(_sum) / max(n)",
    ).drop("_cell")


def _compute_bandwidths(
    counts_df: DataFrame, columns: Sequence[str], by: Sequence[str], factor: float
) -> DataFrame:
    keys = [*by, "column_name"]
    marginals_df = aggregate(
        to_long(counts_df, columns, [*by, "_copies"]),
        [*keys, "value"],
        n="sum(_copies)",
    )
    stats_df = derive(
        Distribution(marginals_df, keys).summary(), iqr="quantiles[2] - quantiles[0]"
    )
    bandwidth = f"{number(factor)} * if(iqr > 0, least(sd, iqr / {number(IQR_IN_SDS)}), coalesce(sd, 0)) * pow(n, -0.2D)"
    axis_bandwidths = array(
        f"max(if(column_name = {text(name)}, {bandwidth}, null))" for name in columns
    )
    return aggregate(stats_df, by, _widths=axis_bandwidths, n="max(n)")


def _compute_kernel_sums(
    group: list[str], grids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield kernel sums at every grid cell per batch and group. A product kernel needs only one matrix product."""
    for batch in batches:
        points = to_matrix(batch["_point"])
        bandwidths = to_matrix(batch["_widths"])
        counts = to_floats(batch["_copies"])
        for _, rows in group_indices_by_value(
            batch["_group"].dictionary_encode().indices.to_numpy()
        ):
            kernels = [
                np.exp(-0.5 * ((values[:, None] - grid) / bandwidth) ** 2)
                / (bandwidth * math.sqrt(2 * math.pi))
                for values, grid, bandwidth in zip(
                    points[rows].T, grids, bandwidths[rows[0]]
                )
            ]
            sums = kernels[0].T @ reduce(np.multiply, kernels[1:], counts[rows, None])
            yield batch.select(group).take(rows[:1]).append_column(
                "_sums", from_matrix(sums.reshape(1, -1))
            )


def compute_normal_qq(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute normal Q-Q points for percentiles 1 to 99 of each column, with a reference line through Q1 and Q3."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    z_scores = [normal_quantile(p) for p in probabilities]
    q1_idx = probabilities.index(0.25)
    q3_idx = probabilities.index(0.75)
    long_df = to_long(df, columns, name="measure").where(is_finite("value"))
    summary_df = Distribution.of(long_df, "value", ["measure"]).summary(probabilities)
    points_df = summary_df.selectExpr(
        "measure",
        "quantiles",
        f"posexplode({to_sql_literal(z_scores, 'array<double>')}) AS (i, z)",
    )
    slope = f"(quantiles[{q3_idx}] - quantiles[{q1_idx}]) / {number(z_scores[q3_idx] - z_scores[q1_idx])}"
    return project(
        points_df,
        ["measure"],
        pct="i + 1",
        normal_quantile="z",
        sample_quantile="quantiles[i]",
        line_value=f"quantiles[{q1_idx}] + (z - {number(z_scores[q1_idx])}) * {slope}",
    )
