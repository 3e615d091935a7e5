"""Pairwise Pearson and Spearman correlations between columns, in long format."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import from_floats, group_indices_by_value, to_matrix
from foldwise.functions.numbers import TIE_DECIMALS, is_finite
from foldwise.functions.sql import (
    aggregate,
    array,
    to_sql_literal,
    derive,
    number,
    project,
    quote_all,
    text,
)
from foldwise.functions.weights import covariance, standard_deviation
from foldwise.operators.joins import join_group_values, join, join_lookup
from foldwise.operators.quantiles import Distribution
from foldwise.operators.reshape import to_long
from foldwise.runtime import materialize, ship_package
from foldwise.sources.tables import create_local_table

_PAIR_SUMS = (
    "n",
    "xy",
    "x_mean",
    "xx",
    "x_low",
    "x_high",
    "y_mean",
    "yy",
    "y_low",
    "y_high",
)


def correlation(x: str, y: str, weight: str | None = None) -> str:
    """Return a SQL aggregate for the Pearson correlation of two expressions, which is null if either is constant.

    ``x`` and ``y`` must be null on the same rows.
    """
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    r = f"try_divide({covariance(x, y, weight)}, {standard_deviation(x, weight)} * {standard_deviation(y, weight)})"
    return f"if({has_variance}, {_clip_correlation(r)}, null)"


def _clip_correlation(r: str) -> str:
    return f"if(abs({r}) > 1, sign({r}), {r})"


def get_column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations(sorted(columns), 2))


def pearson(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute the Pearson correlation ``r`` per group and column pair, over the ``n`` pairwise-complete rows."""
    columns, pairs = sorted(columns), get_column_pairs(columns)
    values = array(f"double({column})" for column in quote_all(columns))
    input_df = project(
        df,
        by,
        _values=values,
        _group=f"to_json(struct({', '.join([*quote_all(by), '0'])}))",
    )
    schema = project(
        input_df, by, _pair="0", **dict.fromkeys(_PAIR_SUMS, "0D")
    ).schema.toNullable()
    ship_package(df.sparkSession)
    moments_df = materialize(
        input_df.mapInArrow(partial(_iter_pair_moments, list(by)), schema)
    )
    means_df = aggregate(
        moments_df,
        [*by, "_pair"],
        **{f"{v}_overall": f"try_divide(sum(n * {v}_mean), sum(n))" for v in "xy"},
    )
    xx, yy, xy = (
        f"sum({a}{b} + n * ({a}_mean - {a}_overall) * ({b}_mean - {b}_overall))"
        for a, b in ("xx", "yy", "xy")
    )
    has_variance = "min(x_low) < max(x_high) AND min(y_low) < max(y_high)"
    pair_names = to_sql_literal(pairs, "array<array<string>>")
    result_df = aggregate(
        join_group_values(moments_df, means_df, [*by, "_pair"]),
        [*by, "_pair"],
        col_a=f"{pair_names}[_pair][0]",
        col_b=f"{pair_names}[_pair][1]",
        n="bigint(sum(n))",
        r=f"if({has_variance}, {_clip_correlation(f'try_divide({xy}, sqrt({xx}) * sqrt({yy}))')}, null)",
    ).drop("_pair")
    if by:
        return result_df
    return derive(
        join(
            create_local_table(df.sparkSession, pairs, "col_a string, col_b string"),
            result_df,
        ),
        n="coalesce(n, 0)",
    )


def _iter_pair_moments(
    by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial moments, with one row per input batch, group and column pair."""
    for batch in batches:
        matrix = to_matrix(batch["_values"])
        for _, rows in group_indices_by_value(
            batch["_group"].dictionary_encode().indices.to_numpy()
        ):
            moments = _compute_pair_moments(matrix[rows])
            pair_ids = np.arange(len(moments["n"]), dtype=np.int32)
            group_keys = {
                name: batch[name].take(rows[:1].repeat(len(pair_ids))) for name in by
            }
            yield pa.record_batch(
                {
                    **group_keys,
                    "_pair": pair_ids,
                    **{m: from_floats(moments[m]) for m in _PAIR_SUMS},
                }
            )


def _compute_pair_moments(matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the moments of all column pairs using matrix multiplication.

    In the intermediate matrices, entry (i, j) describes column i over the rows where column j is also finite.
    """
    finite_mask = np.isfinite(matrix)
    indicators = finite_mask.astype(float)
    values = np.where(finite_mask, matrix, np.nan)
    column_means = np.nansum(values, axis=0) / np.maximum(indicators.sum(axis=0), 1)
    centred = np.nan_to_num(values - column_means)
    n = indicators.T @ indicators
    mean_offsets = centred.T @ indicators / np.maximum(n, 1)
    sum_squares = (centred**2).T @ indicators - n * mean_offsets**2
    cross_products = centred.T @ centred - n * mean_offsets * mean_offsets.T
    low = np.column_stack(
        [np.fmin.reduce(values[mask], initial=np.nan) for mask in finite_mask.T]
    )
    high = np.column_stack(
        [np.fmax.reduce(values[mask], initial=np.nan) for mask in finite_mask.T]
    )

    x_idx, y_idx = np.triu_indices(matrix.shape[1], 1)
    moments = {"n": n[x_idx, y_idx], "xy": cross_products[x_idx, y_idx]}
    for prefix, index in (("x", (x_idx, y_idx)), ("y", (y_idx, x_idx))):
        moments[f"{prefix}_mean"] = column_means[index[0]] + mean_offsets[index]
        moments[prefix + prefix] = sum_squares[index]
        moments[f"{prefix}_low"] = low[index]
        moments[f"{prefix}_high"] = high[index]
    return moments


def spearman(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` over the rows where all ``columns`` are finite. Ties get their average rank."""
    long_df = to_long(df.where(is_finite(*columns)), columns, [key])
    ranks_df = join_lookup(
        long_df,
        Distribution.of(long_df, "value", ["column_name"]).mid_ranks(),
        ["column_name", "value"],
    )
    wide_df = aggregate(
        ranks_df,
        [key],
        **{
            name: f"max(if(column_name = {text(name)}, rank, null))" for name in columns
        },
    )
    return pearson(wide_df, columns).withColumnRenamed("r", "rho")


def screen_correlated_columns(
    df: DataFrame, columns: Sequence[str], threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Flag columns to drop so that no remaining pair has an absolute correlation above ``threshold``.

    In each pair above the threshold, the column with the larger mean absolute correlation is flagged. On a tie, the
    column whose name sorts last is flagged.
    """

    def build_window(*keys: str) -> str:
        return f"OVER (PARTITION BY {', '.join(quote_all([*by, *keys]))})"

    exploded_df = derive(
        pearson(df, columns, by),
        size="coalesce(abs(r), 0)",
        column_name="explode(array(col_a, col_b))",
    )
    exploded_df = derive(
        exploded_df, mean_size=f"avg(size) {build_window('column_name')}"
    )
    drop_candidate = f"max_by(column_name, struct(round(mean_size, {TIE_DECIMALS}), column_name)) {build_window('col_a', 'col_b')}"
    return aggregate(
        derive(exploded_df, worse=drop_candidate),
        [*by, "column_name"],
        mean_abs_corr="avg(size)",
        max_abs_corr="max(size)",
        dropped=f"bool_or(size > {number(threshold)} AND worse = column_name)",
    )
