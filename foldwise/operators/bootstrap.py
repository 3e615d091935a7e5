"""Bootstrap confidence intervals for regressions, computed from distinct rows and their counts.

A Poisson bootstrap gives each row a Poisson(1) weight, so n identical rows need only one Poisson(n) draw per
resample. The input is scanned once, and each resample adds one weight per distinct row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import call_arrow_udf, from_matrix
from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.sql import (
    aggregate,
    to_sql_literal,
    number,
    project,
    quote,
    quote_all,
)
from foldwise.operators.regression import least_squares, logistic_trends

ORIGINAL_RESAMPLE = 0


def add_bootstrap_weights(
    df: DataFrame, times: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each distinct row once per ``resample``, with its ``weight``. Resample 0 is the original data."""
    counts_df = aggregate(df, df.columns, _n="count(*)")
    row_hash = f"xxhash64({seed}, to_json(struct({', '.join(quote_all(df.columns))})))"
    weights = call_arrow_udf(
        df.sparkSession, partial(_draw_weights, times), "array<double>", row_hash, "_n"
    )
    weighted_df = counts_df.withColumn("_weights", weights)
    return weighted_df.selectExpr(
        *quote_all(df.columns), "posexplode_outer(_weights) AS (resample, weight)"
    )


def _draw_weights(times: int, identities: pa.Array, sizes: pa.Array) -> pa.ListArray:
    weights = np.empty((len(sizes), times + 1))
    weights[:, ORIGINAL_RESAMPLE] = sizes.to_numpy()
    for row_weights, row_hash in zip(weights, identities.to_numpy().view(np.uint64)):
        row_weights[1:] = np.random.default_rng(row_hash).poisson(
            row_weights[ORIGINAL_RESAMPLE], times
        )
    return from_matrix(weights)


def bootstrap_slopes(
    df: DataFrame,
    y: str,
    predictors: Sequence[str],
    times: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the least-squares ``estimate`` per ``term`` and resample, or null where the term is not estimable."""
    weighted_df = add_bootstrap_weights(
        project(df, [y, *predictors]).dropna(), times, seed
    )
    fits_df = least_squares(
        weighted_df,
        quote(y),
        ["1", *quote_all(predictors)],
        ["resample"],
        weight="weight",
    )
    terms = to_sql_literal(list(predictors), "array<string>")
    slopes = f"map_from_arrays({terms}, slice(coefficients, 2, {len(predictors)}))"
    return fits_df.selectExpr("resample", f"explode({slopes}) AS (term, estimate)")


def bootstrap_trends(
    df: DataFrame,
    x: str,
    event: str,
    by: Sequence[str] = (),
    times: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a logistic trend of the boolean ``event`` column on the discrete ``x`` column, per group and resample."""
    weighted_df = add_bootstrap_weights(
        project(df, [*by, x, event]).dropna(subset=quote_all([x, event])), times, seed
    )
    return logistic_trends(
        weighted_df, x, f"if({quote(event)}, weight, 0)", "weight", [*by, "resample"]
    )


def compute_percentile_intervals(
    fits_df: DataFrame,
    estimate: str,
    by: Sequence[str],
    level: float = 0.95,
    /,
    **original_exprs: str,
) -> DataFrame:
    """Compute the bootstrap mean and central ``level`` percentile interval of a SQL expression per group.

    ``fits_df`` must have one row per group and resample. ``original_exprs`` names additional expressions to report
    from the fit on the original data.
    """
    bootstrap_estimate = f"if(resample = {ORIGINAL_RESAMPLE}, null, {estimate})"
    tail_probability = (1 - level) / 2
    return aggregate(
        fits_df,
        by,
        **{
            name: f"max(if(resample = {ORIGINAL_RESAMPLE}, {expr}, null))"
            for name, expr in original_exprs.items()
        },
        boot_mean=f"avg({bootstrap_estimate})",
        boot_lower=f"percentile({bootstrap_estimate}, {number(tail_probability)})",
        boot_upper=f"percentile({bootstrap_estimate}, {number(1 - tail_probability)})",
    )
