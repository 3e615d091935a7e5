"""Per-group logistic regression that scales with both the number and the size of the groups.

Each Newton step is a single grouped aggregation: rows are joined to their group's coefficients, and Spark partially
aggregates the gradient and the information matrix before the shuffle. Neither a group's rows nor the coefficient table
is ever collected.

The same pass checks whether a finite maximum likelihood estimate exists. If a Newton step changes every row's log odds
by less than 1, the updated residuals keep their signs and still satisfy the score equations, so no hyperplane separates
the outcomes. If a step moves no row's log odds away from its observed outcome, that step defines a separating
hyperplane (Albert and Anderson 1984).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.algebra import find_independent_columns, invert_submatrices
from foldwise.functions.arrow import call_arrow_udf, from_matrix, to_floats, to_matrix
from foldwise.functions.distributions import p_value
from foldwise.functions.numbers import is_finite
from foldwise.functions.sql import (
    aggregate,
    array,
    derive,
    project,
    quote_all,
    struct,
    text,
)
from foldwise.operators.joins import join, join_sized_lookup, estimate_table_bytes
from foldwise.operators.reshape import union_tables
from foldwise.runtime import materialize, materialize_parquet

_LOG_ODDS_TOLERANCE = 1e-4
_LOSS_INCREASE_TOLERANCE = 1e-8
_LOSS_TOLERANCE = 1e-10


def fit_logistic_by_group(
    df: DataFrame,
    predictors: Sequence[str],
    successes: str,
    trials: str = "1",
    by: Sequence[str] = (),
    max_steps: int = 100,
) -> DataFrame:
    """Fit one model per group and return ``trials``, ``successes``, ``status``, ``coefficients`` and ``std_errors``.

    ``successes`` and ``trials`` are SQL expressions, so a row may be a single observation or aggregated counts. Rows
    with a null or non-finite value are dropped. The arrays start with the intercept and are null unless the status is
    'fitted'. Otherwise the status says why there is no unique finite maximum: 'one outcome', 'collinear' or
    'separated'. A group that is still iterating after ``max_steps`` is 'unfinished'.
    """
    keys = list(by) or ["_whole"]
    features = {
        f"_x{i}": f"double({name})" for i, name in enumerate(quote_all(predictors))
    }
    rows = project(
        df,
        by,
        _whole="0",
        **features,
        _hits=f"bigint({successes})",
        _trials=f"bigint({trials})",
    )
    rows = materialize_parquet(
        rows.where(f"{is_finite(*features, '_hits')} AND _trials > 0")
    )
    fits = materialize(_initialise_fits(rows, keys, list(features)))
    finished = []
    for _ in range(max_steps):
        pending = fits.where("fit.status IS NULL")
        if not (n_bytes := estimate_table_bytes(pending)):
            break
        finished.append(fits.where("fit.status IS NOT NULL"))
        sums = _sums(
            join_sized_lookup(rows, pending, keys, n_bytes).where("fit IS NOT NULL"),
            keys,
            list(features),
        )
        next_fit = call_arrow_udf(
            df.sparkSession,
            _newton_step,
            fits.schema["fit"].dataType.simpleString(),
            "fit",
            "sums",
        )
        fits = materialize(
            join(sums, pending, keys).withColumn("fit", next_fit).drop("sums")
        )
    return project(
        union_tables([*finished, fits]),
        [*by, "trials", "successes"],
        status="coalesce(fit.status, 'unfinished')",
        coefficients="if(fit.status = 'fitted', fit.coefficients, null)",
        std_errors="if(fit.status = 'fitted', fit.std_errors, null)",
    )


def compute_wald_tests(fits: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Return one row per group and ``term`` with its ``estimate``, ``std_error`` and two-sided normal ``p_value``."""
    terms = fits.selectExpr(
        "*",
        f"posexplode({array(map(text, ['intercept', *predictors]))}) AS (_place, term)",
    )
    estimates = derive(
        terms, estimate="coefficients[_place]", std_error="std_errors[_place]"
    )
    results = estimates.withColumn(
        "p_value", p_value(fits.sparkSession, "try_divide(estimate, std_error)")
    )
    return results.drop("coefficients", "std_errors", "_place")


def _initialise_fits(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Initialise each group with its intercept-only model.

    ``point`` and ``step`` apply to the predictors after subtracting the group means stored in ``centre``.
    """
    means = array(f"avg({feature})" for feature in features)
    totals = aggregate(
        rows, keys, trials="sum(_trials)", successes="sum(_hits)", centre=means
    )
    zeros = ["0D"] * len(features)
    fit = struct(
        status="if(successes IN (0, trials), 'one outcome', null)",
        centre="centre",
        point=array(["ln(try_divide(successes, trials - successes))", *zeros]),
        step=array(["0D", *zeros]),
        damping="1D",
        loss="double('inf')",
        coefficients=array(["0D"]),
        std_errors=array(["0D"]),
    )
    return project(totals, [*keys, "trials", "successes"], fit=fit)


def _sums(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Aggregate each group's loss, score, information matrix and separation diagnostics after its damped step."""
    terms = {"_term0": "1D"} | {
        f"_term{i + 1}": f"{feature} - fit.centre[{i}]"
        for i, feature in enumerate(features)
    }
    base, shift = (
        " + ".join(f"fit.{name}[{i}] * _term{i}" for i in range(len(terms)))
        for name in ("point", "step")
    )
    rows = derive(
        derive(derive(rows, terms), _shift=shift),
        _log_odds=f"{base} + fit.damping * _shift",
    )
    rows = derive(
        rows,
        _odds="exp(-abs(_log_odds))",
        _unlikely="if(_log_odds > 0, _trials - _hits, _hits)",
    )
    rows = derive(
        rows,
        _residual="(_unlikely - _trials * _odds / (1 + _odds)) * if(_log_odds > 0, -1, 1)",
        _variance="_trials * _odds / pow(1 + _odds, 2)",
    )

    def build_max_violation_sql(column: str) -> str:
        return f"max(greatest(if(_hits > 0, -{column}, null), if(_hits < _trials, {column}, null)))"

    term_names = list(terms)
    sums = struct(
        loss="sum(_trials * log1p(_odds) + _unlikely * abs(_log_odds))",
        score=array(f"sum(_residual * {term})" for term in term_names),
        information=array(
            f"sum(_variance * {a} * {b})"
            for i, a in enumerate(term_names)
            for b in term_names[i:]
        ),
        largest_shift="max(abs(_shift))",
        step_harm=build_max_violation_sql("_shift"),
        point_harm=build_max_violation_sql("_log_odds"),
    )
    return aggregate(rows, keys, sums=sums)


def _newton_step(fit: pa.StructArray, sums: pa.StructArray) -> pa.StructArray:
    """Update a batch of groups: accept each step and compute the next, or halve it if the loss increased."""
    centre, point, step = (
        to_matrix(fit.field(name)) for name in ("centre", "point", "step")
    )
    damping, previous_loss = (
        to_floats(fit.field(name)) for name in ("damping", "loss")
    )
    loss, max_shift, step_violation, point_violation = (
        to_floats(sums.field(name))
        for name in ("loss", "largest_shift", "step_harm", "point_harm")
    )
    information = np.zeros((*point.shape, point.shape[1]))
    row_idx, col_idx = np.triu_indices(point.shape[1])
    upper_triangle = np.nan_to_num(
        to_matrix(sums.field("information")), posinf=0, neginf=0
    )
    information[:, row_idx, col_idx] = information[:, col_idx, row_idx] = upper_triangle
    independent = find_independent_columns(information)
    covariance = invert_submatrices(information, independent)

    is_first = np.isinf(previous_loss)
    is_accepted = loss <= previous_loss * (1 + _LOSS_TOLERANCE)
    is_singular = is_accepted & ~independent.all(axis=1)
    status_masks = {
        "collinear": is_first & is_singular,
        "separated": is_singular
        | (point_violation < -_LOG_ODDS_TOLERANCE)
        | ((max_shift > 0.5) & (step_violation < _LOSS_INCREASE_TOLERANCE * max_shift)),
        "fitted": ~is_first
        & is_accepted
        & (damping == 1)
        & (max_shift < _LOG_ODDS_TOLERANCE),
    }
    point = np.where(is_accepted[:, None], point + damping[:, None] * step, point)
    step = np.where(
        is_accepted[:, None],
        np.einsum("gij,gj->gi", covariance, to_matrix(sums.field("score"))),
        step,
    )
    uncentring = np.tile(np.eye(point.shape[1]), (len(point), 1, 1))
    uncentring[:, 0, 1:] = -centre
    fields = {
        "status": pa.array(
            np.select(list(status_masks.values()), list(status_masks), None),
            pa.string(),
        ),
        "centre": from_matrix(centre),
        "point": from_matrix(point),
        "step": from_matrix(step),
        "damping": pa.array(np.where(is_accepted, 1, damping / 2)),
        "loss": pa.array(np.where(is_accepted, loss, previous_loss)),
        "coefficients": from_matrix(np.einsum("gij,gj->gi", uncentring, point + step)),
        "std_errors": from_matrix(
            np.sqrt(
                np.abs(np.einsum("gij,gjk,gik->gi", uncentring, covariance, uncentring))
            )
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
