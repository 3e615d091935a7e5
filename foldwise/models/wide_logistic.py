"""Ridge logistic regression with one coefficient per level of high-cardinality categorical columns.

Each row is stored as a few dense features plus the indices of its levels, so a pass costs the same for ten levels or a
million, and the full Hessian is never built. The solver is L-BFGS (Nocedal 1980), with two adjustments for the
ill-conditioning that makes such models slow to fit:

- A common level can have a million times the curvature of a rare one, so the Hessian diagonal is used to precondition.
- Raising all levels of a column and lowering the intercept leaves predictions unchanged, so at the minimum each column's
  level coefficients sum to zero. Centring them before applying the penalty lets the solver ignore that flat direction.
"""

from __future__ import annotations

import logging
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.features.level_table import LevelTable
from foldwise.functions.arrow import (
    call_arrow_udf,
    contiguous,
    from_floats,
    rebatch_to_tables,
    to_floats,
    to_matrix,
)
from foldwise.functions.compact import compress_arrays, restored
from foldwise.functions.distributions import logistic
from foldwise.functions.numbers import is_finite, non_finite_to_null
from foldwise.functions.sql import (
    aggregate,
    array,
    to_sql_literal,
    number,
    project,
    quote_all,
    text,
)
from foldwise.functions.strings import MISSING_LABEL
from foldwise.operators.summing import sum_batches
from foldwise.runtime import (
    check_model_size,
    materialize,
    ship_package,
    materialize_parquet,
)
from foldwise.sources.tables import create_local_table

LBFGS_HISTORY_SIZE = 20
_VECTORS_IN_MEMORY = 2 * LBFGS_HISTORY_SIZE + 8
_LOSS_TOLERANCE = 1e-13
_BLOCK_ROWS = 2**18

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WideLogistic:
    """Minimises the total log loss plus ``ridge`` times the sum of squared coefficients, excluding the intercept.

    The ``numbers`` columns are standardised by their mean and sample standard deviation. The ``texts`` columns are one-hot
    encoded without scaling, with null as a level. Fitting stops when the next step would change no coefficient by more
    than ``tolerance``.
    """

    numbers: Sequence[str]
    texts: Sequence[str]
    ridge: float = 5.0
    tolerance: float = 1e-6
    max_passes: int = 1000

    def __post_init__(self):
        if self.ridge <= 0:
            raise ValueError("Indicators of all levels need a positive ridge penalty.")

    def fit(self, df: DataFrame, is_event: str) -> WideFit:
        """Fit on the rows where the SQL condition ``is_event`` is not null and all numeric features are finite."""
        labelled_df = project(
            df, [*self.numbers, *self.texts], _event=f"double({is_event})"
        )
        train_df = materialize_parquet(
            labelled_df.where(is_finite("_event", *self.numbers))
        )
        numeric_columns = quote_all(self.numbers)
        n, n_events, means, scales = aggregate(
            train_df,
            n="count(*)",
            events="count_if(_event = 1)",
            means=array(f"avg(double({column}))" for column in numeric_columns),
            scales=array(
                f"if(min({column}) < max({column}), 1 / stddev_samp({column}), 0D)"
                for column in numeric_columns
            ),
        ).first()
        terms = _Terms(
            list(self.numbers), means, scales, LevelTable.of(train_df, self.texts)
        )
        if n_events in (0, n):
            return WideFit(terms, n, np.full(terms.count, np.nan), 0, False)
        check_model_size(df.sparkSession, 8 * terms.count * _VECTORS_IN_MEMORY)
        indexed_df = project(
            terms.levels.with_positions(train_df), ["_event"], **terms.inputs
        )
        ship_package(df.sparkSession)
        blocks_df = materialize(indexed_df.mapInArrow(_pack_blocks, "block binary"))
        initial_point = np.append(
            np.log(n_events / (n - n_events)), np.zeros(terms.count - 1)
        )
        objective = partial(
            self._objective, terms, blocks_df, blocks_df.rdd.getNumPartitions()
        )
        initial_step_size = 1 / (len(self.texts) + 1)
        solution, passes, converged = _minimise(
            objective, initial_point, initial_step_size, self.tolerance, self.max_passes
        )
        if not converged:
            log.warning("The fit did not converge in %d passes.", passes)
        return WideFit(terms, n, terms.centred(solution), passes, converged)

    def _objective(
        self, terms: _Terms, blocks_df: DataFrame, n_partitions: int, point: np.ndarray
    ) -> _ObjectiveEvaluation:
        penalised = np.append(0, terms.centred(point)[1:])
        add_penalty = partial(_add_ridge_penalty, self.ridge, penalised)
        loss, vectors = sum_batches(
            blocks_df, partial(_compute_loss_sums, point), n_partitions, add_penalty
        )[0]
        return _ObjectiveEvaluation(
            loss, *(vector.astype(float) for vector in restored(vectors))
        )


@dataclass(frozen=True)
class WideFit:
    """A fitted model. Its ``coefficients`` are NaN unless both classes occur among the ``n`` training rows."""

    terms: _Terms
    n: int
    coefficients: np.ndarray
    passes: int
    converged: bool

    def coefficient_table(self) -> DataFrame:
        """Return (term, n, coefficient) rows, where a level's term is ``<column>_<level>`` and ``n`` is its row count."""
        table = self.terms.levels
        dense_terms = ["intercept", *self.terms.numbers]
        spark = table.levels.sparkSession
        term_expr = f"concat({to_sql_literal(table.columns, 'array<string>')}[place], '_', coalesce(level, {text(MISSING_LABEL)}))"
        levels_df = project(
            table.levels,
            [],
            position=f"position + {len(dense_terms)}",
            term=term_expr,
            n="n",
        )
        dense_df = create_local_table(
            spark,
            [(*term, self.n) for term in enumerate(dense_terms)],
            levels_df.schema,
        )
        coefficient = call_arrow_udf(
            spark, partial(_take_values, self.coefficients), "double", "position"
        )
        return dense_df.union(levels_df).select(
            "term", "n", coefficient.alias("coefficient")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the event probability as ``prob``. Unseen levels get the mean effect; missing numeric features give null."""
        inputs_df = project(
            df, [*self.terms.numbers, *self.terms.levels.columns], _source="struct(*)"
        )
        indexed_df = self.terms.levels.with_positions(non_finite_to_null(inputs_df))
        prob = call_arrow_udf(
            df.sparkSession,
            partial(_chances, self.coefficients),
            "double",
            *self.terms.inputs.values(),
        )
        return indexed_df.select("_source.*", prob.alias("prob"))


@dataclass(frozen=True)
class _Terms:
    """The model terms in coefficient order: intercept, standardised numeric features, then categorical levels."""

    numbers: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    levels: LevelTable

    @property
    def count(self) -> int:
        return 1 + len(self.numbers) + sum(self.levels.sizes)

    @property
    def inputs(self) -> dict[str, str]:
        """SQL expressions for a row's dense features and for the coefficient indices of its levels."""
        column_stats = zip(quote_all(self.numbers), self.means, self.scales)
        dense = array(
            [
                "1D",
                *(
                    f"({column} - {number(mean)}) * {number(scale)}"
                    for column, mean, scale in column_stats
                ),
            ]
        )
        level_indices = array(
            f"positions[{i}] + {1 + len(self.numbers)}"
            for i in range(len(self.levels.columns))
        )
        return {"dense": dense, "places": f"cast({level_indices} AS array<int>)"}

    def centred(self, point: np.ndarray) -> np.ndarray:
        """Centre each column's level coefficients on zero, adjusting the intercept so that predictions are unchanged."""
        centred = point.copy()
        for start, end in pairwise(
            accumulate(self.levels.sizes, initial=1 + len(self.numbers))
        ):
            centred[0] += point[start:end].mean()
            centred[start:end] -= point[start:end].mean()
        return centred


def _take_values(values: np.ndarray, places: pa.Array) -> pa.Array:
    return from_floats(values[places.to_numpy()])


def _log_odds(point: np.ndarray, dense: np.ndarray, places: pa.Array) -> np.ndarray:
    level_effects = to_floats(
        pa.array(point).take(places.flatten()).fill_null(0)
    ).reshape(len(dense), -1)
    return (dense * point[: dense.shape[1]]).sum(axis=1) + level_effects.sum(axis=1)


def _chances(point: np.ndarray, dense: pa.Array, places: pa.Array) -> pa.Array:
    return from_floats(logistic(_log_odds(point, to_matrix(dense), places)))


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise rows into blocks. Blocks are large because each one produces a full-length gradient on every pass."""
    for table in rebatch_to_tables(_BLOCK_ROWS, batches):
        level_indices = (
            contiguous(table["places"]).flatten().to_numpy().reshape(len(table), -1)
        )
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (
                            to_matrix(table["dense"]),
                            level_indices,
                            to_floats(table["_event"]),
                        )
                    )
                ]
            }
        )


def _compute_loss_sums(
    point: np.ndarray, blocks: pa.RecordBatch
) -> Iterator[tuple[int, tuple]]:
    return (
        (0, _compute_block_sums(point, *pickle.loads(block.as_buffer())))
        for block in blocks["block"]
    )


def _compute_block_sums(
    point: np.ndarray, dense: np.ndarray, places: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return a block's log loss, gradient and Hessian diagonal."""
    log_odds = dense @ point[: dense.shape[1]] + point.take(places).sum(axis=1)
    prob = logistic(log_odds)

    def sum_by_term(weights: np.ndarray, dense_values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            places.ravel(), weights.repeat(places.shape[1]), len(point)
        ).astype(float, copy=False)
        sums[: dense.shape[1]] = weights @ dense_values
        return sums

    loss = np.logaddexp(0, np.where(labels > 0, -log_odds, log_odds)).sum()
    return (
        loss,
        sum_by_term(prob - labels, dense),
        sum_by_term(prob * (1 - prob), dense**2),
    )


def _add_ridge_penalty(
    ridge: float, penalised: np.ndarray, key: int, sums: tuple
) -> tuple[float, bytes]:
    """Add the ridge penalty. The penalised gradient is zero at the minimum, so casting to float32 does not shift the solution."""
    loss, gradient, curvature = sums
    vectors = gradient + 2 * ridge * penalised, curvature + 2 * ridge
    return loss + ridge * penalised @ penalised, compress_arrays(
        *(vector.astype(np.float32) for vector in vectors)
    )


class _ObjectiveEvaluation(NamedTuple):
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def _minimise(
    objective: Callable[[np.ndarray], _ObjectiveEvaluation],
    point: np.ndarray,
    initial_step_size: float,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, int, bool]:
    """Run L-BFGS with backtracking. Return the best point, the number of passes and whether it converged."""
    current = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = initial_step_size
    for passes in range(1, max_passes):
        direction = _compute_search_direction(current, history)
        if np.abs(direction).max() <= tolerance:
            return point, passes, True
        trial = objective(point + step_size * direction)
        if trial.value <= current.value * (1 + _LOSS_TOLERANCE):
            history.appendleft(
                (step_size * direction, trial.gradient - current.gradient)
            )
            point = point + step_size * direction
            current = trial
            step_size = 1.0
        else:
            step_size /= 3
    return point, max_passes, False


def _compute_search_direction(
    current: _ObjectiveEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to recent steps and gradient changes, preconditioned by the Hessian diagonal."""
    direction, alphas = -current.gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= current.curvature
    if history:
        step, grad_delta = history[0]
        direction *= step @ grad_delta / (grad_delta @ (grad_delta / current.curvature))
    for (step, grad_delta), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
