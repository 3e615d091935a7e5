"""Custom aggregates defined as plain functions, computed over many columns without collecting any column in one task.

Spark first counts each column's distinct values, which also handles skew from frequent values, then range-partitions
and sorts them. Each function processes one sorted run at a time, and the states of adjacent runs are merged in order.
This supports more than sums: entropy, rank statistics and gaps between values all need only a small state.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegralType, NumericType

from foldwise.functions.arrow import from_floats, group_indices_by_value
from foldwise.functions.numbers import non_finite_to_null
from foldwise.functions.sql import aggregate, quote, explode_structs, struct
from foldwise.operators.columns import ALL, NUMERIC, Columns, resolve_columns
from foldwise.operators.reshape import union_tables
from foldwise.runtime import materialize, ship_package, get_shuffle_partitions
from foldwise.sources.tables import create_local_table

RESULT_SCHEMA = "column_name string, statistic string, value double"
# Use a separate value column per type, so that large integers stay distinct and numbers sort numerically.
_SLOT_TYPES = {"whole": "bigint", "number": "double", "text": "string"}


class SortedRun(NamedTuple):
    """A possibly empty range of a column's distinct ``values``, in ascending order, with their ``counts``.

    Runs do not overlap. A column's first run also holds its null count, which includes non-finite numbers.
    """

    values: np.ndarray
    counts: np.ndarray
    n_missing: int


@dataclass(frozen=True)
class Aggregate:
    """A statistic that applies to the columns selected by ``columns``.

    ``partial`` reduces a ``SortedRun`` to a small state. ``merge`` combines the states of two runs, lower values first,
    and must be associative. ``finish`` returns the final value, or None if there is no result.
    """

    partial: Callable[[SortedRun], Any]
    merge: Callable[[Any, Any], Any] = operator.add
    finish: Callable[[Any], float | None] = float
    columns: Columns = ALL


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, Aggregate], columns: Columns = ALL
) -> DataFrame:
    """Return one (column_name, statistic, value) row per column and applicable aggregate, using a single scan."""
    spark = df.sparkSession
    names = resolve_columns(df, columns)
    applicable_columns = {
        statistic: resolve_columns(df, agg.columns, among=names)
        for statistic, agg in aggregates.items()
    }
    plans = [
        _ColumnPlan(
            name,
            _get_value_slot(df, name),
            {
                key: agg
                for key, agg in aggregates.items()
                if name in applicable_columns[key]
            },
        )
        for name in names
    ]
    if not plans:
        return create_local_table(spark, [], RESULT_SCHEMA)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            for col_index, rows in group_indices_by_value(batch["place"].to_numpy()):
                state = plans[col_index].partial(batch.take(rows))
                states[col_index] = (
                    plans[col_index].merge(states[col_index], state)
                    if col_index in states
                    else state
                )
        for col_index, state in states.items():
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                {
                    "place": [col_index],
                    "position": [partition_id],
                    "states": [pickle.dumps(state)],
                }
            )

    def merge_partitions(partials: pa.Table) -> pa.Table:
        plan = plans[partials["place"][0].as_py()]
        return plan.finish(
            reduce(
                plan.merge,
                map(pickle.loads, partials.sort_by("position")["states"].to_pylist()),
            )
        )

    ship_package(spark)
    sort_keys = ["place", *_SLOT_TYPES]
    sorted_df = (
        _value_counts(df, plans)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partials_df = sorted_df.mapInArrow(
        aggregate_partition, "place long, position long, states binary"
    )
    return partials_df.groupBy("place").applyInArrow(merge_partitions, RESULT_SCHEMA)


@dataclass(frozen=True)
class _ColumnPlan:
    """All aggregates for one column. Their states are serialised and shuffled together."""

    name: str
    slot: str
    aggregates: dict[str, Aggregate]

    def partial(self, value_counts: pa.RecordBatch) -> list:
        values = value_counts[self.slot]
        counts = value_counts["n"].to_numpy()
        not_null = pc.is_valid(values).to_numpy(zero_copy_only=False)
        run = SortedRun(
            values.drop_null().to_numpy(zero_copy_only=False),
            counts[not_null],
            int(counts[~not_null].sum()),
        )
        return [agg.partial(run) for agg in self.aggregates.values()]

    def merge(self, lower: list, higher: list) -> list:
        return [
            agg.merge(*states)
            for agg, *states in zip(self.aggregates.values(), lower, higher)
        ]

    def finish(self, states: list) -> pa.Table:
        values = np.array(
            [agg.finish(state) for agg, state in zip(self.aggregates.values(), states)],
            float,
        )
        key_columns = {
            "column_name": pa.repeat(self.name, len(values)),
            "statistic": pa.array(self.aggregates, pa.string()),
        }
        return pa.table({**key_columns, "value": from_floats(values)})


def _get_value_slot(df: DataFrame, name: str) -> str:
    data_type = df.schema[name].dataType
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "whole"
    return "number" if isinstance(data_type, NumericType) else "text"


def _value_counts(df: DataFrame, plans: Sequence[_ColumnPlan]) -> DataFrame:
    """Return (place, slots..., n) for each distinct value of each column, including a null row even if its count is zero."""

    def build_struct(col_index: int, plan: _ColumnPlan) -> str:
        values = {
            slot: f"{dtype}({quote(plan.name) if slot == plan.slot else 'null'})"
            for slot, dtype in _SLOT_TYPES.items()
        }
        return struct(place=str(col_index), **values, n="1L")

    unpivoted_df = non_finite_to_null(df).selectExpr(
        explode_structs(build_struct(i, plan) for i, plan in enumerate(plans))
    )
    nulls_df = create_local_table(
        df.sparkSession, [(i, 0) for i in range(len(plans))], "place int, n bigint"
    )
    return materialize(
        aggregate(
            union_tables([unpivoted_df, nulls_df]), ["place", *_SLOT_TYPES], n="sum(n)"
        )
    )


def _compute_entropy(counts: np.ndarray) -> float:
    probabilities = counts[counts > 0] / counts.sum()
    return float(probabilities @ np.log2(1 / probabilities))


def _merge_entropies(
    lower: tuple[int, float], higher: tuple[int, float]
) -> tuple[int, float]:
    """Merge (count, entropy) states by the chain rule: between-run entropy plus the weighted mean within-run entropy."""
    sizes, entropies = np.array([lower, higher]).T
    return sizes.sum(), _compute_entropy(sizes) + sizes @ entropies / max(
        sizes.sum(), 1
    )


class _SpreadState(NamedTuple):
    """A run's minimum, maximum and row count, the total distance of its rows to each bound, and their total pairwise distance."""

    low: float
    high: float
    n: float
    to_low: float
    to_high: float
    between: float

    @classmethod
    def of(cls, run: SortedRun) -> _SpreadState | None:
        if not len(run.values):
            return None
        values = run.values.astype(float)
        n_below = np.cumsum(run.counts, dtype=float)
        gaps = np.diff(values)
        n_above = n_below[-1] - n_below[:-1]
        return cls(
            values[0],
            values[-1],
            n_below[-1],
            gaps @ n_above,
            gaps @ n_below[:-1],
            gaps @ (n_below[:-1] * n_above),
        )


def _merge_spreads(
    lower: _SpreadState | None, higher: _SpreadState | None
) -> _SpreadState | None:
    if not (lower and higher):
        return lower or higher
    cross_distance = (
        higher.n * lower.to_high
        + lower.n * higher.to_low
        + lower.n * higher.n * (higher.low - lower.high)
    )
    return _SpreadState(
        lower.low,
        higher.high,
        lower.n + higher.n,
        lower.to_low + higher.to_low + higher.n * (higher.low - lower.low),
        lower.to_high + higher.to_high + lower.n * (higher.high - lower.high),
        lower.between + higher.between + cross_distance,
    )


N_MISSING = Aggregate(lambda run: run.n_missing)
# Shannon entropy of the non-null values, in bits.
ENTROPY = Aggregate(
    lambda run: (run.counts.sum(), _compute_entropy(run.counts)),
    _merge_entropies,
    lambda state: state[1] if state[0] else None,
)
# Gini mean difference: the mean absolute difference over all pairs of distinct rows.
MEAN_DIFFERENCE = Aggregate(
    _SpreadState.of,
    _merge_spreads,
    lambda spread: (
        spread.between / math.comb(int(spread.n), 2)
        if spread and spread.n > 1
        else None
    ),
    NUMERIC,
)
