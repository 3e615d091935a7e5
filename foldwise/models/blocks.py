"""Train models through a series of aggregations over row blocks.

A learner's *procedure* is a generator. It yields a query (a function of one ``Block``), receives the sum of that query
over all its training rows, and finally returns the fitted result (the statistical query model of Chu et al. 2006).
``BlockTable`` runs the pending queries of all folds and candidates in one Spark job, so cross-validating a grid
takes no more passes over the data than the slowest single fit.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass, field, fields
from functools import cached_property, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.operators.summing import (
    Moments,
    PrioritySample,
    ValueCounts,
    size_of,
    sum_batches,
)
from foldwise.runtime import materialize

BLOCK_SCHEMA = "unit int, block binary"
_UPDATES_PER_CHECKPOINT = 10
_SPARSE_DENSITY_THRESHOLD = 0.05
_RESULT_BYTES_PER_PASS = 2**25
# Spacing between the aggregation keys of one procedure. A prime distributes them over any number of tasks.
_KEY_STRIDE = 2**31 - 1


@dataclass
class Block:
    """Encoded rows: dense ``numbers``, the non-zero cells of the remaining matrix columns, and bin ``codes`` for trees.

    ``state`` persists between passes. ``memo`` is only a cache and may be cleared at any time.
    """

    size: int
    width: int = 0
    numbers: np.ndarray | None = None
    cells: np.ndarray | None = None
    cell_values: np.ndarray | None = None
    codes: np.ndarray | None = None
    target: np.ndarray | None = None
    seed: np.ndarray | None = None
    weight: np.ndarray | None = None
    state: dict = field(default_factory=dict)

    @cached_property
    def memo(self) -> dict:
        return {}

    @cached_property
    def matrix(self) -> np.ndarray:
        if self.numbers.shape[1] == self.width:
            return self.numbers
        matrix = np.zeros((self.size, self.width))
        matrix[:, : self.numbers.shape[1]] = self.numbers
        matrix.ravel()[self.cells] = self.cell_values
        return matrix

    def per_case(self, values: np.ndarray) -> np.ndarray:
        """Multiply per-row values along the last axis by the case weights, if there are any."""
        return values if self.weight is None else values * self.weight

    def slices(self, n_rows: int) -> Iterator[Block]:
        """Yield the matrix and targets in blocks of up to ``n_rows`` rows. A sparse block is not split."""
        if self._is_sparse:
            yield self
            return
        for rows in (
            slice(start, start + n_rows) for start in range(0, self.size, n_rows)
        ):
            matrix = self.matrix[rows]
            weight = None if self.weight is None else self.weight[rows]
            yield Block(
                len(matrix),
                self.width,
                matrix,
                self.cells[:0],
                target=self.target[rows],
                weight=weight,
            )

    def row_scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ matrix.T`` without densifying a sparse matrix, such as one of text features."""
        if not self._is_sparse:
            return weights @ self.matrix.T
        rows, columns = np.divmod(self.cells, self.width)
        sparse_scores = [
            np.bincount(rows, w.take(columns) * self.cell_values, self.size)
            for w in weights
        ]
        return weights[:, : self.numbers.shape[1]] @ self.numbers.T + sparse_scores

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``weights @ matrix`` without densifying a sparse matrix."""
        if not self._is_sparse:
            return weights @ self.matrix
        rows, columns = np.divmod(self.cells, self.width)
        sums = np.array(
            [
                np.bincount(columns, w.take(rows) * self.cell_values, self.width)
                for w in weights
            ],
            float,
        )
        sums[:, : self.numbers.shape[1]] = weights @ self.numbers
        return sums

    @property
    def _is_sparse(self) -> bool:
        return (
            self.numbers.size + len(self.cells)
            < _SPARSE_DENSITY_THRESHOLD * self.size * self.width
        )

    def remembered(self, key: str, owner: Any, compute: Callable[[], Any]) -> Any:
        """Return the value cached under ``key``, recomputing it if it is missing or has a different ``owner``."""
        if key not in self.memo or self.memo[key][0] is not owner:
            self.memo[key] = owner, compute()
        return self.memo[key][1]

    def __getstate__(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self)}


class StateUpdate(NamedTuple):
    """A request to update every block's ``state`` instead of aggregating over the blocks."""

    change: Callable[[Block], None]


@dataclass(frozen=True)
class ReduceQuery:
    """A query whose sum (about ``n_bytes``) stays on the executors. Only ``decide(sum)`` is returned to the driver."""

    question: Callable[[Block], Any]
    decide: Callable[[Any], Any]
    n_bytes: int

    def __call__(self, block: Block) -> Any:
        return self.question(block)


@dataclass(frozen=True)
class KeyedReduceQuery(ReduceQuery):
    """A query that emits (integer key, sum) pairs, each finalised in its own task. The result is a dict by key."""


Procedure = Generator[Callable[[Block], Any] | StateUpdate, Any, Any]


def column_moments(block: Block) -> Moments:
    return Moments.of(block.matrix, crossed=False, weights=block.weight)


def joint_moments(block: Block) -> Moments:
    """Return the moments of the matrix with the target appended as the last column."""
    return Moments.of(
        np.column_stack([block.matrix, block.target]), weights=block.weight
    )


def value_counts(block: Block) -> tuple[ValueCounts, ...]:
    return tuple(map(ValueCounts.of, block.numbers.T))


def sample_rows(size: int, block: Block) -> PrioritySample:
    return PrioritySample.of(size, block.seed, block.matrix)


def run_on_block(procedure: Procedure, block: Block) -> Any:
    """Run a procedure locally on a single block that holds all its rows."""
    response = None
    try:
        while True:
            request = procedure.send(response)
            response = (
                request.change(block)
                if isinstance(request, StateUpdate)
                else request(block)
            )
            if isinstance(request, KeyedReduceQuery):
                response = {subkey: request.decide(total) for subkey, total in response}
            elif isinstance(request, ReduceQuery):
                response = request.decide(response)
    except StopIteration as stop:
        return stop.value


def serialize_block(unit: int, block: Block) -> pa.RecordBatch:
    return pa.record_batch(
        {"unit": pa.array([unit], pa.int32()), "block": [pickle.dumps(block)]}
    )


class BlockTable:
    """A DataFrame of blocks tagged with a unit id, such as a fold. As a context manager, it unpersists them on exit.

    Lost blocks are recomputed from their lineage, which is truncated by a reliable checkpoint every few updates.
    """

    def __init__(self, blocks: DataFrame, n_partitions: int | None = None):
        self.blocks = blocks
        self.n_partitions = n_partitions
        self.n_updates = 0

    def __enter__(self) -> BlockTable:
        return self

    def __exit__(self, *error) -> None:
        self.blocks.unpersist()

    def run(self, procedures: Sequence[tuple[int, Procedure]]) -> list[Any]:
        """Run procedures concurrently, each on the blocks of its unit. The result is None if a unit has no rows.

        When query results exceed the per-pass budget, as at deep tree levels, later procedures are deferred.
        """
        results = [None] * len(procedures)
        requests = {}
        responses = dict.fromkeys(range(len(procedures)))
        estimated_bytes = np.zeros(len(procedures))
        while True:
            for index, response in responses.items():
                estimated_bytes[index] = size_of(response)
                try:
                    requests[index] = procedures[index][1].send(response)
                except StopIteration as stop:
                    results[index] = stop.value
            if not requests:
                return results
            update_indices = [
                i for i in requests if isinstance(requests[i], StateUpdate)
            ]
            reduce_queries = {
                i: request
                for i, request in requests.items()
                if isinstance(request, ReduceQuery)
            }
            estimated_bytes[list(reduce_queries)] = [
                query.n_bytes for query in reduce_queries.values()
            ]
            pending = sorted(requests)
            scheduled = pending[
                : estimated_bytes[pending].cumsum().searchsorted(_RESULT_BYTES_PER_PASS)
                + 1
            ]
            requests_by_unit = defaultdict(dict)
            for index in update_indices or scheduled:
                requests_by_unit[procedures[index][0]][index] = requests.pop(index)
            if update_indices:
                self._update(requests_by_unit)
                responses = dict.fromkeys(update_indices)
            else:
                queried_df = self.blocks.where(
                    f"unit IN ({', '.join(map(str, requests_by_unit))})"
                )
                finalisers = {
                    index: reduce_queries[index].decide
                    for index in scheduled
                    if index in reduce_queries
                }
                finalise = (
                    partial(_finalise_aggregate, finalisers) if finalisers else None
                )
                totals = sum_batches(
                    queried_df,
                    partial(_run_block_queries, requests_by_unit),
                    self.n_partitions,
                    finalise,
                )
                responses = _group_results_by_procedure(totals, reduce_queries)

    def _update(self, updates: dict[int, dict[int, StateUpdate]]) -> None:
        previous_df = self.blocks
        self.n_updates = self.n_updates + 1
        updated_df = previous_df.mapInArrow(
            partial(_apply_updates, updates), BLOCK_SCHEMA
        )
        if self.n_updates % _UPDATES_PER_CHECKPOINT == 0:
            updated_df = materialize(updated_df)
        self.blocks = updated_df.persist()
        self.blocks.count()
        previous_df.unpersist()


def iter_serialized_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Buffer]]:
    return (
        (unit.as_py(), payload.as_buffer())
        for unit, payload in zip(batch["unit"], batch["block"])
    )


def _run_block_queries(
    questions: dict[int, dict[int, Callable]], batch: pa.RecordBatch
) -> Iterator[tuple[int, Any]]:
    for unit, payload in iter_serialized_blocks(batch):
        if unit in questions:
            block = pickle.loads(payload)
            for index, query in questions[unit].items():
                if isinstance(query, KeyedReduceQuery):
                    yield from (
                        (index + subkey * _KEY_STRIDE, value)
                        for subkey, value in query(block)
                    )
                else:
                    yield index, query(block)


def _finalise_aggregate(deciders: dict[int, Callable], key: int, total: Any) -> Any:
    index = key % _KEY_STRIDE
    return deciders[index](total) if index in deciders else total


def _group_results_by_procedure(
    totals: dict[int, Any], reduce_queries: dict[int, ReduceQuery]
) -> dict[int, Any]:
    results = {}
    for key, total in totals.items():
        subkey, index = divmod(key, _KEY_STRIDE)
        if isinstance(reduce_queries.get(index), KeyedReduceQuery):
            results.setdefault(index, {})[subkey] = total
        else:
            results[index] = total
    return results


def _apply_updates(
    updates: dict[int, dict[int, StateUpdate]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for unit, payload in iter_serialized_blocks(batch):
            block = pickle.loads(payload)
            for update in updates.get(unit, {}).values():
                update.change(block)
            yield serialize_block(unit, block)
