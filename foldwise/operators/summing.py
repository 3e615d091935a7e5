"""Mergeable aggregates, computed per Arrow batch with NumPy and combined across batches and partitions."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwise.functions.arrow import rebatch_to_tables
from foldwise.runtime import get_parallelism, ship_package

FAN_IN = 16
MAX_VALUE_CELLS = 4096
_PARTIAL_SUMS_SCHEMA = "key bigint, source int, sums binary"

BatchAggregator = Callable[[pa.RecordBatch], Iterable[tuple[int, Any]]]
Finalizer = Callable[[int, Any], Any]


def sum_batches(
    df: DataFrame,
    summarise: BatchAggregator,
    n_partitions: int | None = None,
    finish: Finalizer | None = None,
    batch_rows: int | None = None,
) -> dict[int, Any]:
    """Sum by key the (key, value) pairs that ``summarise`` yields for each batch of ``df``.

    Values must support ``+``, or be tuples of values that do, and their size must not depend on the row count.
    Partial sums are tree-reduced separately per key, so no process receives many partial sums for every key.
    With ``finish``, each total stays on the executor that computes it, and only ``finish(key, total)`` is collected.
    If values are expensive to add, set ``batch_rows`` to use larger batches than Spark's.
    """
    ship_package(df.sparkSession)
    partials_per_key = n_partitions or df.rdd.getNumPartitions()
    partials_df = df.mapInArrow(
        partial(_sum_partition, summarise, None, batch_rows=batch_rows),
        _PARTIAL_SUMS_SCHEMA,
    )
    is_merged = partials_per_key <= FAN_IN and not finish
    while not is_merged:
        n_partitions = max(
            partials_per_key, min(FAN_IN, get_parallelism(df.sparkSession))
        )
        partials_per_key = max(math.ceil(partials_per_key / FAN_IN), 1)
        is_merged = partials_per_key == 1
        partition_id = expr(
            f"int((key * {partials_per_key} + pmod(hash(source), {partials_per_key})) % {n_partitions})"
        )
        shuffled_df = partials_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("key", "source")
        partials_df = shuffled_df.mapInArrow(
            partial(_sum_partition, _deserialize_sums, finish if is_merged else None),
            _PARTIAL_SUMS_SCHEMA,
        )
    return _total(_deserialize_sums, partials_df.toArrow().to_batches())


def size_of(value: Any) -> int:
    """Return the total size in bytes of the arrays in an aggregate value."""
    return (
        sum(map(size_of, value))
        if isinstance(value, tuple)
        else getattr(value, "nbytes", 0)
    )


def _total(summarise: BatchAggregator, batches: Iterable[pa.RecordBatch]) -> dict:
    totals = {}
    for batch in batches:
        for key, value in summarise(batch):
            totals[key] = _add(totals[key], value) if key in totals else value
    return totals


def _add(a: Any, b: Any) -> Any:
    return tuple(map(_add, a, b)) if isinstance(a, tuple) else a + b


def _sum_partition(
    summarise: BatchAggregator,
    finish: Finalizer | None,
    batches: Iterator[pa.RecordBatch],
    batch_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    if batch_rows:
        batches = (
            batch
            for table in rebatch_to_tables(batch_rows, batches)
            for batch in table.combine_chunks().to_batches()
        )
    totals = {
        key: finish(key, total) if finish else total
        for key, total in _total(summarise, batches).items()
    }
    if totals:
        partition_ids = np.full(len(totals), TaskContext.get().partitionId(), np.int32)
        yield pa.record_batch(
            {
                "key": list(totals),
                "source": partition_ids,
                "sums": list(map(pickle.dumps, totals.values())),
            }
        )


def _deserialize_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, Any]]:
    return (
        (key.as_py(), pickle.loads(sums.as_buffer()))
        for key, sums in zip(batch["key"], batch["sums"])
    )


@dataclass(frozen=True)
class Moments:
    """Column means and the scatter matrix (or only its diagonal), with a numerically stable merge (Chan et al. 1979)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, crossed: bool = True, weights: np.ndarray | None = None
    ) -> Moments:
        n = len(values) if weights is None else int(weights.sum())
        mean = values.mean(axis=0) if weights is None else weights @ values / n
        centred = (
            values - mean
            if weights is None
            else (values - mean) * np.sqrt(weights)[:, None]
        )
        scatter = (
            centred.T @ centred if crossed else np.einsum("ij,ij->j", centred, centred)
        )
        return cls(n, mean, scatter, values.min(axis=0), values.max(axis=0))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        delta_products = (
            np.outer(delta, delta) if self.scatter.ndim == 2 else delta * delta
        )
        scatter = self.scatter + other.scatter + delta_products * (self.n * other.n / n)
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return Moments(n, self.mean + delta * (other.n / n), scatter, *bounds)

    @property
    def varies(self) -> np.ndarray:
        return self.low < self.high

    @property
    def products(self) -> np.ndarray:
        """The centred cross-products, exactly zero for constant columns."""
        return self.scatter * np.outer(self.varies, self.varies)

    def scale(self, sample: bool = False) -> np.ndarray:
        """Return the standard deviations, using infinity for constant columns so that they standardise to zero."""
        sum_of_squares = (
            np.diagonal(self.scatter) if self.scatter.ndim == 2 else self.scatter
        )
        return np.where(
            self.varies, np.sqrt(sum_of_squares / max(self.n - sample, 1)), np.inf
        )


@dataclass(frozen=True)
class PrioritySample:
    """The ``size`` rows with the lowest priority. With hashed priorities, the sample is independent of partitioning."""

    size: int
    priority: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, size: int, priority: np.ndarray, rows: np.ndarray) -> PrioritySample:
        sample_indices = np.argsort(priority, kind="stable")[:size]
        return cls(size, priority[sample_indices], rows[sample_indices])

    def __add__(self, other: PrioritySample) -> PrioritySample:
        return PrioritySample.of(
            self.size,
            np.append(self.priority, other.priority),
            np.vstack([self.rows, other.rows]),
        )


@dataclass(frozen=True)
class ValueCounts:
    """A mergeable histogram of all values in a column, as ascending bins with a count, minimum and maximum.

    With up to ``MAX_VALUE_CELLS`` distinct values, each has its own bin. Beyond that, values share a bin if they differ
    only in their lowest ``dropped_bits`` bits, dropping as few as the limit allows. Bins do not depend on partitioning.
    """

    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_missing: int
    dropped_bits: int = 0

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray | None = None) -> ValueCounts:
        finite_mask = np.isfinite(values)
        distinct, counts = np.unique(values[finite_mask] + 0.0, return_counts=True)
        if weights is not None:
            counts = np.bincount(
                distinct.searchsorted(values[finite_mask]), weights[finite_mask]
            ).astype(np.int64)
        n = len(values) if weights is None else weights.sum()
        return cls(counts, distinct, distinct, n - counts.sum())._merged()

    def __add__(self, other: ValueCounts) -> ValueCounts:
        order = np.argsort(np.append(self.low, other.low))
        bin_arrays = (
            np.append(getattr(self, name), getattr(other, name))[order]
            for name in ("counts", "low", "high")
        )
        dropped_bits = max(self.dropped_bits, other.dropped_bits)
        return ValueCounts(
            *bin_arrays, self.n_missing + other.n_missing, dropped_bits
        )._merged()

    def cells_at(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the indices of the bins that contain the given quantiles of the non-missing values."""
        return np.searchsorted(
            np.cumsum(self.counts), probabilities * self.counts.sum()
        )

    def _merged(self) -> ValueCounts:
        if not len(self.counts):
            return self
        bits = self.low.view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        dropped_bits = self.dropped_bits
        if len(bit_diffs) >= MAX_VALUE_CELLS:
            dropped_bits = max(
                dropped_bits, int(np.sort(bit_diffs)[-MAX_VALUE_CELLS]).bit_length()
            )
        bin_starts = np.append(0, np.flatnonzero(bit_diffs >> dropped_bits) + 1)
        counts = np.add.reduceat(self.counts, bin_starts)
        high = np.maximum.reduceat(self.high, bin_starts)
        return ValueCounts(
            counts, self.low[bin_starts], high, self.n_missing, dropped_bits
        )
