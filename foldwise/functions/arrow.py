"""Helpers for converting columns between Spark, Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from foldwise.runtime import ship_package


def call_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *arg_exprs: str,
) -> Column:
    """Apply ``func`` to the given SQL expressions as a vectorized Arrow UDF, one batch at a time."""

    def process_batch(*arrays):
        return func(*arrays)

    ship_package(spark)
    return arrow_udf(process_batch, return_type)(*map(expr, arg_exprs))


def contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_floats(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a float64 NumPy array, mapping null to NaN."""
    return (
        contiguous(column).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = to_floats(contiguous(column).flatten())
    return values.reshape(len(column), len(values) // max(len(column), 1))


def from_floats(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to a float64 Arrow column, mapping NaN to null."""
    return pa.array(values.astype(float, copy=False), from_pandas=True)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row, mapping NaN to null."""
    return to_list_array(
        from_floats(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer in ``values`` with the indices where it occurs, in ascending order."""
    # NumPy sorts 16-bit integers in linear time.
    fits_int16 = len(values) and -(2**15) <= values.min() and values.max() < 2**15
    order = np.argsort(values.astype(np.int16) if fits_int16 else values, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(indices):
            yield int(values[indices[0]]), indices


def rebatch_to_tables(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= batch_size:
            yield table.slice(0, batch_size)
            table = table.slice(batch_size)
        buffered_batches = table.to_batches()
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)
