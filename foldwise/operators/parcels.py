"""Serialise rows of point tables into compressed binary blocks to reduce shuffle size.

Coordinates derived from ratings, counts and indicators have low cardinality, so each block is dictionary-encoded: it
stores the distinct values once and each dimension as small integer codes. The encoding is lossless.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import contiguous, to_list_array, group_indices_by_value
from foldwise.functions.compact import compress_arrays, narrow, restored
from foldwise.operators.points import POINT
from foldwise.runtime import ship_package

PACKED_ROWS = "_parcel"

_BYTES_PER_CHUNK = 2**25


def pack_rows(points: DataFrame, key_column: str) -> DataFrame:
    """Pack the other columns into one or more ``PACKED_ROWS`` blocks per value of the integer ``key_column``."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            rows, indices_by_key = table.drop_columns(key_column), dict(
                group_indices_by_value(table[key_column].to_numpy())
            )
            blocks = [
                _parcel(rows.take(indices)) for indices in indices_by_key.values()
            ]
            yield pa.record_batch(
                {
                    key_column: pa.array(list(indices_by_key), pa.int32()),
                    PACKED_ROWS: blocks,
                }
            )

    ship_package(points.sparkSession)
    return points.mapInArrow(pack_batches, f"{key_column} int, {PACKED_ROWS} binary")


def unpack_rows(blocks: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Deserialise the non-null blocks into one table, or return an empty table with ``schema`` if there are none."""
    return pa.concat_tables(
        [*map(_deserialise_rows, blocks.drop_null().to_pylist())]
        or [schema.empty_table()]
    ).combine_chunks()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer = [*buffer, batch]
        n_bytes = n_bytes + batch.nbytes
        if n_bytes >= _BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _parcel(rows: pa.Table) -> bytes:
    encoded = (
        contiguous(rows[POINT]).flatten().dictionary_encode(null_encoding="encode")
    )
    pickled = pickle.dumps(
        (rows.drop_columns(POINT), rows.column_names.index(POINT), encoded.dictionary)
    )
    return compress_arrays(
        np.frombuffer(pickled, np.uint8),
        narrow(encoded.indices.to_numpy()).reshape(len(rows), -1).T,
    )


def _deserialise_rows(parcel: bytes) -> pa.Table:
    pickled, codes = restored(parcel)
    rows, column_index, dictionary = pickle.loads(pickled)
    return rows.add_column(
        column_index,
        POINT,
        to_list_array(
            dictionary.take(codes.T.ravel()), np.full(codes.shape[1], len(codes))
        ),
    )
