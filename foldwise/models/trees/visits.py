"""Distributed forest scoring: route rows to the forest's fragments and aggregate the partial sums they return.

Rows are deduplicated by bin codes before the shuffle and split into numbered *chunks*. Each request from a chunk to a
fragment, and each response, is one compressed message. Tasks pre-aggregate their responses before shuffling them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import (
    call_arrow_udf,
    contiguous,
    from_matrix,
    group_indices_by_value,
)
from foldwise.functions.compact import delta_encode, compress_arrays, narrow, restored
from foldwise.functions.sql import aggregate, to_sql_literal, derive
from foldwise.models.encoding import CODE_TYPE, Encoding
from foldwise.models.trees.pieces import ForestFragment, ScoringRequest
from foldwise.operators.joins import join_sized_lookup
from foldwise.runtime import materialize, get_parallelism, get_shuffle_partitions
from foldwise.stack import RESAMPLE

SUMS = "_forest_sums"
MESSAGE_SCHEMA = "batch long, cell long, task long, chunk long, payload binary"
# Sentinel chunk ID for the messages used to build a fragment. They sort before the fragment's scoring requests.
FRAGMENT_DATA_CHUNK = -1

_CODES = "_forest_codes"
_RESPONSE_SCHEMA = "chunk long, payload binary"
_MIN_CHUNK_ROWS = 2**13
_MAX_BUFFERED_SUMS = 2**23
_TREES_PER_SUM = 32

# Maps a request's batch, cell and chunk to its ``task``.
TaskAssigner = Callable[[int, int, int], int]


@dataclass(frozen=True)
class ScoringRows:
    """The ``rows`` with their bin codes, the deduplicated codes in ``chunks``, and the distinct ``counts`` per resample."""

    rows: DataFrame
    chunks: DataFrame
    counts: dict[int, int]
    n_columns: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        encodings: dict[int, Encoding],
        condition: str,
        chunk_rows: int,
    ) -> ScoringRows:
        """Encode and chunk the rows. Rows that fail ``condition``, or whose resample has no training rows, get null sums."""
        spark = rows.sparkSession
        first_encoding = next(iter(encodings.values()))
        n_columns = max(first_encoding.width, 1)
        resample_expr = f"if({condition}, {RESAMPLE}, -1)"
        codes = call_arrow_udf(
            spark,
            partial(_encode_inputs, encodings, n_columns),
            "binary",
            resample_expr,
            first_encoding.inputs,
        )
        rows = materialize(rows.withColumn(_CODES, codes))
        distinct_df = materialize(rows.select(RESAMPLE, _CODES).dropna().distinct())
        counts = dict(aggregate(distinct_df, [RESAMPLE], n="count(*)").collect())

        chunk_rows = min(
            chunk_rows,
            max(
                max(counts.values(), default=0) // get_parallelism(spark) + 1,
                _MIN_CHUNK_ROWS,
            ),
        )
        bounds = [
            0,
            *accumulate(
                math.ceil(counts.get(r, 0) / chunk_rows)
                for r in range(max(encodings) + 1)
            ),
        ]
        start, end = (
            f"{to_sql_literal(bounds, 'array<int>')}[{RESAMPLE} + {offset}]"
            for offset in (0, 1)
        )
        bucketed_df = derive(
            distinct_df,
            chunk=f"{start} + int(pmod(xxhash64({_CODES}), {end} - {start}))",
        )
        by_chunk = bucketed_df.repartitionById(
            choose_task_count(rows, bounds[-1]), "chunk"
        ).groupBy("chunk")
        chunks = by_chunk.applyInArrow(
            lambda table: _pack_chunk(n_columns, table),
            "chunk long, resample long, codes binary",
        )
        return cls(rows, materialize(chunks), counts, n_columns)

    def visits(
        self, top_fragments: Sequence[dict], assign_task: TaskAssigner
    ) -> DataFrame:
        """Build the requests that route each chunk's rows from the stored top fragments to those holding their leaves."""

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, cell, chunk, size, request in (
                routed
                for chunks in batches
                for routed in route_requests(top_fragments, chunks)
            ):
                arrays = (
                    np.array([size]),
                    delta_encode(request.rows),
                    narrow(request.codes),
                    delta_encode(request.row),
                    request.root,
                )
                yield build_message(
                    batch,
                    cell,
                    assign_task(batch, cell, chunk),
                    chunk,
                    compress_arrays(*arrays),
                )

        chunks_df = self.chunks.where(
            self.chunks.resample.isin(
                *{fragment["resample"] for fragment in top_fragments}
            )
        )
        return chunks_df.mapInArrow(build_requests, MESSAGE_SCHEMA)

    def with_sums(self, answers: DataFrame, width: int, n_trees: int) -> DataFrame:
        """Join the summed responses to the rows as ``SUMS``. With many trees, each chunk is summed across several tasks."""

        def sum_responses(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _combine_responses(
                (row["chunk"], *_decode_response(row["payload"]))
                for row in _iter_rows(batches)
            )

        salted_df = derive(
            answers,
            slot=f"spark_partition_id() % {math.ceil(n_trees / _TREES_PER_SUM)}",
        )
        subtotals_df = salted_df.groupBy("chunk", "slot").applyInArrow(
            sum_responses, _RESPONSE_SCHEMA
        )
        cogrouped = self.chunks.groupBy("chunk").cogroup(subtotals_df.groupBy("chunk"))
        schema = f"{RESAMPLE} int, {_CODES} binary, {SUMS} array<double>"
        sums_df = materialize(cogrouped.applyInArrow(_sum_responses_by_codes, schema))
        n_bytes = sum(self.counts.values()) * (2 * self.n_columns + 8 * width + 24)
        return join_sized_lookup(self.rows, sums_df, [RESAMPLE, _CODES], n_bytes).drop(
            _CODES
        )


def choose_task_count(df: DataFrame, n_groups: int) -> int:
    return min(
        max(n_groups, 1),
        max(
            2 * get_parallelism(df.sparkSession),
            get_shuffle_partitions(df.sparkSession),
        ),
    )


def build_message(
    batch: int, cell: int, task: int, chunk: int, payload: bytes
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "batch": [batch],
            "cell": [cell],
            "task": [task],
            "chunk": [chunk],
            "payload": [payload],
        }
    )


def route_requests(
    top_fragments: Sequence[dict], chunks: pa.RecordBatch
) -> Iterator[tuple[int, int, int, int, ScoringRequest]]:
    """Yield (batch, cell, chunk, chunk size, request) for every scoring request from the given chunks."""
    for chunk in _iter_rows([chunks]):
        (codes,) = restored(chunk["codes"])
        for fragment in (
            fragment
            for fragment in top_fragments
            if fragment["resample"] == chunk["resample"]
        ):
            for cell, request in ForestFragment.read(fragment).visits(codes):
                yield fragment["batch"], cell, chunk["chunk"], codes.shape[1], request


def process_requests(
    messages: DataFrame,
    width: int,
    build_fragment: Callable[[int, int, list[dict]], ForestFragment],
) -> DataFrame:
    """Score requests that are co-partitioned with their fragment's data. Each task holds one fragment at a time."""

    def score_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (batch, cell), cell_messages in groupby(
            _iter_rows(batches), itemgetter("batch", "cell")
        ):
            fragment_data, fragment = [], None
            for message in cell_messages:
                if message["chunk"] == FRAGMENT_DATA_CHUNK:
                    fragment_data.append(message)
                    continue
                fragment = fragment or build_fragment(batch, cell, fragment_data)
                size, row_deltas, codes, local_row_deltas, root = restored(
                    message["payload"]
                )
                request = ScoringRequest(
                    row_deltas.cumsum(),
                    codes.astype(CODE_TYPE),
                    local_row_deltas.cumsum(),
                    root,
                )
                sums = np.zeros((width, len(row_deltas)))
                sums[fragment.outputs] = fragment.sums(request).T
                yield message["chunk"], size.item(), request.rows, sums

    sorted_df = messages.sortWithinPartitions("batch", "cell", "chunk")
    return sorted_df.mapInArrow(
        lambda batches: _combine_responses(score_requests(batches)), _RESPONSE_SCHEMA
    )


def _combine_responses(answers: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Sum responses by chunk. Once the buffer is full, responses for unbuffered chunks pass through unaggregated."""
    buffers, n_buffered = {}, 0
    for chunk, size, rows, sums in answers:
        if chunk not in buffers and n_buffered < _MAX_BUFFERED_SUMS:
            buffers[chunk] = np.zeros((len(sums), size))
            n_buffered += buffers[chunk].size
        if chunk in buffers:
            for total, partial_sum in zip(buffers[chunk], sums):
                np.add.at(total, rows, partial_sum)
        else:
            yield _encode_response(chunk, size, rows, sums)
    for chunk, totals in buffers.items():
        rows = np.flatnonzero(totals.any(axis=0))
        yield _encode_response(chunk, totals.shape[1], rows, totals.take(rows, axis=1))


def _encode_response(
    chunk: int, size: int, rows: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "chunk": [chunk],
            "payload": [compress_arrays(np.array([size]), delta_encode(rows), sums)],
        }
    )


def _decode_response(payload: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    size, row_deltas, sums = restored(payload)
    return size.item(), row_deltas.cumsum(), sums


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _encode_inputs(
    encodings: dict[int, Encoding],
    n_columns: int,
    resamples: pa.Array,
    inputs: pa.StructArray,
) -> pa.Array:
    codes = np.zeros((n_columns, len(inputs)), CODE_TYPE)
    null_mask = np.ones(len(inputs), bool)
    for resample, rows in group_indices_by_value(resamples.to_numpy()):
        if resample in encodings and encodings[resample].n_fitted:
            codes[:, rows], null_mask[rows] = (
                encodings[resample].block(inputs.take(rows)).codes,
                False,
            )
    return _codes_to_binary(codes).take(
        pa.array(np.arange(len(null_mask)), mask=null_mask)
    )


def _codes_to_binary(codes: np.ndarray) -> pa.Array:
    binary_type = pa.binary(codes.itemsize * len(codes))
    return pa.Array.from_buffers(
        binary_type, codes.shape[1], [None, pa.py_buffer(codes.T.tobytes())]
    ).cast(pa.binary())


def _pack_chunk(n_columns: int, table: pa.Table) -> pa.Table:
    sorted_codes = contiguous(table[_CODES]).sort()
    codes = (
        np.frombuffer(sorted_codes.buffers()[2], CODE_TYPE, len(table) * n_columns)
        .reshape(-1, n_columns)
        .T
    )
    id_columns = {
        "chunk": [table["chunk"][0].as_py()],
        "resample": [table[RESAMPLE][0].as_py()],
    }
    return pa.table({**id_columns, "codes": [compress_arrays(codes)]})


def _sum_responses_by_codes(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    (chunk,) = chunks.to_pylist()
    (codes,) = restored(chunk["codes"])
    totals = None
    for size, rows, sums in (
        _decode_response(payload.as_py()) for payload in answers["payload"]
    ):
        totals = np.zeros((size, len(sums))) if totals is None else totals
        totals[rows] += sums.T
    resample = np.full(len(totals), chunk["resample"], np.int32)
    return pa.table(
        {RESAMPLE: resample, _CODES: _codes_to_binary(codes), SUMS: from_matrix(totals)}
    )
