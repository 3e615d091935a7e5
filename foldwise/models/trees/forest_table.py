"""A fitted forest as a table of fragments, which can be saved, loaded and scored without collecting it in one process.

A forest whose measured size is small enough is broadcast. If it is only small enough when packed, it is broadcast in
that form and tasks unpack one fragment at a time for a large chunk of rows. Larger forests stay on the executors: the
rows' distinct bin codes are routed through the top trees and shuffled to the cells they reach (see
``foldwise.models.trees.visits``). Leaf values are rounded to a binary grid, so their sums are exact and all strategies
produce identical predictions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foldwise.functions.arrow import contiguous, from_matrix, group_indices_by_value
from foldwise.functions.sql import aggregate, array, derive, number
from foldwise.models.base import SCORES_COLUMN, Model
from foldwise.models.blocks import Block
from foldwise.models.encoding import Encoding
from foldwise.models.trees.merging import deduplicate_codes
from foldwise.models.trees.pieces import TOP_TREE_CELL, ForestFragment
from foldwise.models.trees.visits import (
    FRAGMENT_DATA_CHUNK,
    SUMS,
    ScoringRows,
    process_requests,
    route_requests,
)
from foldwise.operators.reshape import union_tables
from foldwise.operators.summing import sum_batches
from foldwise.runtime import (
    get_broadcast_threshold,
    get_max_model_bytes,
    get_parallelism,
    get_rows_per_task,
    ship_package,
)
from foldwise.sources.tables import create_local_table
from foldwise.stack import RESAMPLE, FULL_DATA_RESAMPLE

ROWS_PER_VISIT = 2**18

_BYTES_PER_TASK = 2**26
_ROWS_PER_CHUNK = 250_000
# Broadcasting a packed forest avoids shuffling the rows for every tree, so it may exceed the broadcast join threshold.
_BROADCASTS_PER_FOREST = 8


@dataclass(frozen=True)
class ForestTable(Model):
    """A forest stored as a DataFrame of fragments (``pieces``), with the number of ``trees`` each candidate averages.

    ``waves`` holds the boundaries of batch ranges whose top trees are small enough to send to every task together.
    """

    pieces: DataFrame
    n_bytes: int
    waves: Sequence[int]
    trees: Sequence[int]
    packed_bytes: float = math.inf

    def split_gains(self, n_columns: int) -> np.ndarray:
        gains_df = self.pieces.where(f"resample = {FULL_DATA_RESAMPLE}").selectExpr(
            "posexplode(gains) AS (place, gain)"
        )
        gain_by_column = dict(
            aggregate(gains_df, ["place"], gain="double(float(sum(gain)))").collect()
        )
        return np.array([gain_by_column.get(i, 0.0) for i in range(n_columns)])

    def with_scores(self, rows: DataFrame, where: str = "true") -> DataFrame:
        spark = rows.sparkSession
        width = get_sum_width(self.encoding, self.n_candidates)
        if self.n_bytes <= min(
            get_broadcast_threshold(spark), get_max_model_bytes(spark) / 2
        ):
            sums_df = rows.withColumn(
                SUMS,
                self._gathered.per_row(
                    partial(_compute_local_sums, width), width, where
                ),
            )
        elif rows.isStreaming:
            raise ValueError(
                "This forest is too large to broadcast; serve it batch by batch with serving_writer."
            )
        elif self.packed_bytes <= min(
            _BROADCASTS_PER_FOREST * get_broadcast_threshold(spark),
            get_max_model_bytes(spark) / 2,
        ):
            sums_df = self._with_sums_in_place(rows, width, where)
        else:
            scoring_rows = build_scoring_rows(rows, self.encodings, where)
            partial_sums_df = union_tables(
                self._answers(scoring_rows, width, *wave)
                for wave in pairwise(self.waves)
            )
            sums_df = scoring_rows.with_sums(partial_sums_df, width, sum(self.trees))
        return add_mean_scores(sums_df, self.encodings, self.trees)

    @cached_property
    def _gathered(self) -> Model:
        """The forest collected into a local model with one part per batch, each mapping cells to fragments."""
        batches_by_resample = defaultdict(lambda: defaultdict(dict))
        for row in self.pieces.toArrow().to_pylist():
            batches_by_resample[row["resample"]][row["batch"]][row["cell"]] = (
                ForestFragment.read(row)
            )
        parts = {
            resample: list(batches.values())
            for resample, batches in batches_by_resample.items()
        }
        return Model(self.encodings, parts, self.n_candidates)

    @cached_property
    def _packed(self) -> Broadcast:
        """A broadcast of each resample's encoding and batches, each batch mapping cells to packed fragment rows."""
        batches_by_resample = defaultdict(lambda: defaultdict(dict))
        for row in self.pieces.drop("gains").toLocalIterator():
            batches_by_resample[row.resample][row.batch][row.cell] = row.asDict()
        fits = {
            resample: (self.encodings[resample], list(batches.values()))
            for resample, batches in batches_by_resample.items()
        }
        return self.pieces.sparkSession.sparkContext.broadcast(fits)

    def _with_sums_in_place(self, rows: DataFrame, width: int, where: str) -> DataFrame:
        ship_package(rows.sparkSession)
        input_df = derive(
            rows,
            _asked=f"if({where}, {RESAMPLE}, -1)",
            _asked_inputs=self.encoding.inputs,
        )
        schema = derive(rows, {SUMS: "array(0D)"}).schema.toNullable()
        return input_df.mapInArrow(
            partial(_add_packed_sums, self._packed, width), schema
        )

    def _answers(
        self, scoring_rows: ScoringRows, width: int, first_batch: int, end_batch: int
    ) -> DataFrame:
        """Compute the partial sums that one wave's cells contribute to the rows routed to them."""
        spark = scoring_rows.rows.sparkSession
        fragments_df = self.pieces.where(
            f"batch >= {first_batch} AND batch < {end_batch}"
        )
        top_trees = fragments_df.where(f"cell = {TOP_TREE_CELL}").toArrow().to_pylist()
        # Mitigate skew by replicating any cell that receives more rows than one task should hold.
        max_rows = max(get_rows_per_task(spark), ROWS_PER_VISIT)
        may_be_skewed = max(scoring_rows.counts.values(), default=0) > max_rows
        row_counts = (
            sum_batches(scoring_rows.chunks, partial(_count_rows_per_cell, top_trees))
            if may_be_skewed
            else {}
        )
        replica_counts = {
            fragment_id: math.ceil(n_rows / max_rows)
            for fragment_id, n_rows in row_counts.items()
            if n_rows > max_rows
        }
        replica_counts_df = broadcast(
            create_local_table(spark, replica_counts.items(), "piece long, copies int")
        )
        replicas_df = derive(
            fragments_df, piece="shiftleft(bigint(batch), 32) + cell"
        ).join(replica_counts_df, "piece", "left")
        replicas_df = derive(
            replicas_df,
            task="explode(sequence(0, coalesce(copies, 1) - 1))",
            chunk=str(FRAGMENT_DATA_CHUNK),
        )
        requests_df = scoring_rows.visits(
            top_trees,
            lambda batch, cell, chunk: chunk
            % replica_counts.get((batch << 32) + cell, 1),
        )

        request_bytes = (
            sum(
                scoring_rows.counts.get(top_tree["resample"], 0)
                for top_tree in top_trees
            )
            * scoring_rows.n_columns
        )
        shuffle_bytes = request_bytes + self.n_bytes * len(top_trees) / self.waves[-1]
        n_partitions = max(
            math.ceil(shuffle_bytes / _BYTES_PER_TASK), 2 * get_parallelism(spark)
        )
        messages_df = requests_df.unionByName(replicas_df, allowMissingColumns=True)
        partitioned_df = messages_df.repartition(n_partitions, "batch", "cell", "task")
        return process_requests(
            partitioned_df,
            width,
            lambda batch, cell, fragment_rows: ForestFragment.read(fragment_rows[0]),
        )


def build_scoring_rows(
    rows: DataFrame, encodings: dict[int, Encoding], where: str = "true"
) -> ScoringRows:
    return ScoringRows.of(rows, encodings, where, ROWS_PER_VISIT)


def get_sum_width(encoding: Encoding, n_candidates: int) -> int:
    """Return the number of sums per row. Binary classification only stores a sum for the second class."""
    return n_candidates * (encoding.n_outputs - (encoding.n_classes == 2))


def add_mean_scores(
    sums_df: DataFrame, encodings: dict[int, Encoding], trees: Sequence[int]
) -> DataFrame:
    """Replace ``SUMS`` with ``SCORES_COLUMN`` by averaging over each candidate's number of ``trees``."""

    def build_resample_lookup(attribute: str) -> str:
        map_entries = (
            f"{resample}, {number(getattr(resample_encoding, attribute))}"
            for resample, resample_encoding in encodings.items()
        )
        return f"map({', '.join(map_entries)})[{RESAMPLE}]"

    encoding = next(iter(encodings.values()))
    sums_per_candidate = get_sum_width(encoding, 1)
    means = [
        f"{SUMS}[{i}] / {trees[i // sums_per_candidate]}"
        for i in range(sums_per_candidate * len(trees))
    ]
    if encoding.n_classes == 2:
        scores = array(f"1 - {mean}, {mean}" for mean in means)
    elif encoding.n_classes:
        scores = array(means)
    else:
        centre, scale, low, high = (
            build_resample_lookup(f"target_{name}")
            for name in ("mean", "scale", "low", "high")
        )
        # Clamp predictions so that rounding cannot push them outside the observed outcome range.
        clamp_expr = (
            f"_mean -> if(_mean < {low}, {low}, if(_mean > {high}, {high}, _mean))"
        )
        scores = f"transform({array(f'{centre} + {scale} * ({mean})' for mean in means)}, {clamp_expr})"
    return derive(sums_df, {SCORES_COLUMN: scores}).drop(SUMS)


def _count_rows_per_cell(
    crowns: Sequence[dict], chunks: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    return (
        ((batch << 32) + cell, len(request.rows))
        for batch, cell, _, _, request in route_requests(crowns, chunks)
    )


def _add_packed_sums(
    fits: Broadcast, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        inputs = contiguous(table["_asked_inputs"])
        sums = np.full((len(table), width), np.nan)
        for resample, rows in group_indices_by_value(table["_asked"].to_numpy()):
            if resample in fits.value:
                encoding, packed_batches = fits.value[resample]
                sums[rows] = _compute_local_sums(
                    width,
                    encoding,
                    packed_batches,
                    encoding.block(inputs.take(rows)),
                    ForestFragment.read,
                )
        yield from table.drop_columns(["_asked", "_asked_inputs"]).append_column(
            SUMS, from_matrix(sums)
        ).to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= _ROWS_PER_CHUNK or n_bytes >= _BYTES_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _compute_local_sums(
    width: int,
    encoding: Encoding,
    batches: Sequence[dict],
    block: Block,
    read: Callable[[Any], ForestFragment] = lambda fragment: fragment,
) -> np.ndarray:
    codes, inverse = deduplicate_codes(block.codes)
    sums = np.zeros((codes.shape[1], width))
    for fragments in batches:
        for cell, request in read(fragments[TOP_TREE_CELL]).visits(codes):
            fragment = read(fragments[cell])
            sums[np.ix_(request.rows, fragment.outputs)] += fragment.sums(request)
    return sums.take(inverse, axis=0)
