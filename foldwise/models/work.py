"""The plan for training candidate models across resamples, and the functions that Spark tasks run to execute it."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.arrow import (
    contiguous,
    from_floats,
    rebatch_to_tables,
    group_indices_by_value,
    to_floats,
)
from foldwise.models.base import Learner, ModelPart, Share
from foldwise.models.blocks import Block, Procedure, serialize_block, run_on_block
from foldwise.models.design import INPUTS_COLUMN, TARGET_COLUMN, Design
from foldwise.models.encoding import Encoding
from foldwise.models.trees.merging import deduplicate_codes, merged
from foldwise.runtime import get_parallelism, get_rows_per_task
from foldwise.stack import IN_FIT_SET, RESAMPLE, SEED, WEIGHT

CANDIDATE = "_candidate"
UNIT = "_unit"

_VALUES_PER_TASK_ROW = 32
_MIN_CORE_UTILISATION = 0.9
_MAX_ROWS_PER_CHUNK = 2**17
# Contributions are rounded to this fixed-point grid before Spark sums them, so the result is independent of their order.
_SUM_GRID = 2.0**40


@dataclass(frozen=True)
class TrainingPlan:
    """Divides training into units. Unit u is the u-th resample that has training rows."""

    candidates: Sequence[Learner]
    encodings: dict[int, Encoding]
    pieces: int
    task_rows: float

    @classmethod
    def of(cls, design: Design, candidates: Sequence[Learner]) -> TrainingPlan:
        spark = design.stack.rows.sparkSession
        family = type(candidates[0])
        encodings = {
            resample: encoding
            for resample, encoding in design.encodings.items()
            if encoding.n_fitted
        }
        width = max(
            (
                family.values_per_row(candidates, encoding)
                for encoding in encodings.values()
            ),
            default=0,
        )
        task_rows = get_rows_per_task(spark) / max(width / _VALUES_PER_TASK_ROW, 1)
        return cls(
            list(candidates),
            encodings,
            _choose_tasks_per_unit(len(encodings), get_parallelism(spark)),
            task_rows,
        )

    @property
    def family(self) -> type[Learner]:
        return type(self.candidates[0])

    @property
    def resamples(self) -> list[int]:
        return list(self.encodings)

    @property
    def n_units(self) -> int:
        return len(self.encodings)

    @property
    def takes_many_passes(self) -> bool:
        is_small = all(
            encoding.n_fitted <= self.family.slow_up_to_rows
            for encoding in self.encodings.values()
        )
        return is_small or self.family.takes_many_passes(self.candidates)

    @property
    def trains_in_tasks(self) -> bool:
        if self.n_units == 1 and self.family.spreads_single_fit:
            return False
        row_counts = [encoding.n_fitted for encoding in self.encodings.values()]
        return (
            self.takes_many_passes
            and max(row_counts, default=math.inf) <= self.task_rows
        )

    @property
    def scores_in_tasks(self) -> bool:
        """Whether each unit's assessment set is small enough to replicate to all of its tasks."""
        fits_in_task = all(
            encoding.n_assessed <= self.task_rows
            for encoding in self.encodings.values()
        )
        return (
            self.trains_in_tasks
            and fits_in_task
            and not any(c.adjusting_neighbours for c in self.candidates)
        )

    def resample_bytes(self, candidates: Sequence[Learner]) -> int:
        """Return the maximum combined size, in bytes, of the candidates' models on any one resample."""
        return max(
            (
                self.family.joint_bytes(candidates, encoding)
                for encoding in self.encodings.values()
            ),
            default=1,
        )

    @cached_property
    def n_procedures(self) -> int:
        return len(self.procedures(0)) if self.n_units else 0

    @property
    def tasks_per_unit(self) -> int:
        return min(self.pieces, self.n_procedures)

    @property
    def output_columns(self) -> list[str]:
        return [f"_output_{i}" for i in range(self.encoding_of(0).n_outputs)]

    def resample_of(self, unit: int) -> int:
        return self.resamples[unit]

    def encoding_of(self, unit: int) -> Encoding:
        return self.encodings[self.resample_of(unit)]

    def procedures(self, unit: int, n_merged: int | None = None) -> list[Procedure]:
        workload = Share(
            self.encoding_of(unit),
            self.pieces,
            self.trains_in_tasks,
            n_merged,
            not self.trains_in_tasks,
        )
        return self.family.procedures(self.candidates, workload)

    def block_of(self, unit: int, rows: pa.Table) -> Block:
        encoding = self.encoding_of(unit)
        rows = rows.filter(encoding.is_complete(contiguous(rows[INPUTS_COLUMN])))
        block = encoding.block(contiguous(rows[INPUTS_COLUMN]))
        block.target = to_floats(rows[TARGET_COLUMN])
        block.seed = rows[SEED].to_numpy().view(np.uint64)
        if encoding.needs.weights and WEIGHT in rows.schema.names:
            block.weight = to_floats(rows[WEIGHT])
        return block

    def training_block(self, unit: int, rows: pa.Table) -> Block:
        block = self.block_of(unit, rows)
        return merged(block) if self.family.takes_merged_rows else block

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialise a partition's rows into blocks of bounded size. Blocks are largest when the input is sorted by unit."""
        chunk_rows = min(
            self.n_units * self.encoding_of(0).block_rows, _MAX_ROWS_PER_CHUNK
        )
        tables = map(pa.Table.combine_chunks, rebatch_to_tables(chunk_rows, batches))
        groups = (
            (unit, t.take(indices))
            for t in tables
            for unit, indices in group_indices_by_value(t[UNIT].to_numpy())
        )
        for unit, unit_groups in groupby(groups, key=lambda group: group[0]):
            unit_batches = (
                batch for _, table in unit_groups for batch in table.to_batches()
            )
            for rows in rebatch_to_tables(
                self.encoding_of(unit).block_rows, unit_batches
            ):
                block = self.training_block(unit, rows)
                if block.size:
                    yield serialize_block(unit, block)

    def train_task(self, task: int, rows: pa.Table) -> Iterator[ModelPart]:
        unit, shard = divmod(task, self.tasks_per_unit)
        block = self.training_block(unit, rows.filter(rows[IN_FIT_SET]).sort_by(SEED))
        for procedure in (
            self.procedures(unit, block.size)[shard :: self.tasks_per_unit]
            if block.size
            else ()
        ):
            yield run_on_block(procedure, block)

    def assess_task(
        self, task: int, rows: pa.Table, passthrough_columns: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Score each model part as soon as it is trained, to avoid holding a grid's thousands of trees in memory."""
        encoding = self.encoding_of(task // self.tasks_per_unit)
        assessment_rows = rows.filter(pc.invert(rows[IN_FIT_SET]))
        is_complete = encoding.is_complete(contiguous(assessment_rows[INPUTS_COLUMN]))
        block = encoding.block(
            contiguous(assessment_rows[INPUTS_COLUMN].filter(is_complete))
        )
        inverse_indices = slice(None)
        if not encoding.needs.matrix:
            codes, inverse_indices = deduplicate_codes(block.codes)
            block = Block(codes.shape[1], codes=codes)
        totals = defaultdict(float)
        for part in self.train_task(task, rows) if len(assessment_rows) else ():
            for candidate, contribution in zip(part.candidates, part.predict(block)):
                totals[candidate] += contribution
        id_columns = {
            name: contiguous(assessment_rows[name])
            for name in [RESAMPLE, *passthrough_columns]
        }
        for candidate, total in totals.items():
            outputs = np.full((len(assessment_rows), encoding.n_outputs), np.nan)
            outputs[is_complete] = (
                np.round(total[inverse_indices] * _SUM_GRID) / _SUM_GRID
            )
            values = dict(zip(self.output_columns, map(from_floats, outputs.T)))
            yield pa.record_batch(
                {
                    **id_columns,
                    CANDIDATE: np.full(len(assessment_rows), candidate, np.int32),
                    **values,
                }
            )


def _choose_tasks_per_unit(n_units: int, n_cores: int) -> int:
    """Return the fewest tasks per unit that meet the core utilisation target, since larger tasks vectorise better."""
    options = (
        (n_tasks, max(n_units, 1) * n_tasks / n_cores)
        for n_tasks in range(1, n_cores + 1)
    )
    return next(
        n_tasks
        for n_tasks, n_waves in options
        if n_waves / math.ceil(n_waves) >= _MIN_CORE_UTILISATION
    )
