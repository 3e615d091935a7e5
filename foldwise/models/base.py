"""Base classes and shared helpers for learners and fitted models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from foldwise.functions.arrow import call_arrow_udf, from_matrix, group_indices_by_value
from foldwise.models.blocks import Block, Procedure
from foldwise.models.encoding import Encoding, Needs
from foldwise.runtime import check_model_size
from foldwise.stack import RESAMPLE, FULL_DATA_RESAMPLE

SCORES_COLUMN = "_scores"


class ModelPart(Protocol):
    """The result of one training procedure. A candidate's prediction is the sum over the parts that include it."""

    candidates: Sequence[int]

    def predict(self, block: Block) -> np.ndarray:
        """Return contributions of shape (part's candidates, rows, outputs): one value, or one probability per class."""


class Share(NamedTuple):
    """Describes the training data and the preferred parallelism, as a number of similarly sized ``pieces`` of work.

    If rows with identical bins are merged, ``n_merged`` is the row count after merging.
    """

    encoding: Encoding
    pieces: int = 1
    in_one_block: bool = False
    n_merged: int | None = None
    is_spread: bool = False


@dataclass(frozen=True)
class Learner:
    """A model family and its hyperparameters. Instances of the same family are trained together as *candidates*."""

    takes_one_pass: ClassVar[bool] = False
    # Whether a fit on a single training set needs few enough passes to stay distributed, even on small data.
    spreads_single_fit: ClassVar[bool] = False
    # Up to this row count, a fit is so poorly determined that it needs many passes regardless of hyperparameters.
    slow_up_to_rows: ClassVar[int] = 0
    # Whether the procedures support blocks in which rows with identical bins are merged.
    takes_merged_rows: ClassVar[bool] = False

    @property
    def needs(self) -> Needs:
        """The input requirements. Candidates with equal requirements can be trained together."""
        return Needs()

    @property
    def adjusting_neighbours(self) -> int:
        """The number of nearest training rows whose residuals adjust each prediction."""
        return 0

    @property
    def neighbour_recall(self) -> float:
        """The minimum recall required of the nearest-neighbour search."""
        return 1.0

    def model_bytes(self, encoding: Encoding) -> int:
        """Return a conservative estimate of the size of one fitted model, in bytes."""
        return (
            8
            * (len(encoding.terms) + 1)
            * max(encoding.n_outputs, min(len(encoding.terms), 256))
        )

    @classmethod
    def joint_bytes(cls, candidates: Sequence[Learner], encoding: Encoding) -> int:
        """Return a conservative estimate of the total size of candidates trained together, in bytes."""
        return sum(candidate.model_bytes(encoding) for candidate in candidates)

    @classmethod
    def procedures(
        cls, candidates: Sequence[Learner], workload: Share
    ) -> list[Procedure]:
        """Return the procedures that train all candidates, most expensive first. Each returns a ``ModelPart``."""
        raise NotImplementedError

    @classmethod
    def takes_many_passes(cls, candidates: Sequence[Learner]) -> bool:
        """Return whether training runs so many small queries that job latency would dominate on small data."""
        return False

    @classmethod
    def values_per_row(cls, candidates: Sequence[Learner], encoding: Encoding) -> int:
        """Estimate the number of values per row that a task holds in memory during training."""
        return encoding.width + len(candidates) * encoding.n_outputs


def group_candidates(
    candidates: Sequence[Learner], key: Callable[[Learner], Hashable]
) -> list[dict[int, Learner]]:
    """Group candidates by ``key`` so that each group can share a procedure. Groups map index to candidate."""
    groups = {}
    for index, candidate in enumerate(candidates):
        groups.setdefault(key(candidate), {})[index] = candidate
    return list(groups.values())


def get_parameter_values(group: dict[int, Learner], parameter: str) -> np.ndarray:
    return np.array([getattr(candidate, parameter) for candidate in group.values()])


def class_flags(target: np.ndarray, n_classes: int) -> np.ndarray:
    """Return one row of indicators per modelled class. For a binary outcome, only the second class is modelled."""
    return target == np.arange(n_classes)[int(n_classes == 2) :, None]


def complete_class_probabilities(
    probabilities: np.ndarray, n_classes: int
) -> np.ndarray:
    """Expand the probabilities of the modelled classes to all classes along the last axis."""
    return (
        np.concatenate([1 - probabilities, probabilities], axis=-1)
        if n_classes == 2
        else probabilities
    )


def predict_all(
    n_candidates: int, encoding: Encoding, parts: Sequence[ModelPart], block: Block
) -> np.ndarray:
    """Return predictions of shape (rows, candidates * outputs)."""
    predictions = np.zeros((n_candidates, block.size, encoding.n_outputs))
    for part in parts:
        predictions[list(part.candidates)] += part.predict(block)
    return predictions.transpose(1, 0, 2).reshape(block.size, -1)


def get_serialized_size(fits: object) -> int:
    """Return the serialized size of ``fits`` in bytes, without copying their arrays."""
    buffers = []
    pickled = pickle.dumps(fits, protocol=5, buffer_callback=buffers.append)
    return len(pickled) + sum(buffer.raw().nbytes for buffer in buffers)


RowFunction = Callable[[Encoding, Sequence[ModelPart], Block], np.ndarray]


@dataclass(frozen=True)
class Model:
    """The fitted candidates for every resample. Their size is checked before they are broadcast for scoring."""

    encodings: dict[int, Encoding]
    parts: dict[int, Sequence[ModelPart]]
    n_candidates: int

    @property
    def encoding(self) -> Encoding:
        return next(iter(self.encodings.values()))

    @property
    def whole_fit(self) -> Sequence[ModelPart]:
        """The parts fitted on the full dataset, without resampling. Empty if there were no usable rows."""
        return self.parts.get(FULL_DATA_RESAMPLE, ())

    def split_gains(self, n_columns: int) -> np.ndarray:
        """Return the total split gain per column for a tree model fitted without resampling."""
        batches = (trees for part in self.whole_fit for trees in part.tree_batches)
        return sum(
            (trees.gains_by_column(n_columns) for trees in batches), np.zeros(n_columns)
        )

    def with_scores(self, df: DataFrame, where: str = "true") -> DataFrame:
        """Add ``SCORES_COLUMN`` with each candidate's outputs in order, using the fit for the row's resample.

        Only rows matching ``where`` are scored.
        """
        return df.withColumn(SCORES_COLUMN, self.scores(where))

    def scores(self, where: str = "true") -> Column:
        return self.per_row(
            partial(predict_all, self.n_candidates),
            self.n_candidates * self.encoding.n_outputs,
            where,
        )

    def per_row(self, function: RowFunction, width: int, where: str = "true") -> Column:
        """Compute ``width`` values per row, or nulls if the row is incomplete, fails ``where`` or has no fit."""
        batch_function = partial(_apply_row_function, self._shared, function, width)
        return call_arrow_udf(
            SparkSession.active(),
            batch_function,
            "array<double>",
            f"if({where}, {RESAMPLE}, -1)",
            self.encoding.inputs,
        )

    @cached_property
    def _shared(self) -> Broadcast:
        fits = {
            resample: (self.encodings[resample], parts)
            for resample, parts in self.parts.items()
        }
        check_model_size(SparkSession.active(), get_serialized_size(fits))
        return SparkSession.active().sparkContext.broadcast(fits)


def _apply_row_function(
    fits: Broadcast,
    function: RowFunction,
    width: int,
    resamples: pa.Array,
    inputs: pa.StructArray,
) -> pa.Array:
    results = np.full((len(inputs), width), np.nan)
    for resample, indices in group_indices_by_value(resamples.to_numpy()):
        if resample in fits.value:
            encoding, parts = fits.value[resample]
            indices = indices[encoding.is_complete(inputs)[indices]]
            for start in range(0, len(indices), encoding.block_rows):
                block_indices = indices[start : start + encoding.block_rows]
                results[block_indices] = function(
                    encoding, parts, encoding.block(inputs.take(block_indices))
                )
    return from_matrix(results)
