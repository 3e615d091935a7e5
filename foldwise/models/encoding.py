"""Encode the predictor columns of one resample as numeric features for a learner."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.arrow import to_floats
from foldwise.functions.sql import quote_all
from foldwise.models.blocks import Block

CODE_TYPE = np.uint16
N_CODES = 2**16

_CELLS_PER_BLOCK = 2**22
_MATRIX_BLOCK_ROWS = 2**14
_BIN_BLOCK_ROWS = 2**19


@dataclass(frozen=True)
class Needs:
    """The input format a learner requires: a numeric matrix, binned features for trees, or both.

    For trees, ``levels`` sets the encoding of string columns: 'indicators' for all levels but the first, 'one_hot' for
    all levels, or a single column with its levels 'ordered' by mean outcome. If a learner does not support
    ``weights``, each weighted row is expanded to one row per case.
    """

    matrix: bool = True
    max_bins: int = 0
    levels: str = "indicators"
    weights: bool = False


@dataclass(frozen=True)
class Encoding:
    """A feature encoding fitted on a resample's training rows. Null and unseen levels map to a column's first level."""

    needs: Needs
    numeric: Sequence[str]
    levels: dict[str, Sequence[str]]
    vocabularies: dict[str, Sequence[str]]
    n_fitted: int
    n_assessed: int
    class_shares: Sequence[float] = ()
    target_mean: float = 0.0
    target_scale: float = 1.0
    edges: dict[str, np.ndarray] = field(default_factory=dict)
    ordered_bins: dict[str, np.ndarray] = field(default_factory=dict)
    target_low: float = 0.0
    target_high: float = 0.0

    @property
    def inputs(self) -> str:
        """The SQL expression for the struct of predictors that ``block`` reads."""
        return f"struct({', '.join(quote_all([*self.numeric, *self.levels, *self.vocabularies])) or 0})"

    @property
    def n_classes(self) -> int:
        return len(self.class_shares)

    @property
    def n_outputs(self) -> int:
        return self.n_classes or 1

    @cached_property
    def terms(self) -> list[str]:
        """The column names of the feature matrix."""
        indicators = [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]
        return [
            *self.numeric,
            *indicators,
            *(word for words in self.vocabularies.values() for word in words),
        ]

    @property
    def width(self) -> int:
        """The number of values per row in a block."""
        return (
            len(self.terms)
            if self.needs.matrix
            else len(self.numeric) + len(self.levels)
        )

    @property
    def block_rows(self) -> int:
        """The maximum rows per block. Trees use larger blocks because each block adds a full set of histograms."""
        return min(
            _CELLS_PER_BLOCK // max(self.width, 1) + 1,
            _MATRIX_BLOCK_ROWS if self.needs.matrix else _BIN_BLOCK_ROWS,
        )

    def require_numeric_outcome(self, learner_name: str) -> None:
        if self.n_classes:
            raise ValueError(f"{learner_name} needs a numeric outcome.")

    def is_complete(self, inputs: pa.StructArray) -> np.ndarray:
        """Return a mask of the usable rows. Binned features allow missing numeric values, but a matrix does not."""
        complete = np.ones(len(inputs), bool)
        for name in self.numeric if self.needs.matrix else ():
            complete &= np.isfinite(to_floats(inputs.field(name)))
        return complete

    def block(self, inputs: pa.StructArray) -> Block:
        block = Block(len(inputs))
        numeric_values = np.empty((block.size, len(self.numeric)))
        for index, name in enumerate(self.numeric):
            numeric_values[:, index] = to_floats(inputs.field(name))
        level_codes = {
            name: pc.index_in(inputs.field(name), pa.array(known_levels, pa.string()))
            .fill_null(0)
            .to_numpy()
            for name, known_levels in self.levels.items()
        }
        if self.needs.matrix:
            block.numbers = numeric_values
            block.width = len(self.terms)
            block.cells, block.cell_values = self._sparse_cells(inputs, level_codes)
        if self.needs.max_bins:
            codes = [
                np.searchsorted(self.edges[name], values)
                for name, values in zip(self.numeric, numeric_values.T)
            ]
            codes += [
                self.ordered_bins[name][code] if name in self.ordered_bins else code
                for name, code in level_codes.items()
            ]
            block.codes = np.array(codes or [np.zeros(block.size)], CODE_TYPE)
        return block

    def _sparse_cells(
        self, inputs: pa.StructArray, level_codes: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        row_start = np.arange(len(inputs)) * len(self.terms)
        flat_indices = [np.zeros(0, int)]
        values = [np.zeros(0)]
        offset = len(self.numeric)
        for name, code in level_codes.items():
            flat_indices.append((row_start + offset + code - 1)[code > 0])
            values.append(np.ones(len(flat_indices[-1])))
            offset += len(self.levels[name][1:])
        for name, words in self.vocabularies.items():
            index = inputs.field(name).field("index")
            weight = inputs.field(name).field("weight")
            flat_indices.append(
                row_start.repeat(index.value_lengths().to_numpy())
                + offset
                + index.flatten().to_numpy()
            )
            values.append(to_floats(weight.flatten()))
            offset += len(words)
        return np.concatenate(flat_indices), np.concatenate(values)
