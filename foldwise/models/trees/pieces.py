"""Partitioning of a forest into fragments that each fit in one table row.

A batch of trees has one *top tree* fragment, which holds their upper levels, and numbered *cells*, which hold the
subtrees rooted at the top tree's leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwise.functions.arrow import group_indices_by_value
from foldwise.functions.compact import delta_encode, compress_arrays, narrow, restored
from foldwise.models.trees.nodes import Splits, Trees
from foldwise.models.trees.splitting import GRID_STEPS

TOP_TREE_CELL = -1
# The node arrays of a fragment. Forests stored without a packed ``nodes`` column have one binary column per array.
_NODE_ARRAY_DTYPES = {
    "column": "<i2",
    "low": "<u2",
    "span": "<u2",
    "child": "<i4",
    "weight": "<f4",
    "value": "<f8",
    "link": "<i4",
}
_METADATA_SCHEMA = "batch int, cell int, resample int, n_roots int, outputs array<int>, gains array<double>, bytes long"
FRAGMENT_SCHEMA = f"{_METADATA_SCHEMA}, nodes binary"

_ENTRIES_PER_CHUNK = 2**18


class ScoringRequest(NamedTuple):
    """The ``rows`` routed to a cell. Each entry has a ``row`` index into them and the ``root`` it starts from."""

    rows: np.ndarray
    codes: np.ndarray
    row: np.ndarray
    root: np.ndarray


@dataclass(frozen=True)
class ForestFragment(Splits):
    """Trees or subtrees whose first ``n_roots`` nodes are their roots.

    A leaf's ``value`` is its contribution to the forest's ``outputs``. In a top tree, a node's ``link`` gives the cell
    and root where traversal continues; a leaf of the full tree links to itself in ``TOP_TREE_CELL``.
    """

    weight: np.ndarray
    value: np.ndarray
    link: np.ndarray
    n_roots: int
    outputs: list[int]

    @classmethod
    def of(
        cls, trees: Trees, value: np.ndarray, outputs: list[int], link: np.ndarray
    ) -> ForestFragment:
        leaf_values = np.where(trees.span[:, None] == 0, value, 0)
        splits = trees.column, trees.low, trees.span, trees.child
        return cls(
            *splits,
            trees.totals[:, 0],
            leaf_values,
            link,
            trees.first_node_at(1),
            outputs,
        )

    @classmethod
    def read(cls, row: Mapping) -> ForestFragment:
        if "nodes" in row:
            arrays = _unpack_nodes(row["nodes"])
        else:
            arrays = {
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _NODE_ARRAY_DTYPES.items()
            }
        arrays["child"] = arrays["child"].astype(np.intp)
        arrays["value"] = arrays["value"].reshape(-1, len(row["outputs"]))
        arrays["link"] = arrays["link"].reshape(-1, 2)
        return cls(**arrays, n_roots=row["n_roots"], outputs=row["outputs"])

    def as_row(
        self, batch: int, cell: int, resample: int, gains: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize to a single row with the packed ``nodes`` and their unpacked size in ``bytes``."""
        int_fields = {
            "batch": batch,
            "cell": cell,
            "resample": resample,
            "n_roots": self.n_roots,
        }
        n_bytes = sum(
            getattr(self, name).size * np.dtype(dtype).itemsize
            for name, dtype in _NODE_ARRAY_DTYPES.items()
        )
        return pa.record_batch(
            {name: pa.array([value], pa.int32()) for name, value in int_fields.items()}
            | {
                "outputs": pa.array([self.outputs], pa.list_(pa.int32())),
                "gains": [gains],
            }
            | {"bytes": [n_bytes], "nodes": [self._packed()]}
        )

    def _packed(self) -> bytes:
        """Compress the nodes, storing splits only for internal nodes and fixed-point values only for leaves."""
        is_internal = self.span > 0
        internal_nodes = np.flatnonzero(is_internal)
        splits = (
            narrow(values.take(internal_nodes))
            for values in (self.column, self.low, self.span)
        )
        quantized = self.value[~is_internal].T * GRID_STEPS
        values = quantized < 0, narrow(np.abs(quantized))
        return compress_arrays(
            is_internal,
            *splits,
            delta_encode(self.child.take(internal_nodes)),
            narrow(self.weight),
            *values,
            self.link,
        )

    def visits(self, codes: np.ndarray) -> Iterator[tuple[int, ScoringRequest]]:
        """Route rows through this top tree fragment in chunks, yielding a scoring request for each cell reached."""
        chunk_size = _ENTRIES_PER_CHUNK // self.n_roots + 1
        for start in range(0, codes.shape[1], chunk_size):
            chunk = np.arange(start, min(start + chunk_size, codes.shape[1]))
            row = np.tile(chunk, self.n_roots)
            cells, roots = self.link.take(
                self.descend(codes, row, np.arange(self.n_roots).repeat(len(chunk))),
                axis=0,
            ).T
            for cell, entries in group_indices_by_value(cells):
                rows, inverse = deduplicate_row_indices(row[entries])
                yield cell, ScoringRequest(
                    rows,
                    codes.take(rows, axis=1),
                    narrow(inverse),
                    narrow(roots[entries]),
                )

    def sums(self, request: ScoringRequest) -> np.ndarray:
        """Return this fragment's contribution to its outputs for each row in the request."""
        row = request.row.astype(np.intp)
        values = self.value.take(self.descend(request.codes, row, request.root), axis=0)
        return np.column_stack(
            [np.bincount(row, output, len(request.rows)) for output in values.T]
        )


def _unpack_nodes(nodes: bytes) -> dict[str, np.ndarray]:
    (
        is_internal,
        column,
        low,
        span,
        child_deltas,
        weight,
        is_negative,
        magnitudes,
        link,
    ) = restored(nodes)
    arrays = {
        name: np.zeros(len(is_internal), _NODE_ARRAY_DTYPES[name])
        for name in ("column", "low", "span")
    }
    arrays["child"] = np.arange(-1, len(is_internal) - 1)
    internal_nodes = np.flatnonzero(is_internal)
    for array, internal_values in zip(
        arrays.values(), (column, low, span, child_deltas.cumsum())
    ):
        array[internal_nodes] = internal_values
    value = np.zeros((len(is_internal), len(magnitudes)))
    value[np.flatnonzero(~is_internal)] = (
        magnitudes / np.where(is_negative, -GRID_STEPS, GRID_STEPS)
    ).T
    return arrays | {
        "weight": weight.astype(_NODE_ARRAY_DTYPES["weight"]),
        "value": value,
        "link": link.astype(_NODE_ARRAY_DTYPES["link"]),
    }


def deduplicate_row_indices(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct row indices and each entry's index among them."""
    min_row, range_size = row.min(), np.ptp(row) + 1
    if range_size > 16 * len(row):
        return np.unique(row, return_inverse=True)
    is_present = np.zeros(range_size, bool)
    is_present[row - min_row] = True
    return min_row + np.flatnonzero(is_present), (np.cumsum(is_present) - 1).take(
        row - min_row
    )
