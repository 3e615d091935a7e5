"""Flat array representation of fitted trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from foldwise.functions.randomness import splitmix64
from foldwise.models.encoding import CODE_TYPE

_ENTRIES_PER_CHUNK = 2**15
_STEPS_PER_SWEEP = 3
_MIN_MASKED_ROWS = 2**14
# Evaluating this many splits on whole columns takes about as long as advancing every row one level.
_MASKED_SPLITS_PER_LEVEL = 14


@dataclass(frozen=True)
class Splits:
    """The node arrays needed to route rows through a batch of trees.

    A row whose code in ``column`` lies in ``[low, low + span)`` (with wraparound) moves to node ``child``,
    the lighter of the two children, and any other row to ``child + 1``. A leaf has an empty span and its
    ``child + 1`` points to itself, so rows that reach it stay there.
    """

    column: np.ndarray
    low: np.ndarray
    span: np.ndarray
    child: np.ndarray

    def column_starts(self, codes: np.ndarray) -> np.ndarray:
        return self.column * np.intp(codes.shape[1])

    def step(
        self,
        codes: np.ndarray,
        column_offsets: np.ndarray,
        row: np.ndarray,
        node: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Advance rows one level. Return their new nodes and a mask of the rows that did not enter a lighter child."""
        flat_index = column_offsets.take(node)
        flat_index += row
        is_heavier = codes.take(flat_index) - self.low.take(node) >= self.span.take(
            node
        )
        node = self.child.take(node)
        node += is_heavier
        return node, is_heavier

    def descend(
        self, codes: np.ndarray, row: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each row reaches from its starting ``node``, for codes shaped (columns, rows)."""
        column_offsets = self.column_starts(codes)
        leaf = node.astype(np.intp)
        active = np.flatnonzero(self.span.take(leaf))
        while len(active):
            node = leaf.take(active)
            active_rows = row.take(active)
            for _ in range(_STEPS_PER_SWEEP):
                node, _ = self.step(codes, column_offsets, active_rows, node)
            leaf[active] = node
            active = active[self.span.take(node) > 0]
        return leaf


@dataclass(frozen=True)
class Trees(Splits):
    """A batch of trees in level order, with each node's sums and split gain. Node i is the root of tree i."""

    tree: np.ndarray
    depth: np.ndarray
    totals: np.ndarray
    gain: np.ndarray

    @classmethod
    def leaves(
        cls, first_node: int, tree: np.ndarray, depth: int, totals: np.ndarray
    ) -> Trees:
        n = len(tree)
        empty_splits = [
            np.zeros(n, dtype) for dtype in (np.int16, CODE_TYPE, CODE_TYPE)
        ]
        leaf_child = np.arange(first_node - 1, first_node + n - 1)
        return cls(
            *empty_splits,
            leaf_child,
            tree,
            np.full(n, depth, np.int16),
            totals,
            np.zeros(n, totals.dtype),
        )

    @classmethod
    def of_levels(cls, levels: Sequence[Trees]) -> Trees:
        """Concatenate levels whose ``child`` indices are relative to their own first node."""
        sizes = [len(level.tree) for level in levels]
        trees = cls(
            *map(np.concatenate, zip(*(vars(level).values() for level in levels)))
        )
        return replace(
            trees, child=trees.child + (np.cumsum(sizes) - sizes).repeat(sizes)
        )

    def extended(self, level: Trees) -> Trees:
        return Trees(
            *map(np.concatenate, zip(vars(self).values(), vars(level).values()))
        )

    def first_node_at(self, depth: int) -> int:
        return int(self.depth.searchsorted(np.int16(depth)))

    def apply(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf of every row in every tree, shaped (trees, rows), for codes shaped (columns, rows)."""
        roots = np.arange(self.first_node_at(1))
        if codes.shape[1] >= _MIN_MASKED_ROWS:
            if np.count_nonzero(self.span) <= _MASKED_SPLITS_PER_LEVEL * min(
                int(self.depth[-1]), 8
            ) * len(roots):
                return np.array(
                    [
                        self._sifted(codes, np.flatnonzero(self.tree == root))
                        for root in roots
                    ]
                )
        column_offsets = self.column_starts(codes)
        chunk_size = _ENTRIES_PER_CHUNK // max(codes.shape[1], 1) + 1
        return np.concatenate(
            [
                self._leaves(codes, column_offsets, roots[i : i + chunk_size])
                for i in roots[::chunk_size]
            ]
        )

    def _sifted(self, codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each row's leaf in the small tree ``nodes``. Each split is evaluated on all rows to avoid lookups."""
        position = np.zeros(codes.shape[1], np.min_scalar_type(len(nodes)))
        child_offsets = (
            nodes.searchsorted(self.child[nodes]) - np.arange(len(nodes))
        ).astype(position.dtype)
        for i in np.flatnonzero(self.span[nodes]).tolist():
            node = nodes[i]
            is_heavier = codes[self.column[node]] - self.low[node] >= self.span[node]
            position += (is_heavier.view(np.uint8) + child_offsets[i]) * (
                position == i
            ).view(np.uint8)
        return nodes.take(position)

    def _leaves(
        self, codes: np.ndarray, column_offsets: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        n = codes.shape[1]
        leaf = roots.repeat(n)
        node = leaf
        row = np.tile(np.arange(n), len(roots))
        active = slice(None)
        for depth in range(1, self.depth[-1] + 1):
            node, _ = self.step(codes, column_offsets, row, node)
            reached_depth = node >= self.first_node_at(depth)
            if np.count_nonzero(reached_depth) < 0.6 * len(node):
                leaf[active], keep = node, reached_depth.nonzero()[0]
                active = keep if len(node) == len(leaf) else active.take(keep)
                node, row = node.take(keep), row.take(keep)
            if not len(node):
                break
        leaf[active] = node
        return leaf.reshape(len(roots), n)

    def stand_ins(self, stop_mask: np.ndarray) -> np.ndarray:
        """Map each node to its highest ancestor selected by ``stop_mask``, or to itself if there is none."""
        ancestor = np.arange(len(stop_mask))
        is_collapsed = stop_mask & (self.span > 0)
        for level in self._inner_levels() if is_collapsed.any() else ():
            parents = level[is_collapsed[level]]
            for child in (self.child[parents], self.child[parents] + 1):
                ancestor[child] = ancestor[parents]
                is_collapsed[child] = True
        return ancestor

    def node_seeds(self, root_seeds: np.ndarray) -> np.ndarray:
        """Return the seed of every node. Seeds depend only on the path, so growth can resume from any node."""
        seeds = np.resize(root_seeds, len(self.tree))
        for level in self._inner_levels():
            seeds[self.child[level, None] + [0, 1]] = derive_child_seeds(seeds[level])
        return seeds

    def gains_by_column(self, n_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.gain, n_columns)

    def _inner_levels(self) -> Iterator[np.ndarray]:
        internal_nodes = np.flatnonzero(self.span)
        return iter(
            np.split(
                internal_nodes, np.flatnonzero(np.diff(self.depth[internal_nodes])) + 1
            )
        )


def derive_child_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive the seeds of the lighter and heavier child from each parent seed."""
    return splitmix64(np.column_stack([seeds, ~seeds]))
