"""Binary classification tree growth for training data that fits in a single block.

Builds the same trees as ``foldwise.models.trees.growth`` at lower cost. The histograms hold integer counts, which pack
into one small integer per bin. Splits on indicators are usually unbalanced, so only the smaller child's rows are reassigned.
"""

from __future__ import annotations

import numpy as np

from foldwise.models.blocks import Block
from foldwise.models.trees.growth import (
    EntrySampler,
    SplitLimits,
    PerTreeLimits,
    create_root_trees,
)
from foldwise.models.trees.layout import BinLayout
from foldwise.models.trees.nodes import Trees, derive_child_seeds
from foldwise.models.trees.splitting import (
    find_splits_from_counts,
    pack_counts,
    unpack_counts,
)

_MIN_ACTIVE_FRACTION = 0.7


def grow_from_counts(
    layout: BinLayout,
    seeds: np.ndarray,
    limits: SplitLimits,
    entries: EntrySampler,
    block: Block,
) -> Trees:
    """Grow one tree per seed. The two channels of ``entries`` must be integer case counts and event counts."""
    tree_limits = PerTreeLimits(layout, limits, len(seeds))
    paths = _HeavyPaths(layout, block, len(seeds), *entries(block))
    left_counts = paths.root_counts()
    level = create_root_trees(layout, np.array(unpack_counts(left_counts), float))
    levels = [level]
    nodes = path_ids = tree_limits.may_split(level).nonzero()[0]
    left_counts = left_counts[nodes]
    seeds = seeds[nodes]
    while len(nodes):
        split_indices, children = tree_limits.split(
            level,
            nodes,
            find_splits_from_counts(
                layout, tree_limits.candidates(level, nodes, seeds), left_counts
            ),
        )
        children.child[:] -= len(level.tree)
        levels.append(children)
        can_split = tree_limits.may_split(children)
        pairs = np.flatnonzero(can_split[0::2] | can_split[1::2])
        parents = split_indices.take(pairs)
        path_ids = path_ids.take(parents)
        paths.close_all_but(path_ids, level.totals[nodes.take(parents), 0].sum())

        child_counts = np.zeros(
            (2, len(pairs), left_counts.shape[1]), left_counts.dtype
        )
        light_path_ids = paths.fork(
            path_ids, level, nodes.take(parents), child_counts[0]
        )
        np.subtract(
            left_counts.take(parents, axis=0), child_counts[0], out=child_counts[1]
        )
        nodes = np.concatenate([2 * pairs, 2 * pairs + 1])
        active = np.flatnonzero(can_split.take(nodes))
        left_counts = child_counts.reshape(-1, left_counts.shape[1]).take(
            active, axis=0
        )
        path_ids = np.append(light_path_ids, path_ids).take(active)
        level, nodes = children, nodes.take(active)
        seeds = derive_child_seeds(seeds.take(split_indices)).take(nodes)
    return Trees.of_levels(levels)


class _HeavyPaths:
    """Maps a block's entries to heavy paths. A path starts at a root or smaller child and follows the larger children."""

    def __init__(
        self,
        layout: BinLayout,
        block: Block,
        n_trees: int,
        tree: np.ndarray,
        row: np.ndarray,
        channels: np.ndarray,
    ):
        cases_per_tree = np.bincount(tree, channels[0], n_trees)
        self.layout = layout
        self.codes = block.codes
        self.n_paths = n_trees
        self.n_cases = cases_per_tree.sum()
        self.path = tree.copy()
        self.row = row
        self.counts = pack_counts(channels, cases_per_tree.max())

    def root_counts(self) -> np.ndarray:
        left_counts = np.zeros(
            (self.n_paths, len(self.layout.column)), self.counts.dtype
        )
        self._count(self.path, self.row, self.counts, left_counts)
        return left_counts

    def close_all_but(self, path_ids: np.ndarray, n_cases: float) -> None:
        """Drop entries outside ``path_ids``, but only once there are enough of them to justify copying the arrays."""
        if n_cases < _MIN_ACTIVE_FRACTION * self.n_cases:
            active = np.flatnonzero(
                self._per_entry(path_ids, np.ones(len(path_ids), bool), self.path)
            )
            self.path, self.row, self.counts = (
                self.path.take(active),
                self.row.take(active),
                self.counts.take(active),
            )
            self.n_cases = n_cases

    def fork(
        self,
        path_ids: np.ndarray,
        level: Trees,
        nodes: np.ndarray,
        left_counts: np.ndarray,
    ) -> np.ndarray:
        """Start a new path at the smaller child of each path's last node, and write its histogram to ``left_counts``."""
        position = self._per_entry(
            path_ids, level.column_starts(self.codes).take(nodes), self.path
        )
        position += self.row
        code = self.codes.take(position)
        code -= self._per_entry(path_ids, level.low.take(nodes), self.path)
        light_entries = np.flatnonzero(
            code < self._per_entry(path_ids, level.span.take(nodes), self.path)
        )
        slot = self._per_entry(
            path_ids, np.arange(len(path_ids)), self.path.take(light_entries)
        )
        self._count(
            slot,
            self.row.take(light_entries),
            self.counts.take(light_entries),
            left_counts,
        )
        self.path[light_entries] = self.n_paths + slot
        self.n_paths += len(path_ids)
        return np.arange(self.n_paths - len(path_ids), self.n_paths)

    def _per_entry(
        self, path_ids: np.ndarray, values: np.ndarray, entry_path_ids: np.ndarray
    ) -> np.ndarray:
        values_by_path = np.zeros(self.n_paths, values.dtype)
        values_by_path[path_ids] = values
        return values_by_path.take(entry_path_ids)

    def _count(
        self,
        slot: np.ndarray,
        row: np.ndarray,
        counts: np.ndarray,
        left_counts: np.ndarray,
    ) -> None:
        slot_offset = slot * left_counts.shape[1]
        for codes, start in zip(self.codes, self.layout.start):
            np.add.at(
                left_counts.ravel()[start:], slot_offset + codes.take(row), counts
            )
        self.layout.to_left_totals(left_counts)
