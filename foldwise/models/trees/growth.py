"""Level-wise growth of a batch of trees.

Each level requests histograms for its nodes and selects splits from them. Histograms are sums over rows, so they can be
aggregated across partitions. If one block holds all training rows, levels of small nodes are split directly from rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.typing import ArrayLike

from foldwise.models.blocks import Block, ReduceQuery, Procedure
from foldwise.models.trees.layout import PREDICTOR_ORDERS, BinLayout
from foldwise.models.trees.nodes import Splits, Trees, derive_child_seeds
from foldwise.models.trees.splitting import (
    GRID_STEPS,
    TIE_RATIO,
    CandidateNodes,
    BestSplits,
    find_splits_from_histograms,
    find_splits_from_rows,
)

UNLIMITED_DEPTH = np.iinfo(np.int16).max
MAX_LEVEL_BYTES = 2**30
MAX_COLLECTED_LEVEL_BYTES = 2**18

_ORDER_SHIFT = np.uint64(65 - PREDICTOR_ORDERS.bit_length())
_BYTES_PER_NODE = 44
_CELLS_PER_CHUNK = 2**14
_MIN_ROWS_BY_COLUMN = 2**14
_MIN_WEIGHT = 1e-3
_NEGLIGIBLE_GAIN = 1e-7
# Sorting one row of a node by one column takes about as long as scoring this many bins.
_BINS_PER_SORTED_CELL = 1.5
# Larger sums would overflow the fixed-point representation.
_MAX_SORTED_SUM = 2**58 / GRID_STEPS

# Maps a block to the tree index, row index and channel values of each entry, i.e. each (tree, training row) pair.
EntrySampler = Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SplitLimits:
    """Constraints on node splits. All but the last two fields accept a scalar or one value per tree in the batch."""

    max_depth: ArrayLike
    mtry: ArrayLike
    min_split_weight: ArrayLike = 0
    min_child_weight: ArrayLike = 1
    min_gain: ArrayLike = 0
    ridge: float = 0.0
    class_flags: bool = False


def estimate_ensemble_bytes(trees: int, depth: int, max_leaves: float) -> int:
    """Estimate an ensemble's maximum size in bytes, given the number of leaves per tree that the row count allows."""
    n_leaves = min(2 ** min(int(depth), 64), max_leaves)
    return int(trees * (2 * n_leaves + 1) * _BYTES_PER_NODE)


def grow(
    layout: BinLayout,
    seeds: np.ndarray,
    limits: SplitLimits,
    entries: EntrySampler,
    in_one_block: bool = False,
    is_distributed: bool = False,
) -> Procedure:
    """Grow one tree per seed, requesting one set of histograms per level.

    Only the lighter child of a split is aggregated from rows; its sibling is derived by histogram subtraction.
    Predictor sampling is seeded by a node's path, so a tree does not depend on the batch it grows in.
    If ``is_distributed``, executors select the splits from the first wide level onward, using all rows of each level.
    """
    tree_limits = PerTreeLimits(layout, limits, len(seeds))
    histogram_query = partial(_compute_histograms, entries, layout)
    left_sums = yield partial(histogram_query, None, np.arange(len(seeds)))
    trees = create_root_trees(layout, left_sums)
    n_entries = (yield partial(_count_entries, entries)) if in_one_block else None
    nodes = tree_limits.may_split(trees).nonzero()[0]
    left_sums = left_sums.take(nodes, axis=1)
    seeds = seeds[nodes]
    node_bytes = left_sums.itemsize * len(left_sums) * left_sums.shape[2]
    while len(nodes):
        candidates = tree_limits.candidates(trees, nodes, seeds)
        if left_sums is None:
            best_splits = yield _build_split_request(
                entries, layout, limits, trees, nodes, candidates
            )
        else:
            best_splits = find_splits_from_histograms(
                layout, candidates, left_sums, limits.ridge
            )
        accepted, children = tree_limits.split(trees, nodes, best_splits)
        if not len(accepted):
            break
        first_child = len(trees.tree)
        trees = trees.extended(children)

        # Sort sibling pairs by which child can split further: lighter only, both, then heavier only.
        can_split = tree_limits.may_split(children)
        light_can_split, heavy_can_split = can_split.reshape(-1, 2).T
        pairs = (light_can_split | heavy_can_split).nonzero()[0]
        if not len(pairs):
            break
        seeds = derive_child_seeds(seeds[accepted]).ravel()
        if in_one_block and tree_limits.are_small(children, can_split, n_entries):
            return (
                yield partial(
                    _finish_trees_from_rows, entries, tree_limits, trees, seeds
                )
            )
        pairs = pairs[
            (heavy_can_split.view(np.int8) - light_can_split)[pairs].argsort(
                kind="stable"
            )
        ]
        if 2 * len(pairs) * node_bytes > MAX_LEVEL_BYTES:
            raise ValueError(
                f"A tree level of {2 * len(pairs):,} nodes is too wide; raise min_n or lower tree_depth."
            )
        light = slice(np.count_nonzero(light_can_split))
        heavy = slice(len(pairs) - np.count_nonzero(heavy_can_split), None)
        active_children = np.concatenate([2 * pairs[light], 2 * pairs[heavy] + 1])
        nodes = first_child + active_children
        seeds = seeds[active_children]
        if left_sums is None or (
            is_distributed and len(pairs) * node_bytes > MAX_COLLECTED_LEVEL_BYTES
        ):
            left_sums = None
            continue
        light_sums = yield partial(histogram_query, trees, pairs)
        heavy_sums = left_sums.take(accepted[pairs[heavy]], axis=1)
        heavy_sums -= light_sums[:, heavy]
        left_sums = np.concatenate([light_sums[:, light], heavy_sums], axis=1)
    return trees


def create_root_trees(layout: BinLayout, left: np.ndarray) -> Trees:
    """Create one root-only tree per histogram."""
    return Trees.leaves(
        0,
        np.arange(left.shape[1], dtype=np.int32),
        0,
        layout.node_totals(left).T.copy(),
    )


class PerTreeLimits:
    """``SplitLimits`` expanded to one value per tree."""

    def __init__(self, layout: BinLayout, limits: SplitLimits, n_trees: int):
        per_tree = partial(np.full, n_trees)
        self.layout = layout
        self.class_flags = limits.class_flags
        self.max_depth = per_tree(limits.max_depth)
        self.mtry = per_tree(np.minimum(limits.mtry, layout.n_predictors)).astype(
            layout.rank_type
        )
        self.min_gain = per_tree(np.maximum(limits.min_gain, _NEGLIGIBLE_GAIN))
        self.min_child_weight = per_tree(
            np.maximum(limits.min_child_weight, _MIN_WEIGHT) * TIE_RATIO
        )
        self.min_split_weight = np.maximum(
            limits.min_split_weight, 2 * self.min_child_weight
        )

    def may_split(self, level: Trees) -> np.ndarray:
        weight = level.totals[:, 0]
        targets = level.totals[:, 1:]
        allowed = (level.depth < self.max_depth[level.tree]) & (
            weight >= self.min_split_weight[level.tree]
        )
        if self.class_flags:
            allowed &= ((targets > 0) & (targets < weight[:, None])).any(axis=1)
        return allowed

    def are_small(self, level: Trees, mask: np.ndarray, n_entries: int) -> bool:
        """Return whether sorting the rows of the nodes selected by ``mask`` is cheaper than scoring all their bins."""
        weights = level.totals[mask, 0]
        cells_per_node = (
            min(weights.sum(), n_entries)
            / len(weights)
            * min(self.mtry.max(), len(self.layout.bins))
        )
        return (
            cells_per_node * _BINS_PER_SORTED_CELL < len(self.layout.column)
            and weights.max() < _MAX_SORTED_SUM
        )

    def candidates(
        self, trees: Trees, nodes: np.ndarray, seeds: np.ndarray
    ) -> CandidateNodes:
        tree = trees.tree.take(nodes)
        order = (seeds >> _ORDER_SHIFT).view(np.int64)
        return CandidateNodes(
            trees.totals.take(nodes, axis=0),
            order,
            self.mtry[tree],
            self.min_child_weight[tree],
        )

    def split(
        self, trees: Trees, nodes: np.ndarray, best_splits: BestSplits
    ) -> tuple[np.ndarray, Trees]:
        """Apply splits that reach ``min_gain``. Return their indices in ``nodes`` and their children, lighter first."""
        accepted = (
            best_splits.gain >= self.min_gain.take(trees.tree.take(nodes))
        ).nonzero()[0]
        parents = nodes[accepted]
        left = best_splits.left.take(accepted, axis=0)
        right = trees.totals.take(parents, axis=0) - left
        swap = left[:, 0] * TIE_RATIO > right[:, 0]
        side = 2 * best_splits.split[accepted] + swap
        trees.column[parents], trees.low[parents], trees.span[parents] = (
            self.layout.sides.take(side, axis=1)
        )
        trees.child[parents] = np.arange(
            len(trees.tree), len(trees.tree) + 2 * len(parents), 2
        )
        trees.gain[parents] = best_splits.gain[accepted]
        side_totals = np.concatenate([left, right], axis=1).reshape(-1, left.shape[1])
        totals = side_totals.take(np.arange(len(side_totals)) ^ swap.repeat(2), axis=0)
        return accepted, Trees.leaves(
            len(trees.tree), trees.tree[parents].repeat(2), trees.depth[-1] + 1, totals
        )


def compute_left_sums(
    layout: BinLayout,
    block: Block,
    slot: np.ndarray,
    row: np.ndarray,
    channels: np.ndarray,
    n_slots: int,
) -> np.ndarray:
    """Group entries by ``slot`` and return their left-side sums, shaped (channels, slots, splits)."""
    return _compute_paired_left_sums(
        layout, block, slot, row, _pack_complex(channels), n_slots
    )[: len(channels)]


def _build_split_request(
    entries: EntrySampler,
    layout: BinLayout,
    limits: SplitLimits,
    trees: Trees,
    nodes: np.ndarray,
    candidates: CandidateNodes,
) -> ReduceQuery:
    """Build the query that finds the best splits for ``nodes``. Class indicator sums are transferred as integers."""
    dtype = np.dtype(
        np.int32 if limits.class_flags and trees.totals[:, 0].max() < 2**31 else float
    )
    splits = Splits(trees.column, trees.low, trees.span, trees.child)

    def build_histograms(block: Block) -> np.ndarray:
        tree, row, channels = entries(block)
        slot_by_node = np.full(len(splits.span), len(nodes))
        slot_by_node[nodes] = np.arange(len(nodes))
        slot = slot_by_node.take(splits.descend(block.codes, row, tree))
        active = np.flatnonzero(slot < len(nodes))
        return compute_left_sums(
            layout, block, slot[active], row[active], channels[:, active], len(nodes)
        ).astype(dtype)

    def select_splits(left: np.ndarray) -> BestSplits:
        return find_splits_from_histograms(
            layout, candidates, left.astype(float), limits.ridge
        )

    return ReduceQuery(
        build_histograms,
        select_splits,
        dtype.itemsize * candidates.totals.size * len(layout.column),
    )


def _count_entries(entries: EntrySampler, block: Block) -> int:
    return len(_get_traversal(entries, block).row)


def _finish_trees_from_rows(
    entries: EntrySampler,
    rules: PerTreeLimits,
    trees: Trees,
    seeds: np.ndarray,
    block: Block,
) -> Trees:
    """Resume growth from the last level, given its node seeds. All channel values must lie on the fixed-point grid."""
    traversal = _get_traversal(entries, block)
    row, quantized = traversal.row, (
        _unpack_complex(traversal.channels)[: traversal.n_channels] * GRID_STEPS
    ).astype(np.int64)
    node = trees.descend(block.codes, row, traversal.node)
    level_start = len(trees.tree) - len(seeds)
    can_split = rules.may_split(trees)[level_start:]
    while can_split.any():
        slot_by_node = np.full(len(can_split) + 1, -1)
        slot_by_node[1:][can_split] = np.arange(np.count_nonzero(can_split))
        slot = slot_by_node.take(node - level_start + 1, mode="clip")
        active = np.flatnonzero(slot >= 0)
        slot, node, row, quantized = (
            values.take(active, axis=-1) for values in (slot, node, row, quantized)
        )
        nodes = level_start + can_split.nonzero()[0]
        seeds = seeds[can_split]
        bins = _get_bins(rules.layout, block).take(row, axis=0)
        best_splits = find_splits_from_rows(
            rules.layout, rules.candidates(trees, nodes, seeds), slot, bins, quantized
        )
        accepted, children = rules.split(trees, nodes, best_splits)
        node, _ = trees.step(block.codes, trees.column_starts(block.codes), row, node)
        level_start = len(trees.tree)
        can_split = rules.may_split(children)
        seeds = derive_child_seeds(seeds[accepted]).ravel()
        trees = trees.extended(children)
    return trees


def _compute_histograms(
    entries: EntrySampler,
    layout: BinLayout,
    trees: Trees | None,
    wanted: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Return left-side sums per channel, node and split for the roots or the last level's requested lighter children."""
    traversal = _get_traversal(entries, block)
    return _compute_paired_left_sums(
        layout, block, *traversal.lighter_children(trees, wanted), len(wanted)
    )[: traversal.n_channels]


def _compute_paired_left_sums(
    layout: BinLayout,
    block: Block,
    slot: np.ndarray,
    row: np.ndarray,
    paired: np.ndarray,
    n_slots: int,
) -> np.ndarray:
    """Compute left-side sums from complex-packed channels, ignoring entries in the sentinel slot ``n_slots``."""
    sums = np.zeros((len(paired), n_slots + 1, len(layout.column)), paired.dtype)
    accumulate = (
        _accumulate_by_column
        if block.size >= _MIN_ROWS_BY_COLUMN
        else _accumulate_by_row
    )
    accumulate(layout, block, slot, row, paired, sums)
    sums = sums[:, :-1]
    layout.to_left_totals(sums)
    return _unpack_complex(sums)


def _accumulate_by_column(
    layout: BinLayout,
    block: Block,
    slot: np.ndarray,
    row: np.ndarray,
    paired: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Accumulate a large block without transposing its codes. Per-bin summation order matches the row-wise path."""
    for chunk in (
        slice(i, i + _CELLS_PER_CHUNK) for i in range(0, len(row), _CELLS_PER_CHUNK)
    ):
        slot_offset = slot[chunk] * len(layout.column)
        for codes, start in zip(block.codes, layout.start):
            flat_index = slot_offset + codes.take(row[chunk])
            for values, histogram in zip(paired, sums):
                np.add.at(histogram.ravel()[start:], flat_index, values[chunk])


def _accumulate_by_row(
    layout: BinLayout,
    block: Block,
    slot: np.ndarray,
    row: np.ndarray,
    paired: np.ndarray,
    sums: np.ndarray,
) -> None:
    bins = _get_bins(layout, block)
    n_columns = len(layout.bins)
    n_bins = len(layout.column)
    chunk_size = _CELLS_PER_CHUNK // n_columns + 1
    for chunk in (slice(i, i + chunk_size) for i in range(0, len(row), chunk_size)):
        flat_index = (slot[chunk] * n_bins).repeat(n_columns)
        flat_index += bins.take(row[chunk], axis=0).ravel()
        for values, histogram in zip(paired, sums):
            np.add.at(histogram.ravel(), flat_index, values[chunk].repeat(n_columns))


def _get_bins(layout: BinLayout, block: Block) -> np.ndarray:
    return block.remembered(
        "bins", layout, lambda: np.add(block.codes.T, layout.start, order="C")
    )


def _get_traversal(entries: EntrySampler, block: Block) -> _BlockTraversal:
    return block.remembered(
        "descent", entries, lambda: _BlockTraversal(block.codes, *entries(block))
    )


def _pack_complex(channels: np.ndarray) -> np.ndarray:
    """Pack pairs of channels into complex numbers, which halves the work of copying and summing them."""
    paired = channels[0::2].astype(np.result_type(channels, np.complex64))
    paired.imag[: len(channels) // 2] = channels[1::2]
    return paired


def _unpack_complex(paired: np.ndarray) -> np.ndarray:
    channels = np.empty((2 * len(paired), *paired.shape[1:]), paired.real.dtype)
    channels[0::2] = paired.real
    channels[1::2] = paired.imag
    return channels


class _BlockTraversal:
    """Tracks the current node of each entry in a block while a batch of trees grows."""

    def __init__(
        self, codes: np.ndarray, tree: np.ndarray, row: np.ndarray, channels: np.ndarray
    ):
        self.codes = codes
        self.depth = 0
        self.n_channels = len(channels)
        self.node = tree
        self.row = row
        self.channels = _pack_complex(channels)

    def lighter_children(
        self, trees: Trees | None, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries to sum, each with its node's index in ``wanted``, or ``len(wanted)`` for other nodes."""
        if trees is None:
            return self.node, self.row, self.channels
        column_offsets = trees.column_starts(self.codes)
        while self.depth < trees.depth[-1]:
            self.node, is_heavier = trees.step(
                self.codes, column_offsets, self.row, self.node
            )
            self.depth += 1
        level_start = trees.first_node_at(self.depth)
        node, row, channels = self._entries(~is_heavier)
        is_active = self.node >= level_start
        if np.count_nonzero(is_active) < 0.7 * len(is_active):
            self.node, self.row, self.channels = self._entries(is_active)
        slot_by_node = np.full(len(trees.tree) - level_start, len(wanted))
        slot_by_node[2 * wanted] = np.arange(len(wanted))
        return slot_by_node.take(node - level_start), row, channels

    def _entries(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index = mask.nonzero()[0]
        return (
            self.node.take(index),
            self.row.take(index),
            self.channels.take(index, axis=1),
        )
