"""Decision trees, bagged trees and random forests (Breiman 1996, 2001).

Candidates that differ only in their stopping criteria or number of trees share one set of trees:
the smaller models are derived by truncating the larger one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import ClassVar

import numpy as np

from foldwise.functions.compact import narrow
from foldwise.functions.randomness import (
    DEFAULT_SEED,
    poisson_weights,
    derive_stream_seeds,
)
from foldwise.models.base import (
    Learner,
    Share,
    complete_class_probabilities,
    class_flags,
    group_candidates,
    get_parameter_values,
)
from foldwise.models.blocks import Block, Procedure
from foldwise.models.encoding import Encoding, Needs
from foldwise.models.trees.growth import (
    UNLIMITED_DEPTH,
    EntrySampler,
    SplitLimits,
    estimate_ensemble_bytes,
    grow,
)
from foldwise.models.trees.layout import BinLayout
from foldwise.models.trees.merging import MergedBlock
from foldwise.models.trees.nodes import Trees
from foldwise.models.trees.pruning import prune_trees
from foldwise.models.trees.splitting import round_to_grid
from foldwise.models.trees.two_classes import grow_from_counts

_ENTRIES_PER_BATCH = 80_000
# Integer counts use a quarter of the memory of floating-point sums.
_COUNTED_ENTRIES_PER_BATCH = 4 * _ENTRIES_PER_BATCH
_MERGED_TREES_PER_BATCH = 16
_HIGH_ROWS_PER_ENTRY = 16
_DRAWS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class TreeAverage(Learner):
    """An ensemble that averages ``trees`` independently grown trees.

    A node is not split if it has fewer than ``min_n`` rows or if the gain would be less than ``cost_complexity`` times
    the root impurity. Each child must have at least ``min_leaf`` rows. Every tree is trained on its own
    Poisson bootstrap sample of all rows.
    """

    trees: int = 1
    min_n: int = 2
    min_leaf: int = 1
    tree_depth: int = UNLIMITED_DEPTH
    cost_complexity: float = 0.0
    levels: str = "ordered"
    max_bins: int = 64
    seed: int = DEFAULT_SEED

    bootstrap: ClassVar[bool] = True
    takes_merged_rows = True

    @property
    def needs(self) -> Needs:
        return Needs(
            matrix=False,
            max_bins=self.max_bins,
            levels=self.levels,
            weights=not self.bootstrap,
        )

    def predictors_per_split(self, n_predictors: int) -> int:
        return n_predictors

    def growth_key(self, n_predictors: int) -> tuple:
        """Return the grouping key for candidates that can share the same trees."""
        return self.predictors_per_split(n_predictors), self.min_leaf, self.seed

    def model_bytes(self, encoding: Encoding) -> int:
        return estimate_ensemble_bytes(
            self.trees, self.tree_depth, 2 * encoding.n_fitted / max(self.min_n, 2)
        )

    @classmethod
    def joint_bytes(cls, candidates: Sequence[TreeAverage], encoding: Encoding) -> int:
        groups = _group_by_growth_key(candidates, BinLayout.of(encoding))
        return sum(
            max(candidate.model_bytes(encoding) for candidate in group.values())
            for group in groups
        )

    @classmethod
    def takes_many_passes(cls, candidates: Sequence[TreeAverage]) -> bool:
        return any(candidate.trees > 1 for candidate in candidates)

    @classmethod
    def procedures(
        cls, candidates: Sequence[TreeAverage], share: Share
    ) -> list[Procedure]:
        uses_counts = share.in_one_block and share.encoding.n_classes == 2
        entries_per_batch = (
            _COUNTED_ENTRIES_PER_BATCH if uses_counts else _ENTRIES_PER_BATCH
        )
        specs = cls.plantings(
            candidates, share.encoding, entries_per_batch, share.n_merged
        )
        return [spec.grow(share) for spec in specs]

    @classmethod
    def plantings(
        cls,
        candidates: Sequence[TreeAverage],
        encoding: Encoding,
        entries: int = _ENTRIES_PER_BATCH,
        n_merged: int | None = None,
    ) -> list[TreeBatchSpec]:
        layout = BinLayout.of(encoding)
        return [
            TreeBatchSpec.of(group, tree_ids, layout, encoding)
            for group in _group_by_growth_key(candidates, layout)
            for tree_ids in _iter_tree_batches(
                group, encoding, entries, n_merged or encoding.n_fitted
            )
        ]


@dataclass(frozen=True)
class DecisionTree(TreeAverage):
    """A single tree trained on all rows. A leaf predicts the mean outcome or class proportions of its training rows.

    With ``pruned``, the tree is grown in full instead of stopping at a weak split, then pruned to the subtree that best
    trades impurity against ``cost_complexity`` per leaf. This keeps weak splits that lead to strong ones.
    """

    cost_complexity: float = 0.01
    max_bins: int = 128
    pruned: bool = False
    bootstrap = False

    def __post_init__(self):
        if self.trees != 1:
            raise ValueError("Use BaggedTrees for more than one tree.")

    @classmethod
    def procedures(
        cls, candidates: Sequence[DecisionTree], share: Share
    ) -> list[Procedure]:
        return [
            (
                spec.grow_and_prune
                if candidates[spec.users.candidates[0]].pruned
                else spec.grow
            )(share)
            for spec in cls.plantings(candidates, share.encoding)
        ]

    def growth_key(self, n_predictors: int) -> tuple:
        return *super().growth_key(n_predictors), self.pruned and (
            self.min_n,
            self.tree_depth,
        )


@dataclass(frozen=True)
class BaggedTrees(TreeAverage):
    """A small ensemble of trees trained on bootstrap samples, considering all predictors at each split."""

    trees: int = 25


@dataclass(frozen=True)
class RandomForest(TreeAverage):
    """An ensemble of trees trained on bootstrap samples, considering ``mtry`` random predictors at each split."""

    trees: int = 500
    min_n: int = 10
    max_bins: int = 32
    mtry: int | None = None

    def predictors_per_split(self, n_predictors: int) -> int:
        return min(self.mtry or max(math.isqrt(n_predictors), 1), n_predictors)


def _group_by_growth_key(
    candidates: Sequence[TreeAverage], layout: BinLayout
) -> list[dict[int, TreeAverage]]:
    return group_candidates(
        candidates, lambda candidate: candidate.growth_key(layout.n_predictors)
    )


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes the target as class indicators or a standardised outcome, and decodes node sums into predictions."""

    class_shares: Sequence[float]
    mean: float
    scale: float

    @classmethod
    def of(cls, encoding: Encoding) -> TargetEncoding:
        return cls(encoding.class_shares, encoding.target_mean, encoding.target_scale)

    @property
    def prior(self) -> np.ndarray:
        return np.array(self.class_shares[int(len(self.class_shares) == 2) :] or [0.0])

    @property
    def impurity_per_row(self) -> float:
        return float(self.prior @ (1 - self.prior)) if self.class_shares else 1.0

    def channels(self, block: Block) -> np.ndarray:
        if self.class_shares:
            return np.vstack(
                [np.ones(block.size), class_flags(block.target, len(self.class_shares))]
            )
        return np.vstack([np.ones(block.size), self.standardised(block.target)])

    def standardised(self, target: np.ndarray) -> np.ndarray:
        return round_to_grid((target - self.mean) / self.scale)

    def node_values(self, totals: np.ndarray) -> np.ndarray:
        weight = totals[:, :1].astype(float)
        return np.where(weight > 0, totals[:, 1:] / np.maximum(weight, 1), self.prior)

    def predictions(self, values: np.ndarray) -> np.ndarray:
        return (
            complete_class_probabilities(values, len(self.class_shares))
            if self.class_shares
            else self.mean + self.scale * values
        )


@dataclass(frozen=True)
class BatchCandidates:
    """The ``candidates`` that share a batch of trees.

    For each candidate, ``counts`` is the number of trees it uses from this batch and ``sizes`` is its ensemble size;
    ``min_n``, ``max_depth`` and ``min_gain`` are its stopping criteria.
    """

    candidates: Sequence[int]
    counts: np.ndarray
    sizes: np.ndarray
    min_n: np.ndarray
    max_depth: np.ndarray
    min_gain: np.ndarray

    def stand_ins(self, trees: Trees, depth: np.ndarray) -> list[np.ndarray]:
        """Per candidate, the node whose value each node takes. ``depth`` counts from the roots of the whole trees."""
        limits = zip(self.min_n, self.max_depth, self.min_gain)
        return [
            trees.stand_ins(
                (trees.totals[:, 0] < min_n)
                | (depth >= max_depth)
                | (trees.gain < min_gain)
            )
            for min_n, max_depth, min_gain in limits
        ]


@dataclass(frozen=True)
class TreeBatch:
    """A batch of fitted trees shared by several candidates."""

    users: BatchCandidates
    trees: Trees
    targets: TargetEncoding

    @property
    def candidates(self) -> Sequence[int]:
        return self.users.candidates

    @property
    def tree_batches(self) -> list[Trees]:
        return [self.trees]

    @cached_property
    def _values(self) -> list[np.ndarray]:
        values = self.targets.node_values(self.trees.totals)
        return [
            values.take(value_nodes, axis=0)
            for value_nodes in self.users.stand_ins(self.trees, self.trees.depth)
        ]

    def predict(self, block: Block) -> np.ndarray:
        leaves = self.trees.apply(block.codes)
        counts = self.users.counts
        means = np.stack(
            [
                values.take(leaves[:n], axis=0).mean(axis=0)
                for values, n in zip(self._values, counts)
            ]
        )
        return (
            self.targets.predictions(means) * (counts / self.users.sizes)[:, None, None]
        )


def _iter_tree_batches(
    group: dict[int, TreeAverage], encoding: Encoding, entries: int, n_merged: int
) -> Iterator[np.ndarray]:
    """Split the tree indices into batches small enough for their rows to fit in the CPU cache."""
    tree_ids = np.arange(get_parameter_values(group, "trees").max())
    trees_per_batch = max(
        entries / encoding.n_fitted, min(entries / n_merged, _MERGED_TREES_PER_BATCH), 1
    )
    return iter(np.array_split(tree_ids, math.ceil(len(tree_ids) / trees_per_batch)))


@dataclass(frozen=True)
class _BootstrapSampler:
    """Samples rows and bootstrap weights for each tree. Without ``seeds``, uses every row once for a single tree."""

    seeds: np.ndarray | None
    targets: TargetEncoding

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if isinstance(block, MergedBlock):
            return self._merged(block)
        weights = (
            np.ones((1, block.size), np.uint8)
            if self.seeds is None
            else poisson_weights(self.seeds, block.seed)
        )
        sampled = np.flatnonzero(weights > 0)
        tree, row = np.divmod(sampled, block.size)
        return (
            tree,
            row,
            block.per_case(self.targets.channels(block)).take(row, axis=1)
            * weights.take(sampled),
        )

    def _merged(self, block: MergedBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample each row independently, then aggregate rows with identical bin codes into one entry per tree."""
        if self.seeds is None:
            sums = self._sums(block, block.per_case(np.ones(len(block.place))))
        elif (
            block.weight is None
            and len(block.place) >= _HIGH_ROWS_PER_ENTRY * block.size
        ):
            sums = self._sums_by_runs(block)
        else:
            tree_weights = (
                poisson_weights(seed, block.seed)[0] for seed in self.seeds[:, None]
            )
            sums = np.hstack(
                [self._sums(block, block.per_case(weights)) for weights in tree_weights]
            )
        if self.targets.class_shares:
            sums = np.vstack([sums.sum(axis=0), sums[int(len(sums) == 2) :]])
        sampled = np.flatnonzero(sums[0] > 0)
        return *np.divmod(sampled, block.size), sums.take(sampled, axis=1)

    def _sums(self, block: MergedBlock, weights: np.ndarray) -> np.ndarray:
        n_classes, weights = len(self.targets.class_shares), weights.astype(float)
        if not n_classes:
            values = block.remembered(
                "outcome", block.target, lambda: self.targets.standardised(block.target)
            )
            return np.array(
                [
                    np.bincount(block.place, channel, block.size)
                    for channel in (weights, weights * values)
                ]
            )
        group_ids = block.remembered(
            "cell",
            block.target,
            lambda: block.target.astype(np.intp) * block.size + block.place,
        )
        return np.bincount(group_ids, weights, n_classes * block.size).reshape(
            n_classes, -1
        )

    def _sums_by_runs(self, block: MergedBlock) -> np.ndarray:
        """Compute ``_sums`` for all trees by reducing contiguous runs of rows, which avoids a scatter-add per row."""
        sums = np.zeros(
            (len(self.seeds), len(self.targets.class_shares) or 2, block.size)
        )
        for row_seeds, outcome, run_starts, group_ids in block.remembered(
            "runs", block.target, lambda: list(self._runs(block))
        ):
            for tree_seed, tree_sums in zip(self.seeds[:, None], sums):
                weights = poisson_weights(tree_seed, row_seeds)[0].astype(np.int32)
                tree_sums.ravel()[group_ids] += np.add.reduceat(
                    weights, run_starts, dtype=np.int32
                )
                if outcome is not None:
                    tree_sums[1][group_ids] += np.add.reduceat(
                        weights * outcome, run_starts
                    )
        return np.hstack(sums)

    def _runs(self, block: MergedBlock) -> Iterator[tuple]:
        """Sort rows by class and bin codes; yield seeds, outcomes, run offsets and group IDs per cache-sized chunk."""
        has_classes = bool(self.targets.class_shares)
        group_ids = (
            block.target.astype(np.intp) * block.size + block.place
            if has_classes
            else block.place
        )
        order = np.argsort(narrow(group_ids), kind="stable")
        for rows in (
            order[i : i + _DRAWS_PER_CHUNK]
            for i in range(0, len(order), _DRAWS_PER_CHUNK)
        ):
            outcome = (
                None if has_classes else self.targets.standardised(block.target[rows])
            )
            run_starts = np.flatnonzero(np.diff(group_ids[rows], prepend=-1))
            yield block.seed[rows], outcome, run_starts, group_ids[rows[run_starts]]


@dataclass(frozen=True)
class TreeBatchSpec:
    """The specification for growing one batch of trees, independent of how the rows are partitioned."""

    users: BatchCandidates
    targets: TargetEncoding
    layout: BinLayout
    limits: SplitLimits
    seeds: np.ndarray
    entries: EntrySampler

    @classmethod
    def of(
        cls,
        group: dict[int, TreeAverage],
        numbers: np.ndarray,
        layout: BinLayout,
        encoding: Encoding,
    ) -> TreeBatchSpec:
        group = {
            position: candidate
            for position, candidate in group.items()
            if candidate.trees > numbers[0]
        }
        first_candidate = next(iter(group.values()))
        targets = TargetEncoding.of(encoding)
        sizes, min_n, depths = (
            get_parameter_values(group, name)
            for name in ("trees", "min_n", "tree_depth")
        )
        min_gain = (
            get_parameter_values(group, "cost_complexity")
            * targets.impurity_per_row
            * encoding.n_fitted
        )
        limits = SplitLimits(
            max_depth=depths.max(),
            mtry=first_candidate.predictors_per_split(layout.n_predictors),
            min_split_weight=min_n.min(),
            min_child_weight=first_candidate.min_leaf,
            min_gain=min_gain.min(),
            class_flags=bool(targets.class_shares),
        )
        seeds = derive_stream_seeds(first_candidate.seed, numbers)
        batch_candidates = BatchCandidates(
            list(group), np.searchsorted(numbers, sizes), sizes, min_n, depths, min_gain
        )
        sampler = _BootstrapSampler(
            seeds if first_candidate.bootstrap else None, targets
        )
        return cls(
            batch_candidates,
            targets,
            layout,
            limits,
            derive_stream_seeds(seeds, 0),
            sampler,
        )

    def grow(self, share: Share) -> Procedure:
        return TreeBatch(
            self.users,
            (yield from self.grow_trees(share.in_one_block, share.is_spread)),
            self.targets,
        )

    def grow_trees(self, in_one_block: bool, is_distributed: bool = False) -> Procedure:
        if in_one_block and len(self.targets.class_shares) == 2:
            return (
                yield partial(
                    grow_from_counts, self.layout, self.seeds, self.limits, self.entries
                )
            )
        return (
            yield from grow(
                self.layout,
                self.seeds,
                self.limits,
                self.entries,
                in_one_block,
                is_distributed,
            )
        )

    def grow_and_prune(self, share: Share) -> Procedure:
        unpruned = yield from replace(
            self, limits=replace(self.limits, min_gain=0)
        ).grow(share)
        return replace(
            unpruned, trees=prune_trees(unpruned.trees, self.limits.min_gain)
        )
