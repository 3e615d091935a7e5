"""Histogram bin layout and candidate splits for a resample's binned columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from foldwise.models.encoding import N_CODES, Encoding

PREDICTOR_ORDERS = 1024


@dataclass(frozen=True)
class BinLayout:
    """The concatenated bins of all columns. Bin b is the split ``code <= b``, or ``code == b`` in a nominal column."""

    names: Sequence[str]
    bins: np.ndarray
    nominal: np.ndarray
    one_hot: bool

    @classmethod
    def of(cls, encoding: Encoding) -> BinLayout:
        columns = [
            (name, len(encoding.edges[name]) + 1, False) for name in encoding.numeric
        ]
        for name, levels in encoding.levels.items():
            ordered = encoding.ordered_bins.get(name)
            columns.append(
                (name, max(len(levels), 1), True)
                if ordered is None
                else (name, ordered.max() + 1, False)
            )
        names, bins, nominal = zip(*columns or [("", 1, False)])
        return cls(
            names, np.array(bins), np.array(nominal), encoding.needs.levels == "one_hot"
        )

    @cached_property
    def start(self) -> np.ndarray:
        return np.cumsum(self.bins) - self.bins

    @cached_property
    def column(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bins)), self.bins)

    @cached_property
    def code(self) -> np.ndarray:
        return np.arange(len(self.column)) - self.start[self.column]

    @cached_property
    def sides(self) -> np.ndarray:
        """The column, first code and number of codes for each split's left and right sides, interleaved."""
        low = self.code * self.nominal[self.column]
        left = [self.column, low, self.code + 1 - low]
        right = [self.column, self.code + 1, N_CODES - 1 - self.code + low]
        return np.stack([left, right], axis=2).reshape(3, -1)

    @cached_property
    def predictor(self) -> np.ndarray:
        """The predictor index of each split, or -1 if it has none. A predictor is a column or one level's indicator."""
        nominal = self.nominal[self.column]
        usable = (self.bins[self.column] > 1) & (
            ~nominal | (self.code > 0) | self.one_hot
        )
        return np.where(
            usable, np.cumsum(usable & (nominal | (self.code == 0))) - 1, -1
        )

    @cached_property
    def n_predictors(self) -> int:
        return int(self.predictor.max()) + 1

    @cached_property
    def run(self) -> np.ndarray:
        """The cumulative-sum segment ID of each bin. Each ordered column and each nominal level is one segment."""
        return np.cumsum(self.nominal[self.column] | (self.code == 0), dtype=np.int32)

    @property
    def rank_type(self) -> type:
        return np.int16 if self.n_predictors < np.iinfo(np.int16).max else np.int32

    @cached_property
    def draw_ranks(self) -> np.ndarray:
        """Random permutations of the predictors, stored as the rank of each split's predictor."""
        ranks = (
            np.random.default_rng(0)
            .random((PREDICTOR_ORDERS, self.n_predictors))
            .argsort(axis=1)
        )
        sentinel_rank = np.full((PREDICTOR_ORDERS, 1), np.iinfo(self.rank_type).max)
        return np.ascontiguousarray(
            np.hstack([ranks, sentinel_rank]).astype(self.rank_type)[:, self.predictor]
        )

    @cached_property
    def column_ranks(self) -> np.ndarray:
        """The minimum predictor rank of each column, for each permutation in ``draw_ranks``."""
        return np.minimum.reduceat(self.draw_ranks, self.start, axis=1)

    @cached_property
    def _ordered_runs(self) -> list[tuple[slice, np.ndarray]]:
        """For each run of adjacent ordered columns, its bin slice and the offsets of all columns after the first."""
        ordered = np.flatnonzero(~self.nominal)
        runs = [
            run
            for run in np.split(ordered, np.flatnonzero(np.diff(ordered) > 1) + 1)
            if len(run)
        ]
        return [
            (
                slice(self.start[r[0]], self.start[r[-1]] + self.bins[r[-1]]),
                self.start[r[1:]],
            )
            for r in runs
        ]

    def to_left_totals(self, sums: np.ndarray) -> None:
        """Convert per-bin sums to the left-side sums of each split, in place."""
        # Every column's bins add up to the node total, so subtracting it resets the cumulative sum between columns.
        total = sums[..., : self.bins[0]].sum(axis=-1, keepdims=True)
        for run, reset_offsets in self._ordered_runs:
            sums[..., reset_offsets] -= total
            sums[..., run].cumsum(axis=-1, out=sums[..., run])

    def node_totals(self, left_sums: np.ndarray) -> np.ndarray:
        return (
            left_sums[..., : self.bins[0]].sum(axis=-1)
            if self.nominal[0]
            else left_sums[..., self.bins[0] - 1]
        )

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}
