"""Hyperparameter ranges and search grids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

import numpy as np

from foldwise.functions.algebra import squared_distances
from foldwise.functions.randomness import DEFAULT_SEED

Candidate = dict[str, Any]
_NUM_DESIGN_ATTEMPTS = 200


@dataclass(frozen=True)
class ParamRange:
    """A range from ``low`` to ``high``: log-scaled if ``log`` is set, otherwise integer-valued if both bounds are."""

    low: float
    high: float
    log: bool = False

    def at(self, position: float) -> float:
        """Map a position in [0, 1] to a value in the range."""
        if self.log:
            return float(self.low ** (1 - position) * self.high**position)
        if isinstance(self.low, int) and isinstance(self.high, int):
            return min(self.low + int(position * (self.high - self.low + 1)), self.high)
        return float(self.low + position * (self.high - self.low))

    def levels(self, n_levels: int) -> list[float]:
        return [self.at(position) for position in np.linspace(0, 1, n_levels)]


def build_candidate(
    ranges: Mapping[str, ParamRange], positions: Sequence[float]
) -> Candidate:
    return {
        name: param_range.at(position)
        for (name, param_range), position in zip(ranges.items(), positions)
    }


def build_regular_grid(**param_values: Sequence) -> list[Candidate]:
    """Return the Cartesian product of the parameter values; the last parameter varies fastest."""
    return [
        dict(zip(param_values, combination))
        for combination in product(*param_values.values())
    ]


def sample_latin_hypercube(
    size: int, n_dims: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample points in the unit hypercube, with exactly one in each of ``size`` equal intervals along every axis."""
    return (
        rng.random((size, n_dims)).argsort(axis=0) + rng.random((size, n_dims))
    ) / size


def latin_hypercube(
    size: int, ranges: Mapping[str, ParamRange], seed: int = DEFAULT_SEED
) -> list[Candidate]:
    return [
        build_candidate(ranges, point)
        for point in sample_latin_hypercube(
            size, len(ranges), np.random.default_rng(seed)
        )
    ]


def space_filling(
    size: int, ranges: Mapping[str, ParamRange], seed: int = DEFAULT_SEED
) -> list[Candidate]:
    """Build a maximin design: sample many Latin hypercubes and keep the one with the largest minimum point distance."""
    rng = np.random.default_rng(seed)
    designs = (
        sample_latin_hypercube(size, len(ranges), rng)
        for _ in range(_NUM_DESIGN_ATTEMPTS)
    )
    best_design = max(
        designs,
        key=lambda points: (
            squared_distances(points, points) + np.eye(size) * len(ranges)
        ).min(),
    )
    return [build_candidate(ranges, point) for point in best_design]


def deduplicate_candidates(candidates: Sequence[Candidate]) -> list[Candidate]:
    return list(
        {tuple(candidate.items()): candidate for candidate in candidates}.values()
    )
