"""Inverted file (IVF) index that partitions Euclidean space into k-means Voronoi cells (Sivic and Zisserman 2003).

Bounding boxes stop pruning cells at a few dozen dimensions, because each box is narrow along only a few of them. The
boundary between two Voronoi cells remains useful for pruning: a neighbour at distance r rarely lies beyond a boundary
that is more than a small fraction of r away. A search with some slack therefore probes few cells and keeps recall high.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from foldwise.operators.cells import TIE_TOLERANCE, BoundingBox, CellTree, Metric

LLOYD_ROUNDS = 4

_GRID_STEPS = 2**16
_GRID_LIMIT = 2**20
_PAIRS_PER_CHUNK = 2**22


@dataclass(frozen=True)
class InvertedFileIndex:
    """Drop-in alternative to ``CellTree`` whose cell IDs are indices into ``centroids``.

    Points are quantised to an integer grid around ``origin``, where matrix products are exact. Cell assignment is
    therefore deterministic across batches and machines.
    """

    origin: np.ndarray
    step: float
    centroids: np.ndarray

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        leaf_size: float,
        metric: Metric,
        is_sample: bool = False,
    ) -> InvertedFileIndex:
        """Seed centroids from balanced tree leaves of at most ``leaf_size`` points, then run Lloyd's algorithm."""
        if not len(points):
            return cls(np.zeros(points.shape[1]), 1.0, np.zeros((1, points.shape[1])))
        origin = np.median(points, axis=0)
        scale = np.quantile(metric.length(points - origin), 0.99, method="lower") or 1.0
        index = cls(origin, scale / _GRID_STEPS, points[:0])
        grid = index._on_grid(points)
        index = replace(
            index,
            centroids=_compute_centroids(
                grid, CellTree.build(grid, leaf_size, metric).home(grid)
            ),
        )
        for _ in range(LLOYD_ROUNDS):
            index = replace(
                index, centroids=_compute_centroids(grid, index.home(points))
            )
        return index

    @property
    def n_cells(self) -> int:
        return len(self.centroids)

    def bounded(self, boxes: dict[int, BoundingBox]) -> InvertedFileIndex:
        """Return the index unchanged, since its cell boundaries are valid for any points."""
        return self

    def home(self, points: np.ndarray, as_queries: bool = False) -> np.ndarray:
        """Assign each point to the cell of its nearest centroid, breaking ties by lowest cell ID."""
        nearest = [
            self._squares(self._on_grid(points[rows])).argmin(axis=1)
            for rows in self._chunks(points)
        ]
        return np.concatenate(nearest)

    def beyond_home(
        self, points: np.ndarray, radius: np.ndarray, metric: Metric, slack: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points outside it that are close enough to its boundary to probe it.

        The caller may shrink ``radius`` in place during iteration.
        """
        rounding_error = math.sqrt(len(self.origin))
        for rows in self._chunks(points):
            sq_dists = self._squares(self._on_grid(points[rows]))
            home_cells, home_idx = np.unique(
                sq_dists.argmin(axis=1), return_inverse=True
            )
            centroid_dists = np.sqrt(
                np.maximum(self._squares(self.centroids[home_cells]), 1)
            )[home_idx]
            boundary_dists = (
                (
                    (sq_dists - sq_dists.min(axis=1, keepdims=True))
                    / (2 * centroid_dists)
                    - rounding_error
                )
                * self.step
                * (1 + slack)
            )
            boundary_dists[np.arange(len(rows)), home_cells[home_idx]] = np.nan
            for cell in np.flatnonzero(
                (boundary_dists <= radius[rows, None] + TIE_TOLERANCE).any(axis=0)
            ):
                if len(
                    nearby_rows := rows[
                        boundary_dists[:, cell] <= radius[rows] + TIE_TOLERANCE
                    ]
                ):
                    yield int(cell), nearby_rows

    def _chunks(self, points: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(points)), len(points) * self.n_cells // _PAIRS_PER_CHUNK + 1
        )

    def _on_grid(self, points: np.ndarray) -> np.ndarray:
        return np.rint(
            np.clip((points - self.origin) / self.step, -_GRID_LIMIT, _GRID_LIMIT)
        )

    def _squares(self, grid: np.ndarray) -> np.ndarray:
        sq_dists = grid @ (-2 * self.centroids.T)
        sq_dists += np.einsum("ij,ij->i", self.centroids, self.centroids)
        sq_dists += np.einsum("ij,ij->i", grid, grid)[:, None]
        return sq_dists


def _compute_centroids(grid: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the mean of each non-empty cell, rounded to the nearest grid point."""
    _, cell_idx, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    return np.rint(
        np.column_stack([np.bincount(cell_idx, coords) for coords in grid.T])
        / sizes[:, None]
    )
