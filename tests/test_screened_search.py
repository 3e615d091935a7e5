"""Tests that exact high-dimensional neighbour search prunes most donors with a single-precision prefilter."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators.cells import CellSearch, Euclidean


def assert_exact_neighbours(
    donors: np.ndarray, queries: np.ndarray, k: int = 5
) -> None:
    actual = (
        CellSearch(donors, k, Euclidean(), 0)
        .nearest(queries, np.full(len(queries), np.inf))[1]
        .reshape(-1, k)
    )
    expected = [
        np.argsort(Euclidean().length(query - donors).round(9), kind="stable")[:k]
        for query in queries[::3]
    ]
    assert np.array_equal(actual[::3], expected)


def test_computes_few_exact_distances_when_bounding_boxes_cannot_prune(monkeypatch):
    points = np.random.default_rng(0).normal(size=(20_300, 24))
    pair_counts = []
    original_table = Euclidean.table
    monkeypatch.setattr(
        Euclidean,
        "table",
        lambda self, a, b: pair_counts.append(len(a) * len(b))
        or original_table(self, a, b),
    )
    assert_exact_neighbours(points[300:], points[:300])
    assert sum(pair_counts) < 0.2 * 300 * 20_000


@pytest.mark.parametrize(
    "scale, offset, outlier", [(1, 0, 1), (1e-3, 1e6, 1), (1, 0, 1e30), (1e-30, 0, 1)]
)
def test_screening_keeps_ties_at_any_scale(scale, offset, outlier):
    points = np.random.default_rng(1).integers(0, 3, (4500, 12)) * float(scale) + offset
    points[::150] *= outlier
    assert_exact_neighbours(points[150:], points[:300])


def test_screening_supports_k_larger_than_cell_size():
    points = np.random.default_rng(2).normal(size=(4500, 12))
    assert_exact_neighbours(points[150:], points[:300], k=300)
