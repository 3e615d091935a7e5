from __future__ import annotations

import tracemalloc

import numpy as np

from foldwise.models.blocks import Block
from foldwise.models.logistic import _compute_gradient_sums
from tests.support.brute_force import assert_close


def test_gradient_sums_do_not_materialize_full_score_matrix():
    rng, n_rows = np.random.default_rng(0), 16_000
    features = rng.normal(size=(n_rows, 5))
    target = rng.integers(0, 2, n_rows)
    weight = rng.integers(1, 4, n_rows)
    block = Block(
        n_rows, 5, features, np.zeros(0, int), np.zeros(0), target=target, weight=weight
    )
    intercepts = rng.normal(size=(60, 1))
    slopes = rng.normal(size=(60, 1, 5))
    tracemalloc.start()
    loss, intercept_gradients, slope_gradients = _compute_gradient_sums(
        2, intercepts, slopes, block
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    scores = intercepts + slopes[:, 0] @ features.T
    weighted_errors = (1 / (1 + np.exp(-scores)) - target) * weight
    assert_close(loss, (np.logaddexp(0, scores) - scores * target) @ weight)
    assert_close(intercept_gradients[:, 0], weighted_errors.sum(axis=1))
    assert_close(slope_gradients[:, 0], weighted_errors @ features)
    assert peak_bytes < scores.nbytes
