"""Test that bootstrap weights are summed in small sorted chunks when many rows share the same bins."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.functions.randomness import poisson_weights, derive_stream_seeds
from foldwise.models.blocks import Block
from foldwise.models.encoding import CODE_TYPE, Encoding
from foldwise.models.trees import forest
from foldwise.models.trees.merging import merged

N_ROWS = 100_000


@pytest.mark.parametrize("shares", [(), (1.0,), (0.5, 0.5), (0.3, 0.4, 0.3)])
def test_chunked_sums_match_per_row_bootstrap_weights(monkeypatch, shares):
    rng = np.random.default_rng(0)
    learner = forest.RandomForest(trees=3)
    target = rng.integers(0, len(shares), N_ROWS) if shares else rng.normal(size=N_ROWS)
    codes = rng.integers(0, 9, (2, N_ROWS), CODE_TYPE)
    raw_block = Block(
        N_ROWS,
        codes=codes,
        target=target,
        seed=derive_stream_seeds(0, np.arange(N_ROWS)),
    )
    encoding = Encoding(
        learner.needs,
        ["a", "b"],
        {},
        {},
        N_ROWS,
        0,
        shares,
        edges=dict.fromkeys("ab", np.arange(8)),
    )
    merged_block = merged(raw_block)
    (tree_batch,) = learner.plantings([learner], encoding, n_merged=merged_block.size)
    tree_indices, row_indices, channels = tree_batch.entries(raw_block)
    expected = [
        np.bincount(
            tree_indices * merged_block.size + merged_block.place[row_indices], values
        )
        for values in channels
    ]
    chunk_sizes = []

    def spy_poisson_weights(streams, seeds):
        chunk_sizes.append(len(seeds))
        return poisson_weights(streams, seeds)

    monkeypatch.setattr(forest, "poisson_weights", spy_poisson_weights)
    assert np.array_equal(tree_batch.entries(merged_block)[2], expected)
    assert max(chunk_sizes) < N_ROWS / 2
