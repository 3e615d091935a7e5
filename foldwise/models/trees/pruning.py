"""Cost-complexity pruning (Breiman, Friedman, Olshen and Stone 1984)."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from foldwise.models.trees.nodes import Trees


def compute_pruning_alphas(first_child: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Return the smallest alpha (penalty per leaf) at which each split is pruned, or 0 for a leaf.

    Nodes must follow their parents, siblings must be adjacent, and only splits may have a positive ``gain``. A split is
    pooled with any stronger splits below it, and the pool is pruned together at its mean gain. This gives the same
    path as iterative weakest-link pruning, using one bottom-up pass and one top-down pass.
    """
    alphas, pools = np.zeros(len(gain)), {}
    splits = np.flatnonzero(gain > 0).tolist()
    for node in reversed(splits):
        child_pools = sorted(
            pools.pop(first_child[node], []) + pools.pop(first_child[node] + 1, [])
        )
        total_gain, n_splits = gain[node], 1
        while child_pools and child_pools[-1][0] >= total_gain / n_splits:
            _, pool_gain, pool_size = child_pools.pop()
            total_gain = total_gain + pool_gain
            n_splits = n_splits + pool_size
        alphas[node] = total_gain / n_splits
        pools[node] = [*child_pools, (total_gain / n_splits, total_gain, n_splits)]
    for node in splits:
        children = slice(first_child[node], first_child[node] + 2)
        alphas[children] = np.minimum(alphas[children], alphas[node])
    return alphas


def prune_trees(trees: Trees, alpha: float) -> Trees:
    """Return the optimal subtrees for penalty ``alpha``. Each remaining split's ``gain`` becomes its pruning alpha."""
    alphas = compute_pruning_alphas(trees.child, trees.gain)
    keep = alphas > alpha
    leaf_child = np.arange(len(keep)) - 1
    return replace(
        trees,
        span=trees.span * keep,
        child=np.where(keep, trees.child, leaf_child),
        gain=alphas * keep,
    )
