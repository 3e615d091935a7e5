"""A frequent-pattern tree (FP-tree; Han, Pei and Yin 2000) stored as flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from foldwise.llm.batches import counts_to_offsets

ROOT = -1


@dataclass(frozen=True)
class PrefixTree:
    """A trie in which rows with a common prefix share a path. A node's ``weight`` counts the rows with its prefix."""

    parent: np.ndarray
    item: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> PrefixTree:
        """Build a tree from flattened rows of item ids, inserting all rows together one level at a time."""
        offsets = counts_to_offsets(lengths)
        n_items = int(items.max(initial=0)) + 1
        active_rows = np.arange(len(lengths))
        current_nodes = np.full(len(lengths), ROOT)
        levels, n_nodes = [np.zeros((3, 0), np.int64)], 0
        for depth in range(lengths.max(initial=0)):
            active_rows = active_rows[lengths[active_rows] > depth]
            edges, edge_indices = np.unique(
                current_nodes[active_rows] * n_items
                + items[offsets[active_rows] + depth],
                return_inverse=True,
            )
            levels.append(
                np.stack(
                    [
                        *np.divmod(edges, n_items),
                        sum_by_group(
                            edge_indices, multiplicities[active_rows], len(edges)
                        ),
                    ]
                )
            )
            current_nodes[active_rows] = n_nodes + edge_indices
            n_nodes += len(edges)
        return cls(*np.hstack(levels))

    def lineages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (node, ancestor) pair once, as parallel arrays: parents first, then grandparents, and so on."""
        nodes = np.arange(len(self.parent))
        ancestors = self.parent
        while (has_ancestor := ancestors != ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parent[ancestors]


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the exact integer sum of ``values`` for each group id."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums
