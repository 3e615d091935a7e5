"""Approximate nearest neighbour search in high dimensions, tuned to a measured recall target.

The index is a two-level inverted file. Its upper cells are trained on a bounded sample and partition the donors (the
candidate neighbours) across tasks. Each task clusters its own donors into lower cells, which therefore stay small
regardless of table size. A query probes its own cell first, then only cells whose boundaries lie well within the
distance to its current k-th neighbour. All candidates are ranked by exact distance.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.sql import array, derive, number, project
from foldwise.operators.cells import TIE_TOLERANCE, Euclidean
from foldwise.operators.inverted_file import InvertedFileIndex
from foldwise.operators.neighbours import SLACK, NeighbourSearch
from foldwise.operators.points import GROUP, POINT, CellIndex, cell_rows
from foldwise.runtime import materialize

UPPER_CELL_ROWS = 8192
RECALL_SAMPLE_QUERIES = 500
# Ordered from exact search (0.0) to the value that probes the fewest cells.
SLACK_GRID = (0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0, 8.0)

log = logging.getLogger(__name__)


def find_approximate_nearest(
    queries: DataFrame,
    donors: DataFrame,
    key: str,
    k: int,
    recall: float = 0.95,
    exclude_self: bool = False,
) -> DataFrame:
    """Approximate ``nearest`` under Euclidean distance, aiming to find the fraction ``recall`` of true neighbours."""
    index = NeighbourIndex.of(donors, key, k, exclude_self)
    return index.nearest(queries, choose_slack(index.recalls(queries), recall))


def choose_slack(recalls: dict[float, float], target_recall: float) -> float:
    """Return the largest slack, and so the cheapest search, whose measured recall meets ``target_recall``."""
    slack = max(
        (slack for slack, recall in recalls.items() if recall >= target_recall),
        default=0.0,
    )
    log.info("Searching with slack %s; the recalls by slack are %s.", slack, recalls)
    return slack


@dataclass(frozen=True)
class NeighbourIndex:
    """Index of ``donors`` points, each assigned to an upper cell. It can be persisted and reused across searches."""

    key: str
    k: int
    exclude_self: bool
    cells: CellIndex
    donors: DataFrame

    @classmethod
    def of(
        cls, donors: DataFrame, key: str, k: int, exclude_self: bool = False
    ) -> NeighbourIndex:
        """Build an index for ``k``-nearest-neighbour search from points with no missing coordinates."""
        search = NeighbourSearch(key, k + exclude_self, Euclidean(), InvertedFileIndex)
        return cls(
            key,
            k,
            exclude_self,
            *search.indexed(search.eligible(donors), _get_upper_cell_rows(donors)),
        )

    def nearest(self, queries: DataFrame, slack: float) -> DataFrame:
        """Add each query's ``neighbours``, each at most (1 + slack) times as far as the true neighbour of that rank."""
        results = self._search.across_cells(queries, self.cells, self.donors, slack)
        return self._search.without_self(results) if self.exclude_self else results

    def recalls(
        self, queries: DataFrame, sample_size: int = RECALL_SAMPLE_QUERIES
    ) -> dict[float, float]:
        """Estimate recall for each slack in ``SLACK_GRID``.

        Recall is the fraction of returned neighbours that are no farther than the true k-th neighbour. It is measured
        on a hash-based sample of ``sample_size`` distinct query points, searched against all donors.
        """
        points = derive(
            queries.select(GROUP, POINT), _trial=f"xxhash64({GROUP}, {POINT})"
        ).distinct()
        sample = materialize(points.orderBy("_trial").limit(sample_size))
        trials = derive(sample, {SLACK: f"explode({array(map(number, SLACK_GRID))})"})
        results = self._search.from_points(trials, self.cells, self.donors)
        rows = project(
            results, ["_trial", SLACK], distances="neighbours.distance"
        ).collect()
        distances = {
            (query_id, slack): np.array(dists[self.exclude_self :])
            for query_id, slack, dists in rows
        }
        hits = dict.fromkeys(SLACK_GRID, 0)
        for (query_id, slack), dists in distances.items():
            hits[slack] += np.count_nonzero(
                dists <= distances[query_id, 0.0].max(initial=0) + TIE_TOLERANCE
            )
        return {
            slack: float(n / hits[0.0]) if hits[0.0] else 1.0
            for slack, n in hits.items()
        }

    @property
    def _search(self) -> NeighbourSearch:
        return NeighbourSearch(
            self.key, self.k + self.exclude_self, Euclidean(), InvertedFileIndex
        )


def _get_upper_cell_rows(donors: DataFrame) -> int:
    return min(UPPER_CELL_ROWS, cell_rows(donors))
