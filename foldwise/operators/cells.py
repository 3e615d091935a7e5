"""Distance metrics and spatial partitioning for nearest-neighbour search with cell-level pruning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np

from foldwise.functions.algebra import squared_distances
from foldwise.functions.arrow import group_indices_by_value
from foldwise.functions.numbers import TIE_DECIMALS

TIE_TOLERANCE = 2 * 10.0**-TIE_DECIMALS
_LEAF_POINTS = 256
_QUERIES_PER_CHUNK = 1024
_LARGE_TIE_COUNT = 32 * _QUERIES_PER_CHUNK
_REGION_POINTS = 4 * _LEAF_POINTS
_MIN_SCREENED_AXES = 12
_MIN_SCREENED_QUERIES = 256
_SHORTLISTS_PER_CHUNK = 96


@dataclass(frozen=True)
class Euclidean:
    """Euclidean distance. Missing values are not supported."""

    allows_gaps = False

    def gaps(self, differences: np.ndarray) -> np.ndarray:
        return np.abs(differences)

    def length(self, differences: np.ndarray) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))

    def table(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise distance matrix from ``a`` to ``b`` and a rounding error bound for each row."""
        centre = b.mean(axis=0)
        error_bound = 1e-6 * (self.length(a - centre) + self.length(b - centre).max())
        return np.sqrt(squared_distances(a, b)), error_bound


@dataclass(frozen=True)
class Gower:
    """Gower distance: the mean absolute difference over columns that are non-missing in both points (Gower 1971).

    Numeric columns must be scaled by their range. ``nominal`` columns hold integer codes and differ by 0 or 1.
    """

    nominal: Sequence[bool]
    allows_gaps = True

    def gaps(self, differences: np.ndarray) -> np.ndarray:
        return np.minimum(np.abs(differences), np.where(self.nominal, 1, np.inf))

    def length(self, differences: np.ndarray) -> np.ndarray:
        return _compute_mean_distance(
            np.nansum(self.gaps(differences), axis=1),
            (~np.isnan(differences)).sum(axis=1),
        )

    def table(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros((len(a), len(b)))
        mismatches = np.zeros((len(a), len(b)), np.int16)
        for left, right, is_nominal in zip(
            a.T[:, :, None], np.ascontiguousarray(b.T), self.nominal
        ):
            if is_nominal:
                mismatches += (left < right) | (left > right)
            else:
                total += np.fmax(np.abs(left - right), 0)
        n_shared = (~np.isnan(a)).astype(float) @ (~np.isnan(b)).astype(float).T
        return _compute_mean_distance(total + mismatches, n_shared), np.full(
            len(a), TIE_TOLERANCE
        )


Metric = Euclidean | Gower


def _compute_mean_distance(total: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
    """Average over shared columns. Pairs with none get NaN, so they fail every comparison and are never selected."""
    return total / np.where(n_shared > 0, n_shared, np.nan)


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose leaves are cells, identified by node index.

    ``left`` is the index of the left child, or 0 for a leaf; the right child is ``left + 1``. After ``bounded``,
    ``low`` and ``high`` hold each node's bounding box, with NaN in columns where any point has a missing value.
    """

    axis: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        leaf_size: float,
        metric: Metric,
        is_sample: bool = False,
    ) -> CellTree:
        """Split at the median of the column with the largest spread until leaves have at most ``leaf_size`` points.

        Before the first split on a column, points with a missing value in it go to a separate branch, because a
        single such point would prevent pruning its cell on that column. A sample may not reveal missing values, so
        with ``is_sample`` that branch is always added if the metric allows them.
        """
        queue = [(np.arange(len(points)), frozenset())]
        nodes = []
        for rows, split_axes in queue:
            split = (
                _find_median_split(points[rows], metric)
                if len(rows) > leaf_size
                else None
            )
            if split is None:
                nodes.append((0, 0.0, 0))
                continue
            axis, threshold = split
            values = points[rows, axis]
            if axis not in split_axes and (
                np.isnan(values).any() or (is_sample and metric.allows_gaps)
            ):
                threshold = -np.inf
            nodes.append((axis, threshold, len(queue)))
            queue += [
                (rows[mask], split_axes | {axis})
                for mask in (~(values > threshold), values > threshold)
            ]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def n_cells(self) -> int:
        """The exclusive upper bound on cell IDs."""
        return len(self.left)

    def home(self, points: np.ndarray, as_queries: bool = False) -> np.ndarray:
        """Return each point's home cell. Missing values go left, but queries skip the sparse missing-value branches."""
        nodes = np.zeros(len(points), np.intp)
        rows = np.arange(len(points))
        while len(rows := rows[self.left[nodes[rows]] > 0]):
            current = nodes[rows]
            go_right = points[rows, self.axis[current]] > self.threshold[current]
            nodes[rows] = self.left[current] + (
                go_right | (as_queries & np.isneginf(self.threshold[current]))
            )
        return nodes

    def bounded(self, boxes: dict[int, BoundingBox]) -> CellTree:
        """Return a copy with the cells' bounding boxes propagated to all nodes. Cells without a box are empty."""
        n_dims = len(next(iter(boxes.values())).low) if boxes else 1
        low = np.full((len(self.left), n_dims), np.inf)
        high = np.full((len(self.left), n_dims), -np.inf)
        for cell, box in boxes.items():
            low[cell], high[cell] = box.low, box.high
        for node in np.flatnonzero(self.left)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            low[node] = low[children].min(axis=0)
            high[node] = high[children].max(axis=0)
        return replace(self, low=low, high=high)

    def steered_to(self, cell_sizes: dict[int, int], k: int) -> CellTree:
        """Return a copy that routes every query to a cell with at least ``k`` points, if such a cell exists."""
        max_cell_sizes = np.zeros(len(self.left), np.int64)
        max_cell_sizes[list(cell_sizes)] = list(cell_sizes.values())
        threshold = self.threshold.copy()
        for node in np.flatnonzero(self.left)[::-1]:
            left_max, right_max = max_cell_sizes[self.left[node] : self.left[node] + 2]
            max_cell_sizes[node] = max(left_max, right_max)
            if min(left_max, right_max) < k:
                threshold[node] = np.inf if left_max > right_max else -np.inf
        return replace(self, threshold=threshold)

    def coarsened(self, cell_sizes: dict[int, int], max_points: int) -> CellTree:
        """Return a copy in which every subtree with at most ``max_points`` points is collapsed into one cell."""
        subtree_sizes = np.zeros(len(self.left), np.int64)
        subtree_sizes[list(cell_sizes)] = list(cell_sizes.values())
        for node in np.flatnonzero(self.left)[::-1]:
            subtree_sizes[node] = (
                subtree_sizes[self.left[node]] + subtree_sizes[self.left[node] + 1]
            )
        return replace(self, left=np.where(subtree_sizes > max_points, self.left, 0))

    def beyond_home(
        self, points: np.ndarray, radius: np.ndarray, metric: Metric, slack: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of points from other cells that may have a neighbour in it.

        The caller may shrink ``radius`` in place during iteration.
        """
        home_cells = self.home(points, as_queries=True)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if not len(rows) or (self.low[node] > self.high[node]).any():
                continue
            queries = points[rows]
            min_distance = metric.length(
                queries - np.fmin(np.fmax(queries, self.low[node]), self.high[node])
            )
            rows = rows[
                (min_distance * (1 + slack) <= radius[rows] + TIE_TOLERANCE)
                & (home_cells[rows] != node)
            ]
            if self.left[node]:
                stack += [(self.left[node] + 1, rows), (self.left[node], rows)]
            elif len(rows):
                yield int(node), rows


def _find_median_split(points: np.ndarray, metric: Metric) -> tuple[int, float] | None:
    """Return the column with the largest spread and a near-median threshold with non-missing values on both sides."""
    sorted_columns = np.sort(points.T)
    n_valid = np.count_nonzero(~np.isnan(sorted_columns), axis=1)
    medians = sorted_columns[np.arange(len(sorted_columns)), (n_valid - 1) // 2]
    spread = np.nansum(metric.gaps(points - medians), axis=0)
    axis = int(spread.argmax())
    if spread[axis] == 0:
        return None
    values = sorted_columns[axis, : n_valid[axis]]
    return axis, (
        medians[axis]
        if medians[axis] < values[-1]
        else values[values < medians[axis]][-1]
    )


@dataclass(frozen=True)
class BoundingBox:
    """The axis-aligned bounding box of a set of points. Adding two boxes returns the box enclosing both."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray) -> BoundingBox:
        return cls(points.min(axis=0), points.max(axis=0))

    def __add__(self, other: BoundingBox) -> BoundingBox:
        return BoundingBox(
            np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        )


# A prebuilt tree and the cell ID of each donor.
CellPartitioning = tuple[CellTree, np.ndarray]


def partition_into_cells(
    donors: np.ndarray, metric: Metric, partitioner_cls: type = CellTree
) -> CellPartitioning:
    tree = partitioner_cls.build(donors, _LEAF_POINTS, metric)
    return tree, tree.home(donors)


@dataclass(frozen=True)
class _Region:
    """Donors from adjacent cells, laid out so that one float32 matrix multiplication prunes most of them.

    Squared norms are scaled by ``shrunk`` to more than offset rounding error, so no donor within a query's radius
    is ever pruned.
    """

    members: np.ndarray
    centre: np.ndarray
    reach: float
    shrunk: float
    factors: np.ndarray

    @classmethod
    def of(cls, donors: np.ndarray, members: np.ndarray) -> _Region:
        centre = donors[members].mean(axis=0)
        points = donors[members] - centre
        scale = np.abs(points).max() or 1.0
        points /= scale
        shrink_factor = 1 - 4 * (points.shape[1] + 4) * float(np.finfo(np.float32).eps)
        factors = np.vstack(
            [-2 * points.T, shrink_factor * np.einsum("ij,ij->i", points, points)]
        )
        return cls(members, centre, scale, shrink_factor, factors.astype(np.float32))

    @np.errstate(over="ignore", invalid="ignore")
    def within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of queries that may have a member within their radius, and a member mask for each.

        Pairs that overflow are kept as candidates.
        """
        points = (queries - self.centre) * (1 / self.reach)
        limit = ((radius + TIE_TOLERANCE) / self.reach) ** 2 / self.shrunk + np.finfo(
            np.float32
        ).tiny * len(self.factors)
        limit = (limit - self.shrunk * np.einsum("ij,ij->i", points, points)).astype(
            np.float32
        )
        padded = np.ones((len(points), len(self.factors)), np.float32)
        padded[:, :-1] = points
        partial_distances = padded @ self.factors
        candidate_rows = np.flatnonzero(~(partial_distances.min(axis=1) > limit))
        return candidate_rows, ~(
            partial_distances[candidate_rows] > limit[candidate_rows, None]
        )


class CellSearch:
    """Nearest-neighbour search over the donors of a single task. Ties are broken by donor input order.

    ``partitioner_cls`` partitions the donors into cells unless a precomputed ``partitioning`` is given.
    """

    def __init__(
        self,
        donors: np.ndarray,
        k: int,
        metric: Metric,
        slack: float,
        partitioner_cls: type = CellTree,
        partitioning: CellPartitioning | None = None,
    ):
        self.donors = donors
        self.k = k
        self.metric = metric
        self.slack = slack
        tree, donor_cells = partitioning or partition_into_cells(
            donors, metric, partitioner_cls
        )
        self.members = dict(group_indices_by_value(donor_cells))
        self.tree = tree.bounded(
            {
                cell: BoundingBox.around(donors[rows])
                for cell, rows in self.members.items()
            }
        )

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, donor, distance) for up to k donors within each query's radius, by query then distance."""
        cell_order = np.argsort(self.tree.home(queries, as_queries=True), kind="stable")
        results = []
        for rows in np.array_split(
            cell_order, len(cell_order) // _QUERIES_PER_CHUNK + 1
        ):
            query_idx, donor_idx, distances = self._search(queries[rows], radius[rows])
            results.append((rows[query_idx], donor_idx, distances))
        query_idx, donor_idx, distances = map(np.concatenate, zip(*results))
        order = np.argsort(query_idx, kind="stable")
        return query_idx[order], donor_idx[order], distances[order]

    def _search(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = group_indices_by_value(self.tree.home(queries, as_queries=True))
        use_screening = self._is_worth_screening(queries)
        if not use_screening:
            cells = chain(
                cells, self.tree.beyond_home(queries, radius, self.metric, self.slack)
            )
        blocks = (
            (rows, self.members[cell]) for cell, rows in cells if cell in self.members
        )
        pairs = self._candidates(queries, radius, blocks)
        if use_screening:
            # The home-cell pass only tightened the radii. Those donors are revisited as part of their regions.
            pairs = self._candidates(queries, radius, self._shortlists(queries, radius))
        return self._keep_best(queries, pairs)

    def _is_worth_screening(self, queries: np.ndarray) -> bool:
        """Check whether to screen by region. In exact high-dimensional search, per-cell box tests do not pay off."""
        is_exact = (
            isinstance(self.metric, Euclidean)
            and isinstance(self.tree, CellTree)
            and not self.slack
        )
        is_large = (
            len(queries) >= _MIN_SCREENED_QUERIES
            and len(self.donors) > 4 * _REGION_POINTS
        )
        return is_exact and is_large and queries.shape[1] >= _MIN_SCREENED_AXES

    @cached_property
    def _regions(self) -> tuple[CellTree, dict[int, _Region]]:
        tree = self.tree.coarsened(
            {cell: len(rows) for cell, rows in self.members.items()}, _REGION_POINTS
        )
        return tree, {
            node: _Region.of(self.donors, rows)
            for node, rows in group_indices_by_value(tree.home(self.donors))
        }

    def _shortlists(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small chunks of queries, each with the donors of one region that may be within any query's radius."""
        tree, regions = self._regions
        home_groups = group_indices_by_value(tree.home(queries, as_queries=True))
        for node, rows in chain(
            home_groups, tree.beyond_home(queries, radius, self.metric, 0.0)
        ):
            if node not in regions:
                continue
            hits, member_mask = regions[node].within(queries[rows], radius[rows])
            for chunk in (
                slice(i, i + _SHORTLISTS_PER_CHUNK)
                for i in range(0, len(hits), _SHORTLISTS_PER_CHUNK)
            ):
                yield rows[hits[chunk]], regions[node].members[
                    member_mask[chunk].any(axis=0)
                ]

    def _candidates(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        blocks: Iterable[tuple[np.ndarray, ...]],
    ) -> list:
        """Collect candidate (query, donor) pairs, shrinking ``radius`` in place.

        Each query's radius depends only on its own matches, so batching does not affect the results.
        """
        top_k_distances = np.full((len(queries), self.k), np.inf)
        pairs = [(np.zeros(0, np.intp), np.zeros(0, np.intp))]
        for rows, members in blocks:
            distances, error = self.metric.table(queries[rows], self.donors[members])
            has_match = (
                np.fmin.reduce(distances, axis=1)
                <= radius[rows] + error + TIE_TOLERANCE
            )
            rows = rows[has_match]
            distances = distances[has_match]
            error = error[has_match, None]
            top_k_distances[rows] = np.partition(
                np.hstack([top_k_distances[rows], distances + error]), self.k - 1
            )[:, : self.k]
            radius[rows] = np.minimum(radius[rows], top_k_distances[rows, -1])
            row_idx, member_idx = np.nonzero(
                distances <= radius[rows, None] + error + TIE_TOLERANCE
            )
            pairs.append((rows[row_idx], members[member_idx]))
            if len(row_idx) > _LARGE_TIE_COUNT:
                pairs = [self._keep_best(queries, pairs)[:2]]
        return pairs

    def _keep_best(
        self, queries: np.ndarray, pairs: list
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the k nearest candidates for each query, ranked by exact distance."""
        query_idx, donor_idx = map(np.concatenate, zip(*pairs))
        distances = self.metric.length(queries[query_idx] - self.donors[donor_idx])
        order = np.lexsort((donor_idx, distances.round(TIE_DECIMALS), query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self.k]
        return query_idx[top_k], donor_idx[top_k], distances[top_k]
