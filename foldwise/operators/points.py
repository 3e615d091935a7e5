"""Point tables and their spatial partitioning into cells.

A point table holds coordinates in the array column ``POINT`` and a small non-negative integer in ``GROUP``.
Each group, such as a cross-validation fold, is indexed and searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from foldwise.functions.arrow import (
    call_arrow_udf,
    to_list_array,
    group_indices_by_value,
    to_floats,
    to_matrix,
)
from foldwise.functions.randomness import uniform
from foldwise.functions.sql import array, to_sql_literal, project, quote, quote_all
from foldwise.operators.cells import BoundingBox, CellTree, Metric
from foldwise.operators.summing import Moments, sum_batches
from foldwise.runtime import get_rows_per_task, materialize_parquet

GROUP = "_group"
POINT = "_point"
CELL = "_cell"
NO_CELL = -1

_TASK_ROWS_PER_CELL_ROW = 16
_SAMPLE_POINTS_PER_CELL = 32
_MAX_SAMPLE_VALUES = 2**24


def build_point_sql(columns: Sequence[str]) -> str:
    return array(f"double({column})" for column in quote_all(columns))


def cell_rows(df: DataFrame) -> int:
    """Return the target points per cell. This is well below the rows per task, as each point has several neighbours."""
    return max(
        get_rows_per_task(df.sparkSession) // _TASK_ROWS_PER_CELL_ROW,
        _SAMPLE_POINTS_PER_CELL,
    )


def compute_point_moments(points: DataFrame) -> dict[int, Moments]:
    """Compute the means and cross-products of each group's points."""
    return sum_batches(
        points.select(GROUP, POINT), partial(_summarise_groups, Moments.of, GROUP)
    )


def sample_points(
    points: DataFrame, key: str, fractions: Mapping[int, float], salt: int = 0
) -> dict[int, np.ndarray]:
    """Collect a sample of each group, deterministic in ``key``. The caller must bound its size through ``fractions``."""
    fractions_sql = to_sql_literal(
        [fractions.get(group, 0) for group in range(max(fractions, default=0) + 1)],
        "array<double>",
    )
    draws = project(points, [GROUP, POINT], _draw=uniform(str(salt), quote(key)))
    sample = draws.where(f"_draw < {fractions_sql}[{GROUP}]").toArrow().sort_by("_draw")
    return dict(_summarise_groups(np.asarray, GROUP, sample))


def _summarise_groups(
    summarise, by: str, points: pa.RecordBatch | pa.Table
) -> Iterator[tuple]:
    coordinates = to_matrix(points[POINT])
    for group, rows in group_indices_by_value(points[by].to_numpy()):
        yield group, summarise(coordinates[rows])


@dataclass(frozen=True)
class CellIndex:
    """A spatial index with one tree per group and globally unique cell IDs. Its size is bounded by the sample size."""

    metric: Metric
    trees: dict[int, CellTree]
    first_cell: dict[int, int]

    @classmethod
    def sampled(
        cls,
        points: DataFrame,
        key: str,
        group_sizes: dict[int, int],
        rows_per_cell: int,
        metric: Metric,
        division: type = CellTree,
    ) -> CellIndex:
        """Partition each group into cells of about ``rows_per_cell`` points, or more if the sample size is capped."""
        if not group_sizes:
            return cls(metric, {}, {})
        n_dims = project(points, [], width=f"size({POINT})").first().width
        fraction = min(
            _SAMPLE_POINTS_PER_CELL / rows_per_cell,
            _MAX_SAMPLE_VALUES / (sum(group_sizes.values()) * n_dims),
            1,
        )
        samples = sample_points(points, key, dict.fromkeys(group_sizes, fraction))
        trees, first_cell = {}, {}
        for group in sorted(group_sizes):
            first_cell[group] = sum(tree.n_cells for tree in trees.values())
            sample = samples.get(group, np.zeros((0, n_dims)))
            trees[group] = division.build(
                sample, 1.5 * _SAMPLE_POINTS_PER_CELL, metric, is_sample=True
            )
        return cls(metric, trees, first_cell)

    @property
    def is_divided(self) -> bool:
        return any(tree.n_cells > 1 for tree in self.trees.values())

    def cells_of(
        self, group: int, coordinates: np.ndarray, as_queries: bool = False
    ) -> np.ndarray:
        return self.first_cell[group] + self.trees[group].home(coordinates, as_queries)

    def with_cells(self, points: DataFrame, as_queries: bool = False) -> DataFrame:
        """Add each row's home ``CELL``, or ``NO_CELL`` if its group is not indexed."""
        spark = points.sparkSession
        assign_cells = partial(
            _assign_home_cells, spark.sparkContext.broadcast(self), as_queries
        )
        return points.withColumn(
            CELL, call_arrow_udf(spark, assign_cells, "int", GROUP, POINT)
        )

    def bounded_by(self, assigned_points: DataFrame) -> CellIndex:
        """Return a copy of the index with the exact bounding box of each cell's points."""
        boxes = sum_batches(
            assigned_points.select(CELL, POINT),
            partial(_summarise_groups, BoundingBox.around, CELL),
        )
        trees = {}
        for group, tree in self.trees.items():
            cells = {
                node: self.first_cell[group] + node for node in range(len(tree.left))
            }
            trees[group] = tree.bounded(
                {node: boxes[cell] for node, cell in cells.items() if cell in boxes}
            )
        return CellIndex(self.metric, trees, self.first_cell)

    def with_other_cells(
        self, queries: DataFrame, radius: str, slack: str
    ) -> DataFrame:
        """Return one row per query and non-home ``CELL`` within the query's ``radius``, as tightened by its ``slack``.

        Each query is materialized once with its array of cells before the explode, so the result is cheap to rescan.
        """
        spark = queries.sparkSession
        find_cells = partial(
            _find_cells_within_radius, spark.sparkContext.broadcast(self)
        )
        cells = call_arrow_udf(
            spark, find_cells, "array<int>", GROUP, POINT, radius, slack
        )
        return materialize_parquet(queries.withColumn(CELL, cells)).withColumn(
            CELL, explode(CELL)
        )


def group_positions_by_slack(slacks: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each distinct slack value with the indices of the queries that use it."""
    return ((slack, np.flatnonzero(slacks == slack)) for slack in np.unique(slacks))


def _iter_indexed_groups(
    index: CellIndex, groups: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (group, rows)
        for group, rows in group_indices_by_value(groups.to_numpy())
        if group in index.trees
    )


def _assign_home_cells(
    shared: Broadcast, as_queries: bool, groups: pa.Array, points: pa.Array
) -> pa.Array:
    cells = np.full(len(groups), NO_CELL, np.int32)
    coordinates = to_matrix(points)
    for group, rows in _iter_indexed_groups(shared.value, groups):
        cells[rows] = shared.value.cells_of(group, coordinates[rows], as_queries)
    return pa.array(cells)


def _find_cells_within_radius(
    shared: Broadcast,
    groups: pa.Array,
    points: pa.Array,
    radii: pa.Array,
    slacks: pa.Array,
) -> pa.Array:
    index = shared.value
    coordinates = to_matrix(points)
    radius = to_floats(radii)
    probes = [(np.zeros(0, int), np.zeros(0, int))]
    for group, group_rows in _iter_indexed_groups(index, groups):
        for slack, positions in group_positions_by_slack(to_floats(slacks)[group_rows]):
            rows = group_rows[positions]
            for node, query_idx in index.trees[group].beyond_home(
                coordinates[rows], radius[rows], index.metric, slack
            ):
                probes.append(
                    (
                        rows[query_idx],
                        np.full(len(query_idx), index.first_cell[group] + node),
                    )
                )
    row_idx, cell_ids = map(np.concatenate, zip(*probes))
    cells = pa.array(cell_ids[np.argsort(row_idx, kind="stable")], pa.int32())
    return to_list_array(cells, np.bincount(row_idx, minlength=len(groups)))
