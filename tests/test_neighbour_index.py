from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pytest
from foldwise.operators.cells import CellSearch, CellTree, Euclidean
from foldwise.operators.inverted_file import InvertedFileIndex
from foldwise.operators.neighbour_index import (
    NeighbourIndex,
    find_approximate_nearest,
    choose_slack,
)
from foldwise.operators.points import CELL, GROUP, POINT
from foldwise.runtime import ROWS_PER_TASK_SETTING, materialize_parquet
from foldwise.sources.model_store import load_model, save_model
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.tables import create_df, collect_pandas

N_DIMENSIONS = 32


def make_high_dim_points(size: int, seed: int = 0) -> np.ndarray:
    """Generate high-dimensional points as linear combinations of eight latent factors plus noise."""
    loadings = np.random.default_rng(99).normal(size=(8, N_DIMENSIONS))
    rng = np.random.default_rng(seed)
    return rng.normal(size=(size, 8)) @ loadings + rng.normal(
        0, 0.2, (size, N_DIMENSIONS)
    )


def create_point_table(spark, points: np.ndarray, groups=0):
    groups = np.broadcast_to(np.int32(groups), len(points))
    return materialize_parquet(
        create_df(
            spark, {"id": range(len(points)), GROUP: groups, POINT: points.tolist()}
        )
    )


@dataclass(frozen=True)
class CountingMetric(Euclidean):
    compared: list = field(default_factory=list)

    def table(self, a, b):
        self.compared.append(len(a) * len(b))
        return super().table(a, b)


def measure_recall_and_cost(
    donors: np.ndarray, queries: np.ndarray, slack: float, index_cls=InvertedFileIndex
) -> tuple[float, float]:
    """Return recall@5 and the mean number of distance computations per query."""
    metric = CountingMetric()
    distances = CellSearch(donors, 5, metric, slack, index_cls).nearest(
        queries, np.full(len(queries), np.inf)
    )[2]
    kth_distance = np.partition(plain.distances(queries, donors), 4)[:, 4:5]
    return (distances.reshape(-1, 5) <= kth_distance * (1 + 1e-12)).mean(), sum(
        metric.compared
    ) / len(queries)


def test_inverted_file_with_zero_slack_is_exact_despite_ties_and_outliers():
    donors = make_high_dim_points(3000).round()
    donors[:5] *= 1e9
    assert (
        measure_recall_and_cost(
            donors, np.vstack([donors[:40], make_high_dim_points(60, seed=1)]), 0
        )[0]
        == 1
    )


def test_query_cost_less_than_doubles_with_eight_times_the_donors():
    queries = make_high_dim_points(100, seed=1)
    (small_recall, small_cost), (large_recall, large_cost) = (
        measure_recall_and_cost(make_high_dim_points(size), queries, 1)
        for size in (8000, 64_000)
    )
    assert min(small_recall, large_recall) >= 0.95
    assert large_cost < 2 * small_cost
    assert (
        large_cost
        < measure_recall_and_cost(make_high_dim_points(64_000), queries, 0, CellTree)[1]
        / 5
    )


def test_cell_assignment_is_independent_of_batch():
    points = np.random.default_rng(0).integers(0, 2, (3000, N_DIMENSIONS)).astype(float)
    index = InvertedFileIndex.build(points, 20, Euclidean())
    unbatched_cells = [index.home(point[None])[0] for point in points[:300]]
    assert index.home(points)[:300].tolist() == unbatched_cells


def test_index_meets_target_recall_and_round_trips_through_storage(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 16_000)
    points = make_high_dim_points(15_000)
    points[1::3] = points[1]
    donors = create_point_table(session, points)
    queries = donors.where("id % 100 = 0")
    index = NeighbourIndex.of(donors, "id", 5, exclude_self=True)
    cell_sizes = collect_pandas(index.donors.groupBy(CELL).count())["count"]
    assert len(cell_sizes) > 4 and cell_sizes.max() < 3000
    recalls = index.recalls(queries)
    slack = choose_slack(recalls, 0.95)
    assert recalls[0] == 1 and slack > 0 and min(recalls.values()) < 0.95

    actual = collect_pandas(
        index.nearest(queries, slack).selectExpr(
            "id", "neighbours.id AS ids", "neighbours.distance"
        ),
        "id",
    )
    exact_distances = plain.distances(points[actual.id], points)
    distances = np.vstack(actual.distance)
    assert_close(
        distances, np.take_along_axis(exact_distances, np.vstack(actual.ids), axis=1)
    )
    assert all(len({row.id, *row.ids}) == 6 for row in actual.itertuples())
    exact_knn_distances = np.sort(exact_distances)[:, 1:6]
    assert (distances <= exact_knn_distances[:, -1:] + 1e-9).mean() >= 0.95
    assert (distances <= exact_knn_distances * (1 + slack) + 1e-9).all()

    save_model(session, index, str(tmp_path), "index")
    reloaded_result = load_model(session, str(tmp_path)).nearest(
        queries.repartition(5), slack
    )
    assert np.array_equal(
        np.vstack(
            collect_pandas(
                reloaded_result.select("id", "neighbours.distance"), "id"
            ).distance
        ),
        distances,
    )


def test_search_is_per_group_and_handles_few_or_no_donors(spark):
    df = create_point_table(spark, make_high_dim_points(10), [0] * 7 + [1] * 2 + [2])
    neighbours_df = find_approximate_nearest(
        df, df.where(f"{GROUP} < 2"), "id", 3, exclude_self=True
    )
    assert list(
        collect_pandas(neighbours_df.selectExpr("id", "size(neighbours) AS n"), "id").n
    ) == [3] * 7 + [1] * 2 + [0]
    assert (
        find_approximate_nearest(df, df.limit(0), "id", 3)
        .where("size(neighbours) = 0")
        .count()
        == 10
    )
