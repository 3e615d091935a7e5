"""Tests that nearest-neighbour models avoid shuffling stored donors, except at heavily duplicated (hot) points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from foldwise.models.nearest import NearestNeighbours
from foldwise.operators.cells import Euclidean
from foldwise.operators.neighbours import NeighbourSearch
from foldwise.operators.points import GROUP, POINT
from foldwise.runtime import ROWS_PER_TASK_SETTING, materialize_parquet
from foldwise.selection.workflow import Workflow
from tests.support import brute_force as plain
from tests.support.traffic import traffic


def test_scoring_shuffles_less_than_repartitioning_donors(spark):
    rng = np.random.default_rng(0)
    ratings, queries = (rng.integers(1, 6, (n, 20)) / 7 for n in (6000, 10))
    ratings[:50] = queries[0]
    outcome = rng.normal(size=len(ratings))
    feature_cols = [f"x{i}" for i in range(20)]
    columns = {
        "id": np.arange(len(ratings)),
        "y": outcome,
        **dict(zip(feature_cols, ratings.T)),
    }
    train_df = spark.createDataFrame(pa.table(columns))
    query_df = spark.createDataFrame(
        pa.table({"id": np.arange(len(queries)), **dict(zip(feature_cols, queries.T))})
    )
    fitted = Workflow("id", "y", feature_cols, NearestNeighbours(5)).fit(
        train_df.coalesce(1)
    )
    with traffic(spark) as scoring_metrics:
        predictions = dict(
            fitted.transform(query_df.coalesce(1)).select("id", "pred").collect()
        )
    with traffic(spark) as repartition_metrics:
        fitted.model.donors.repartition(8, POINT).write.format("noop").mode(
            "overwrite"
        ).save()
    distances = plain.distances(queries, ratings)
    nearest = np.argsort(distances.round(9), kind="stable")[:, :5]
    weights = 1 / (np.take_along_axis(distances, nearest, axis=1) + 0.5)
    assert [predictions[row] for row in range(len(queries))] == pytest.approx(
        np.average(outcome[nearest], 1, weights)
    )
    assert scoring_metrics.shuffled < repartition_metrics.shuffled


@pytest.mark.parametrize(
    ("k", "task_rows"), [(100, 1000), (3, 1000), (3, 2)], ids=["none", "few", "many"]
)
def test_keeps_first_k_donors_regardless_of_hot_point_count(spark, k, task_rows):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, task_rows)
    point_expr = f"array(double(if(id < 120, id % 3, id)), nullif(double(id % 3), 1D)) AS {POINT}"
    df = session.range(200, numPartitions=2)
    donors_df = materialize_parquet(
        df.selectExpr(
            "nullif(id div 7, 2) AS id", f"int(id % 2) AS {GROUP}", point_expr
        )
    )
    search = NeighbourSearch("id", k, Euclidean())
    actual = search.eligible_in_place(donors_df).collect()
    expected = search.eligible(donors_df).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(actual) == 80 + 6 * min(k, 20)
