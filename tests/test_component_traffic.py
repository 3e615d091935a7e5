from __future__ import annotations

import numpy as np

from foldwise.operators.sparse_components import SparseComponents
from foldwise.runtime import ROWS_PER_TASK_SETTING, materialize_parquet
from tests.support.brute_force import assert_close
from tests.support.tables import create_df
from tests.support.traffic import traffic


def test_only_rows_with_rare_columns_are_shuffled_each_iteration(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 100)
    rng = np.random.default_rng(0)
    column_densities = np.append(np.full(30, 0.1), np.full(40, 0.0002))
    matrix = (
        rng.random((20_000, 70))
        * (rng.random((20_000, 70)) < column_densities)
        * np.geomspace(3, 1e-4, 70)
    )
    row_indices, col_indices = np.nonzero(matrix)
    entries_df = materialize_parquet(
        create_df(
            session,
            {
                "doc": row_indices,
                "term": col_indices,
                "weight": matrix[row_indices, col_indices],
            },
        )
    )
    with traffic(session) as stats:
        model = SparseComponents.fit(
            entries_df, session.range(len(matrix)).toDF("doc"), "term", "weight", 2
        )
    assert_close(
        model.squares,
        np.linalg.svdvals(matrix - matrix.mean(axis=0))[:2] ** 2,
        rtol=1e-4,
    )
    assert model.loadings.count() == len(set(col_indices))
    assert stats.shuffled < 300 * len(matrix)
