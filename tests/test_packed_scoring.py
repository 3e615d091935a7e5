"""Tests for scoring with a forest that is small enough to broadcast only when packed."""

from __future__ import annotations

import pandas as pd

from foldwise.models.trees.forest import BaggedTrees
from foldwise.runtime import ROWS_PER_TASK_SETTING, get_broadcast_threshold
from foldwise.selection.workflow import Workflow
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df, collect_pandas
from tests.support.traffic import traffic


def test_packed_forest_scores_rows_without_shuffle(spark):
    session = spark.newSession()
    fitted = Workflow("id", "high", PREDICTORS, BaggedTrees()).fit(
        create_df(session, make_synthetic_rows(2000))
    )
    timestamp_exprs = (
        "timestamp_seconds(id * 9999) AS sent",
        "timestamp_ntz'2020-03-08 02:30:00' AS seen",
    )
    scoring_df = create_df(session, make_synthetic_rows(3000, seed=1)).selectExpr(
        "*", *timestamp_exprs
    )
    expected = collect_pandas(fitted.transform(scoring_df), "id")

    session.conf.set(ROWS_PER_TASK_SETTING, 1000)
    assert fitted.model.n_bytes > 4 * get_broadcast_threshold(session)
    with traffic(session) as io_stats:
        actual = collect_pandas(fitted.transform(scoring_df), "id")
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)
    assert io_stats.shuffled == 0
