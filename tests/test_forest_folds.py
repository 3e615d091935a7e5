"""Test random forests on folds that are too large for a single Spark task."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.models.trees import forest_growth
from foldwise.models.trees.forest import RandomForest
from foldwise.runtime import ROWS_PER_TASK_SETTING
from foldwise.selection.resampling import Resampling
from foldwise.selection.workflow import Workflow
from tests.support.brute_force import assert_close
from tests.support.planted import make_synthetic_rows
from tests.support.tables import create_df, collect_pandas


@pytest.mark.parametrize(
    "outcome, max_bins",
    [("y", 24), ("band", 6)],
    ids=["through crowns", "from the roots"],
)
def test_large_folds_are_evaluated_without_materializing_forests(
    spark, monkeypatch, outcome, max_bins
):
    workflow = Workflow(
        "id", outcome, ["a", "b"], RandomForest(trees=6, max_bins=max_bins)
    )

    def cross_val_predict(session) -> np.ndarray:
        df = create_df(session, make_synthetic_rows(2400)).selectExpr(
            "*", "int(id % 2 + 1) AS fold"
        )
        metric = "rmse" if outcome == "y" else "log_loss"
        trials = Resampling.given_folds(df, "id", 2, "fold").evaluate(
            workflow, [metric]
        )
        predictions = collect_pandas(trials.predictions.rows, "id")
        return np.vstack(predictions.pred if outcome == "y" else predictions.probs)

    monkeypatch.setattr(RandomForest, "takes_merged_rows", False, raising=False)
    expected = cross_val_predict(spark)
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 250)
    monkeypatch.setattr(
        forest_growth,
        "_grow_branches",
        lambda *_: pytest.fail("A fold's forest was stored."),
    )
    assert_close(cross_val_predict(session), expected, atol=1e-9)
