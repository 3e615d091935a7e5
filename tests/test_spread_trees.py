from __future__ import annotations

import numpy as np

from foldwise.models.trees import growth
from foldwise.models.trees.forest import DecisionTree
from foldwise.runtime import materialize_parquet
from foldwise.selection.workflow import Workflow
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df
from tests.support.traffic import traffic


def test_executor_side_splits_of_wide_levels_match_driver_side_splits(
    spark, monkeypatch
):
    df = materialize_parquet(create_df(spark, make_synthetic_rows(8000)))
    workflow = Workflow(
        "id",
        "band",
        PREDICTORS,
        DecisionTree(cost_complexity=0, tree_depth=7, max_bins=1024),
    )
    with traffic(spark) as executor_split_metrics:
        actual = workflow.fit(df).model.whole_fit[0].trees
    monkeypatch.setattr(growth, "MAX_COLLECTED_LEVEL_BYTES", 2**40, raising=False)
    with traffic(spark) as driver_split_metrics:
        expected = workflow.fit(df).model.whole_fit[0].trees
    assert all(map(np.array_equal, vars(actual).values(), vars(expected).values()))
    assert executor_split_metrics.collected < driver_split_metrics.collected / 3
