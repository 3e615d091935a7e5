from __future__ import annotations

import numpy as np
import pytest
from foldwise.models.linear import LinearRegression
from foldwise.models.trees.forest import RandomForest
from foldwise.selection.grids import (
    ParamRange,
    latin_hypercube,
    build_regular_grid,
    space_filling,
)
from foldwise.selection.resampling import Resampling
from foldwise.selection.trials import Score, TuningResults
from foldwise.selection.workflow import Workflow
from tests.support import brute_force as plain
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df

ROWS = make_synthetic_rows(400).assign(fold=np.arange(400) % 2 + 1)


def test_ensemble_scores_match_across_execution_plans(spark, tight_spark):
    workflow = Workflow(
        "id", "high", PREDICTORS, RandomForest(tree_depth=5, min_n=2), event=True
    )

    def compute_scores(session) -> list[float]:
        folds = Resampling.given_folds(create_df(session, ROWS), "id", 2, "fold")
        return [
            score.estimate
            for score in sorted(
                folds.tune(
                    workflow, build_regular_grid(trees=[3, 5]), ["log_loss", "kappa"]
                ).scores
            )
        ]

    plain.assert_close(compute_scores(tight_spark), compute_scores(spark))


def test_rejects_unknown_parameters_and_metrics(spark):
    folds = Resampling.given_folds(create_df(spark, ROWS), "id", 2, "fold")
    workflow = Workflow("id", "y", ["a"], LinearRegression())
    with pytest.raises(ValueError, match="depth"):
        folds.tune(workflow, [{"depth": 3}])
    with pytest.raises(ValueError, match="roc_auc"):
        folds.evaluate(workflow, ["roc_auc"])


def test_selection_rules():
    rmse_by_candidate = {
        1: [1.3, 1.5],
        2: [1.0, 1.16],
        3: [1.02, 1.02],
        4: [0.9, 1.1],
        5: [None, None],
    }
    scores = [
        Score(candidate_id, fold, "rmse", value)
        for candidate_id, values in rmse_by_candidate.items()
        for fold, value in enumerate(values)
    ]
    results = TuningResults(
        None,
        {candidate_id: {"size": candidate_id} for candidate_id in rmse_by_candidate},
        None,
        scores,
    )
    assert [summary.candidate for summary in results.ranking("rmse")] == [4, 3, 2, 1, 5]
    assert (
        results.simplest_within_one_std_err("rmse", lambda candidate: candidate["size"])
        == 2
    )
    assert (
        results.simplest_within_percent("rmse", 3, lambda candidate: candidate["size"])
        == 3
    )


@pytest.mark.parametrize("design", [latin_hypercube, space_filling])
def test_designs_cover_every_stratum_of_each_parameter_range(design):
    grid = design(
        10, {"depth": ParamRange(1, 10), "rate": ParamRange(1e-10, 1, log=True)}
    )
    assert sorted(candidate["depth"] for candidate in grid) == list(range(1, 11))
    assert sorted(
        np.floor(np.log10([candidate["rate"] for candidate in grid]))
    ) == list(range(-10, 0))
