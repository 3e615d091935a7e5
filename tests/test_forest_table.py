"""Tests for forests that are trained, stored and scored as distributed tables."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.models.trees import forest_growth, forest_table
from foldwise.models.trees.forest import RandomForest
from foldwise.models.trees.forest_table import ForestTable
from foldwise.models.trees.pieces import TOP_TREE_CELL, ForestFragment
from foldwise.runtime import (
    MODEL_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    materialize_parquet,
)
from foldwise.selection.resampling import Resampling
from foldwise.selection.workflow import Workflow
from foldwise.sources.model_store import load_model, save_model
from tests.support.brute_force import assert_close
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df, collect_pandas


def new_session_with_conf(spark, key: str, value: int):
    session = spark.newSession()
    session.conf.set(key, value)
    return session


def test_forest_over_size_limit_is_fitted_saved_and_scored_without_collecting(
    spark, tmp_path, monkeypatch
):
    workflow = Workflow("id", "y", PREDICTORS, RandomForest(trees=120, min_n=2))
    train = make_synthetic_rows(2000)
    test = make_synthetic_rows(300, seed=1)
    expected = collect_pandas(
        workflow.fit(create_df(spark, train)).transform(create_df(spark, test)), "id"
    ).pred

    max_bytes = 100_000
    session = new_session_with_conf(spark, MODEL_BYTES_SETTING, max_bytes)
    monkeypatch.setattr(
        ForestTable,
        "_gathered",
        property(lambda forest: pytest.fail("The forest was gathered.")),
    )
    save_model(
        session,
        workflow.fit(create_df(session, train[::-1])),
        str(tmp_path),
        "large forest",
    )
    loaded = load_model(session, str(tmp_path))
    assert loaded.model.n_bytes > 50 * max_bytes
    assert (
        sum(
            path.stat().st_size
            for path in tmp_path.glob("*/*/part-*")
            if "table-" not in path.parent.name
        )
        < max_bytes
    )
    assert np.array_equal(
        collect_pandas(loaded.transform(create_df(session, test)), "id").pred, expected
    )


def test_subtree_training_respects_rows_per_task_limit(spark):
    session = new_session_with_conf(spark, ROWS_PER_TASK_SETTING, 500)
    rows = make_synthetic_rows(3000)
    rows.loc[::3, PREDICTORS] = rows.loc[0, PREDICTORS].to_list()
    forest = (
        Workflow("id", "y", PREDICTORS, RandomForest(trees=4, mtry=4))
        .fit(create_df(session, rows))
        .model
    )
    fragments = list(
        map(
            ForestFragment.read,
            forest.pieces.where(f"cell != {TOP_TREE_CELL}").toArrow().to_pylist(),
        )
    )
    subtree_weights = np.concatenate(
        [fragment.weight[: fragment.n_roots] for fragment in fragments]
    )
    assert (
        subtree_weights.max() <= 500
        and 0.6 < subtree_weights.sum() / (4 * len(rows)) < 0.7
    )


@pytest.mark.parametrize("outcome", ["y", "band"])
def test_distributed_tuning_matches_in_task_tuning(spark, monkeypatch, outcome):
    workflow = Workflow("id", outcome, PREDICTORS, RandomForest(trees=5, min_n=2))
    candidates = [
        {},
        {"trees": 2},
        {"min_n": 40},
        {"min_n": 300},
        {"tree_depth": 1},
        {"tree_depth": 5},
        {"mtry": 4},
    ]

    def tune_and_predict(session) -> np.ndarray:
        df = materialize_parquet(
            create_df(session, make_synthetic_rows()).selectExpr(
                "*", "int(id % 3 + 1) AS fold"
            )
        )
        trials = Resampling.given_folds(df, "id", 3, "fold").tune(
            workflow, candidates, resamples=[1, 3]
        )
        predictions = collect_pandas(trials.predictions.rows, "candidate", "id")
        return np.vstack(predictions.probs if outcome == "band" else predictions.pred)

    expected = tune_and_predict(spark)
    # Low limits force trees to train in several batches, and cells that receive many rows to be replicated.
    monkeypatch.setattr(
        forest_growth,
        "_HISTOGRAM_BYTES_PER_WAVE",
        130_000 if outcome == "band" else 2**27,
    )
    monkeypatch.setattr(forest_table, "ROWS_PER_VISIT", 1)
    assert_close(
        tune_and_predict(new_session_with_conf(spark, ROWS_PER_TASK_SETTING, 150)),
        expected,
        atol=1e-9,
    )
