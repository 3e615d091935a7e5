from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest

from foldwise.models.trees.exact_tree import ExactTree
from foldwise.models.trees.forest import DecisionTree
from foldwise.models.trees.pruning import compute_pruning_alphas
from foldwise.selection.explain import extract_tree_rules
from foldwise.selection.workflow import Workflow
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.planted import make_synthetic_rows
from tests.support.tables import create_df, collect_pandas


def make_checkerboard() -> pd.DataFrame:
    """Generate XOR-style data where each predictor has little gain until the tree splits on the other."""
    ids = np.arange(400)
    return pd.DataFrame({"id": ids, "a": ids % 2, "b": ids // 2 % 2}).eval(
        "y = 10 * (a != b) + 0.1 * a"
    )


@pytest.mark.parametrize("seed", range(20))
def test_pruning_alphas_match_exhaustive_subtree_search(seed):
    rng = np.random.default_rng(seed)
    first_child = 2 * np.arange(31) + 1
    gain = np.zeros(31)
    for node in range(15):
        is_split = node == 0 or (gain[(node - 1) // 2] > 0 and rng.random() < 0.85)
        gain[node] = is_split * rng.integers(1, 7)

    def list_subtrees(node: int) -> list[tuple]:
        child_pairs = (
            product(
                list_subtrees(first_child[node]), list_subtrees(first_child[node] + 1)
            )
            if gain[node]
            else ()
        )
        return [(), *((node, *left, *right) for left, right in child_pairs)]

    alphas = compute_pruning_alphas(first_child, gain)
    candidates = list_subtrees(0)
    for alpha in {*alphas, *np.maximum(alphas - 1e-6, 0)}:
        best = min(
            candidates,
            key=lambda splits: (
                round(sum(alpha - gain[node] for node in splits), 9),
                len(splits),
            ),
        )
        assert sorted(best) == np.flatnonzero(alphas > alpha).tolist()


def test_exact_tree_evaluates_all_thresholds_and_breaks_ties_by_predictor_order(
    any_spark,
):
    rows = make_synthetic_rows(300).eval("twin = -a").round({"b": 0})
    rows.loc[::3, ["a", "twin", "b"]] = [0.5, -0.5, 1.0]
    predictors = ["b", "a", "twin"]
    invalid_rows = rows[:2].assign(a=[np.nan, 1], y=[1, np.inf])
    tree = ExactTree.grow(
        create_df(any_spark, pd.concat([rows, invalid_rows])),
        "y",
        predictors,
        min_n=60,
        max_depth=3,
    )
    actual = collect_pandas(tree.node_table(any_spark), "node")
    pd.testing.assert_frame_equal(
        actual, plain.fit_pruned_tree(rows, "y", predictors, 60, 3), check_dtype=False
    )


def test_pruning_keeps_low_gain_split_with_high_gain_descendants(spark):
    rows = make_checkerboard()
    df = create_df(spark, rows)
    tree = ExactTree.grow(df, "y", ["a", "b"], min_n=2, max_depth=5)
    assert tree.number.tolist() == [1, 2, 3, 4, 5, 6, 7] and tree.gain[0] < 0.001
    assert_close(
        collect_pandas(tree.path(spark)), [[0, 4, 0], [1 / 3, 1, 1]], atol=1e-12
    )
    assert_close(
        collect_pandas(tree.pruned(0.3).transform(df), "id").pred, rows.y, atol=1e-12
    )
    assert_close(collect_pandas(tree.pruned(0.34).transform(df)).pred, rows.y.mean())
    assert tree.transform(df.selectExpr("a", "double(null) AS b")).first().pred is None


def test_pruned_classification_tree_finds_splits_missed_by_early_stopping(spark):
    df = create_df(spark, make_checkerboard()[3:].eval("high = y > 5"))

    def get_split_predictors(**kwargs) -> set[str]:
        workflow = Workflow(
            "id", "high", ["a", "b"], DecisionTree(cost_complexity=0.05, **kwargs)
        )
        return {
            row.rule[0]
            for row in extract_tree_rules(workflow.fit(df)).collect()
            if row.rule
        }

    assert (
        get_split_predictors() == set()
        and get_split_predictors(pruned=True) == {"a", "b"}
        and get_split_predictors(pruned=True, tree_depth=1) == set()
    )


def test_empty_input_gives_empty_tree(spark):
    df = create_df(spark, make_checkerboard())
    tree = ExactTree.grow(df.limit(0), "y", ["a"], min_n=2, max_depth=3)
    assert tree.node_table(spark).isEmpty() and tree.path(spark).isEmpty()
    assert tree.pruned(0.1).transform(df).first().pred is None
