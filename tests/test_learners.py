from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression as SparkLogisticRegression
from pyspark.ml.feature import VectorAssembler
from foldwise.models.kmeans import KMeans
from foldwise.models.linear import LinearRegression
from foldwise.models.logistic import LogisticRegression
from foldwise.models.nearest import NearestNeighbours
from foldwise.models.trees.forest import BaggedTrees, DecisionTree, RandomForest
from foldwise.models.trees.pieces import ForestFragment
from foldwise.selection import explain
from foldwise.selection.workflow import Workflow
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.planted import (
    NUMERIC_PREDICTORS,
    PREDICTORS,
    make_synthetic_rows,
    one_hot_encode,
)
from tests.support.tables import create_df, collect_pandas

TRAIN_ROWS = make_synthetic_rows()
TEST_ROWS = make_synthetic_rows(300, seed=1)


def fit(spark, learner, outcome="y", rows=TRAIN_ROWS, predictors=PREDICTORS):
    return Workflow("id", outcome, predictors, learner).fit(create_df(spark, rows))


def predicted(spark, fitted, rows=TEST_ROWS) -> np.ndarray:
    scored = collect_pandas(fitted.transform(create_df(spark, rows)), "id")
    return np.vstack(scored.probs) if "probs" in scored else scored.pred.to_numpy()


def name_of(value) -> str:
    return value if isinstance(value, str) else type(value).__name__


def test_least_squares_with_aliased_term_matches_reference(any_spark):
    fitted = fit(
        any_spark,
        LinearRegression(),
        rows=TRAIN_ROWS.assign(twin=2 * TRAIN_ROWS.a),
        predictors=[*PREDICTORS, "twin"],
    )
    actual = collect_pandas(explain.coefficient_tests(fitted)).set_index("term")
    coefficients, covariance = plain.fit_least_squares(
        one_hot_encode(TRAIN_ROWS), TRAIN_ROWS.y
    )
    assert actual.loc["twin"].isna().all() and not explain.has_unique_fit(fitted)
    assert_close(
        actual.drop("twin")[["estimate", "std_error"]].T,
        [coefficients, np.sqrt(np.diag(covariance))],
    )
    residuals = (
        TRAIN_ROWS.y - plain.with_intercept(one_hot_encode(TRAIN_ROWS)) @ coefficients
    )
    summary = explain.fit_summary(fitted).first()
    assert_close(
        [summary.r_squared, summary.sigma],
        [1 - residuals.var() / TRAIN_ROWS.y.var(), residuals.std(ddof=6)],
    )


def test_logistic_regression_with_confidence_bounds(spark):
    fitted = fit(spark, LogisticRegression(), "high")
    coefficients, covariance = plain.fit_logistic(
        one_hot_encode(TRAIN_ROWS), TRAIN_ROWS.high
    )
    design = plain.with_intercept(one_hot_encode(TEST_ROWS))
    margins = (
        1.959964
        * np.sqrt((design @ covariance * design).sum(axis=1, keepdims=True))
        * [0, -1, 1]
    )
    actual = collect_pandas(
        explain.with_confidence_bounds(fitted, create_df(spark, TEST_ROWS)), "id"
    )
    assert_close(
        actual[["pred", "pred_lower", "pred_upper"]],
        plain.sigmoid((design @ coefficients)[:, None] + margins),
        1e-6,
    )
    assert explain.fit_summary(fitted).first().converged


@pytest.mark.parametrize(
    "learner, outcome",
    [(LinearRegression(0.2, 0.7), "y"), (LogisticRegression(0.05, 0.7), "high")],
    ids=name_of,
)
def test_penalised_fits_satisfy_kkt_conditions(spark, learner, outcome):
    fitted = fit(spark, learner, outcome)
    design = one_hot_encode(TRAIN_ROWS)
    slopes = (
        collect_pandas(explain.get_penalised_coefficients(fitted))
        .set_index("term")
        .coefficient.reindex(design.columns, fill_value=0)
    )
    residuals = (
        TRAIN_ROWS[outcome]
        - predicted(spark, fitted, TRAIN_ROWS).reshape(len(TRAIN_ROWS), -1)[:, -1]
    )
    neg_gradient = (
        residuals @ (design / design.std(ddof=0)) / len(TRAIN_ROWS)
        - learner.penalty * 0.3 * slopes
    )
    assert 0 < (slopes == 0).sum() < len(slopes) and abs(residuals.mean()) < 1e-4
    assert_close(
        neg_gradient[slopes != 0],
        learner.penalty * 0.7 * np.sign(slopes[slopes != 0]),
        atol=1e-4,
    )
    assert (neg_gradient[slopes == 0].abs() <= learner.penalty * 0.7).all()


def test_multinomial_lasso_matches_mllib(spark):
    assembled_df = VectorAssembler(
        inputCols=NUMERIC_PREDICTORS, outputCol="features"
    ).transform(
        create_df(
            spark, TRAIN_ROWS.assign(label=TRAIN_ROWS.band.rank(method="dense") - 1)
        )
    )
    mllib_model = SparkLogisticRegression(
        regParam=0.02, elasticNetParam=1, family="multinomial"
    ).fit(assembled_df)
    odds = np.exp(
        TEST_ROWS[NUMERIC_PREDICTORS].to_numpy()
        @ mllib_model.coefficientMatrix.toArray().T
        + mllib_model.interceptVector.toArray()
    )
    actual = predicted(
        spark,
        fit(spark, LogisticRegression(0.02), "band", predictors=NUMERIC_PREDICTORS),
    )
    assert_close(actual, odds / odds.sum(axis=1, keepdims=True), atol=2e-3)


def test_tree_selects_best_split_at_every_node(spark):
    rows = TRAIN_ROWS.round({name: 1 for name in NUMERIC_PREDICTORS})

    def predict_reference(node: pd.DataFrame, depth: int) -> pd.Series:
        def compute_sse(left: pd.Series) -> float:
            return ((node.y - node.y.groupby(left).transform("mean")) ** 2).sum()

        if depth == 3 or len(node) < 60:
            return node.y * 0 + node.y.mean()
        left = min(
            (
                node[name] <= value
                for name in NUMERIC_PREDICTORS
                for value in node[name].unique()
            ),
            key=compute_sse,
        )
        return pd.concat(
            [
                predict_reference(node[left], depth + 1),
                predict_reference(node[~left], depth + 1),
            ]
        )

    fitted = fit(
        spark,
        DecisionTree(tree_depth=3, min_n=60, cost_complexity=0),
        rows=rows,
        predictors=NUMERIC_PREDICTORS,
    )
    assert_close(
        predicted(spark, fitted, rows), predict_reference(rows, 0).sort_index()
    )
    nodes = collect_pandas(explain.extract_tree_rules(fitted)).set_index("node")
    for node in nodes.query("depth == 2").itertuples():
        assert (
            len(
                rows.query(
                    f"{node.rule} and {nodes.rule[node.parent]}".replace(
                        " or missing", ""
                    )
                )
            )
            == node.n
        )


@pytest.mark.parametrize("levels, complexity", [("ordered", 1e-4), ("indicators", 0)])
def test_trees_split_on_missing_values_and_high_cardinality_categoricals(
    spark, monkeypatch, levels, complexity
):
    ids = np.arange(1200)
    rows = pd.DataFrame(
        {
            "id": ids,
            "x": np.where(ids % 7 < 2, math.nan, ids % 5),
            "shop": (ids % 400).astype(str),
        }
    )
    rows["y"] = 10 * rows.x.isna() + 100 * (ids % 2)
    # Indicator splits separate one level at a time, which would take about 200 passes.
    monkeypatch.setattr(
        DecisionTree, "takes_many_passes", lambda candidates: levels == "indicators"
    )
    fitted = fit(
        spark,
        DecisionTree(cost_complexity=complexity, levels=levels),
        rows=rows,
        predictors=["x", "shop"],
    )
    assert_close(predicted(spark, fitted, rows), rows.y, atol=1e-9)


def test_linear_model_predicts_null_for_missing_values_and_baseline_for_unseen_levels(
    spark,
):
    rows = TEST_ROWS[:3].assign(
        a=[math.nan, 1, 1], b=0.0, noise=0.0, kind=["p", "p", "unseen"]
    )
    missing_pred, baseline_pred, unseen_pred = predicted(
        spark, fit(spark, LinearRegression()), rows
    )
    assert np.isnan(missing_pred) and baseline_pred == unseen_pred


@pytest.mark.parametrize(
    "learner", [LinearRegression(), RandomForest(), NearestNeighbours()], ids=name_of
)
def test_empty_training_set_gives_null_predictions(spark, learner):
    fitted = Workflow("id", "y", PREDICTORS, learner).fit(
        create_df(spark, TRAIN_ROWS).limit(0)
    )
    assert np.isnan(predicted(spark, fitted)).sum() == len(TEST_ROWS)


def test_kmeans_finds_outliers_missing_from_initial_sample(spark):
    rows = pd.DataFrame({"id": range(30_000), "x": [0.1] * 29_998 + [5.0, 9.0]})
    clusters = collect_pandas(
        explain.summarise_clusters(fit(spark, KMeans(4), None, rows, ["x"]))
    )
    assert (
        sorted(clusters["size"]) == [0, 1, 1, 29_998]
        and (clusters.within_ss == 0).all()
    )


def test_feature_importance_ranks_noise_last(spark):
    fitted = fit(spark, RandomForest(trees=50))
    for importance_df in (
        explain.compute_gain_importance(fitted),
        explain.compute_permutation_importance(
            fitted, create_df(spark, TEST_ROWS), "rmse"
        ),
    ):
        assert list(collect_pandas(importance_df, "rank").predictor) == [
            "a",
            "b",
            "kind",
            "noise",
        ]


def collect_tree_pieces(fitted) -> list[ForestFragment]:
    return list(map(ForestFragment.read, fitted.model.pieces.toArrow().to_pylist()))


def test_each_forest_tree_bootstraps_from_all_rows(spark):
    fragments = collect_tree_pieces(
        fit(spark, RandomForest(trees=16), rows=make_synthetic_rows(20_000))
    )
    root_weights = np.concatenate(
        [
            fragment.weight[: fragment.n_roots]
            for fragment in fragments
            if len(fragment.link)
        ]
    )
    assert len(set(root_weights)) > 10
    assert_close(root_weights, [20_000] * 16, rtol=0.03)


def test_min_node_size_is_enforced_on_large_input(spark):
    fragments = collect_tree_pieces(
        fit(
            spark,
            BaggedTrees(trees=1, min_n=10, max_bins=32),
            rows=make_synthetic_rows(200_000),
        )
    )
    assert min(fragment.weight[fragment.span > 0].min() for fragment in fragments) == 10


@pytest.mark.parametrize("n_levels", [255, 256, 1000])
def test_trees_distinguish_all_categorical_levels(spark, n_levels):
    ids = np.arange(2 * n_levels)
    rows = pd.DataFrame(
        {
            "id": ids,
            "shop": [f"{i % n_levels:04d}" for i in ids],
            "y": ids * 37.0 % n_levels,
        }
    )
    ordered_tree = fit(
        spark, DecisionTree(cost_complexity=0), rows=rows, predictors=["shop"]
    )
    assert_close(predicted(spark, ordered_tree, rows), rows.y, atol=1e-6)
    # An indicator makes a one-vs-rest split, which a tree using ordered levels would not choose here.
    stump = fit(
        spark,
        DecisionTree(cost_complexity=0, tree_depth=1, levels="indicators"),
        "y",
        rows,
        ["shop"],
    )
    assert sorted(pd.Series(predicted(spark, stump, rows)).value_counts()) == [
        2,
        len(rows) - 2,
    ]


def test_max_bins_is_honoured_or_rejected(spark):
    rows = pd.DataFrame(
        {"id": range(1000), "x": np.arange(1000.0), "y": np.arange(1000.0)}
    )
    fitted = fit(
        spark,
        DecisionTree(cost_complexity=0, max_bins=1000),
        rows=rows,
        predictors=["x"],
    )
    assert_close(predicted(spark, fitted, rows), rows.y, atol=1e-6)
    with pytest.raises(ValueError, match="bins"):
        fit(spark, DecisionTree(max_bins=5000))


def test_tree_splits_on_rare_binary_features(spark):
    flags = [f"flag_{n}" for n in range(6)]
    flag_exprs = (
        f"int(id % 40000 = {n + 1}) AS {name}" for n, name in enumerate(flags)
    )
    df = spark.range(400_000).selectExpr(
        "id", *flag_exprs, "if(id % 40000 BETWEEN 1 AND 6, 1000D, 0D) AS y"
    )
    assert (
        Workflow("id", "y", flags, DecisionTree())
        .fit(df)
        .transform(df)
        .where("abs(pred - y) > 1e-6")
        .isEmpty()
    )


def test_multinomial_fit_converges_with_smallest_penalty(spark, caplog):
    rows = TRAIN_ROWS.assign(twin=TRAIN_ROWS.b + 0.1 * TRAIN_ROWS.a.abs())
    penalty = 1e-5
    fitted = fit(
        spark, LogisticRegression(penalty), "band", rows, [*NUMERIC_PREDICTORS, "twin"]
    )
    residuals = pd.get_dummies(rows.band).to_numpy() - predicted(spark, fitted, rows)
    assert (
        np.abs(
            residuals.T
            @ plain.standardised(rows[[*NUMERIC_PREDICTORS, "twin"]]).to_numpy()
        ).max()
        / len(rows)
        < penalty + 1e-4
    )
    assert "converge" not in caplog.text
    fit(spark, LogisticRegression(penalty, max_passes=2), "band")
    assert "did not converge" in caplog.text
