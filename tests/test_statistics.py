from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import bootstrap, correlation, density, metrics, smoothing
from foldwise.operators.wide_components import WideComponents
from foldwise.operators.summing import MAX_VALUE_CELLS, ValueCounts
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.tables import create_df, collect_pandas, collect_tuples


def test_bootstrap_returns_nulls_for_constant_term(spark):
    df = create_df(
        spark,
        {"y": range(40), "always": [True] * 40, "late": [False] * 20 + [True] * 20},
    )
    slopes_df = bootstrap.bootstrap_slopes(df, "y", ["always", "late"], times=200)
    always_row, late_row = collect_tuples(
        bootstrap.compute_percentile_intervals(
            slopes_df, "estimate", ["term"], estimate="estimate"
        )
    )
    assert always_row[1:] == (None,) * 4
    assert_close(late_row[1:], [20, 20, 16.4, 23.6], atol=1)


def test_correlations_use_pairwise_complete_rows(spark):
    df = create_df(
        spark, {"a": [1, 2, 3, 4.0], "b": [2, 1, math.nan, 5], "c": [0.1, 0.1, 7, 0.1]}
    )
    actual = collect_pandas(correlation.pearson(df, ["c", "a", "b"]), "col_a", "col_b")
    assert_close(
        actual[["n", "r"]],
        [[3, np.corrcoef([1, 2, 4], [2, 1, 5])[0, 1]], [4, 15**-0.5], [3, np.nan]],
    )
    assert collect_tuples(correlation.spearman(df.limit(0), "a", ["b", "c"])) == [
        ("b", "c", 0, None)
    ]


def test_grouped_correlations_of_large_values_with_nans_match_numpy(spark):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((12, 80)) < 0.2, np.nan, 1e6 + rng.normal(size=(12, 80))
    )
    columns = {f"c{n:02}": column for n, column in enumerate(values)}
    groups = np.arange(80) % 2
    expected = []
    for group in (0, 1):
        for a, b in correlation.get_column_pairs(columns):
            mask = (groups == group) & np.isfinite(columns[a] + columns[b])
            expected.append(
                [mask.sum(), np.corrcoef(columns[a][mask], columns[b][mask])[0, 1]]
            )
    actual_df = correlation.pearson(
        create_df(spark, {"g": groups, **columns}), list(columns), ["g"]
    )
    assert_close(
        collect_pandas(actual_df, "g", "col_a", "col_b")[["n", "r"]],
        expected,
        atol=1e-8,
    )


def test_smoothers_handle_insufficient_rows(spark):
    df = create_df(spark, {"x": [1.0, 1.0, 2.0], "y": [1.0, 2.0, 3.0]})
    assert (
        collect_pandas(smoothing.fit_loess_trend(df, "x", "y")).fitted.isna().tolist()
        == [True] * 80
    )
    assert smoothing.fit_loess_trend(df.limit(1), "x", "y").count() == 0
    assert smoothing.fit_polynomial_trends(df, "x", "y", degree=3).count() == 0
    assert density.kernel_density(df.limit(2), ["x"]).count() == 0
    assert density.compute_normal_qq(df.limit(0), ["x"]).count() == 0


def test_wide_components_are_capped_at_rank(spark):
    entries_df = create_df(
        spark, {"row": "abcab", "column": [1, 1, 1, 2, 2], "value": [1, 1, 1, 3, 1]}
    )
    model = WideComponents.fit(
        entries_df.union(entries_df), "row", "column", "value", fill=2, components=5
    )
    assert_close(
        np.vstack(collect_pandas(model.scores(), "row").scores),
        [[1], [-1], [0]],
        atol=1e-12,
    )
    assert collect_tuples(model.loadings()) == [(2, 1, pytest.approx(1))]


def test_regression_metrics(spark):
    df = create_df(spark, {"y": [1, 2, 3, None, 4.0], "p": [2, 4, 6, 1, math.inf]})
    actual = metrics.regression_metrics(df, "y", "p").first()
    assert_close(
        [actual.n, actual.rsq, actual.mae, actual.mape, actual.rmse],
        [3, 1, 2, 100, (14 / 3) ** 0.5],
    )


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark):
    df = create_df(
        spark,
        {
            "g": "aaaab",
            "event": [True, True, False, False, True],
            "score": [0.8, 0.5, 0.5, 0.2, 0.1],
        },
    )
    assert collect_tuples(metrics.roc_auc(df, "event", "score", ["g"])) == [
        ("a", 0.875),
        ("b", None),
    ]


def test_multiclass_metrics(any_spark):
    rng = np.random.default_rng(0)
    classes = ["a", "b", "c", "never"]
    probs = rng.dirichlet(np.ones(4), 150).round(1)
    rows = pd.DataFrame(
        {
            "truth": rng.choice(classes[:3], 150),
            "guess": rng.choice(classes[:2], 150),
            "p": probs.tolist(),
        }
    )
    df = create_df(any_spark, rows)
    assert_close(
        metrics.hand_till_auc(df, "truth", "p", classes).first()[0],
        plain.hand_till_auc(rows.truth, probs, classes),
    )
    true_class_probs = probs[np.arange(150), rows.truth.map(classes.index)].clip(
        metrics.MIN_PROBABILITY
    )
    assert_close(
        metrics.log_loss(df, "truth", "p", classes).first()[0],
        -np.log(true_class_probs).mean(),
    )
    confusion_df = metrics.confusion_matrix(df, "truth", "guess", classes)
    is_correct = rows.truth == rows.guess
    actual = metrics.macro_metrics(confusion_df).first()
    assert confusion_df.count() == 16
    assert_close(
        [actual.accuracy, actual.sensitivity, actual.ppv],
        [
            is_correct.mean(),
            *(is_correct.groupby(rows[c]).mean().mean() for c in ("truth", "guess")),
        ],
    )


def test_multiclass_kappa_and_mcc_match_binary_metrics_for_two_classes(spark):
    df = create_df(
        spark,
        {"truth": [True] * 7 + [False] * 5, "guess": [True] * 5 + [False] * 6 + [True]},
    )
    multiclass = metrics.macro_metrics(
        metrics.confusion_matrix(df, "truth", "guess", [False, True])
    ).first()
    binary = metrics.two_class_metrics(df, "truth", "guess").first()
    assert_close([multiclass.kappa, multiclass.mcc], [binary.kappa, binary.mcc])


def test_value_counts_are_independent_of_partitioning():
    rng = np.random.default_rng(0)
    values = rng.permutation(
        [*rng.normal(size=50_000), *[7.0] * 20_000, 1e300, -0.0, 0.0, np.nan, np.inf]
    )
    single_batch = ValueCounts.of(values)
    merged = sum(
        map(ValueCounts.of, np.array_split(values, 37)), ValueCounts.of(values[:0])
    )
    assert all(
        np.array_equal(a, b)
        for a, b in zip(vars(single_batch).values(), vars(merged).values())
    )
    assert (
        single_batch.n_missing == 2
        and 2000 < len(single_batch.counts) <= MAX_VALUE_CELLS
    )
    probs = np.arange(1, 20) / 20
    np.testing.assert_allclose(
        single_batch.low[single_batch.cells_at(probs)],
        np.nanquantile(values, probs),
        atol=0.02,
    )
