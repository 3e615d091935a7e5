from __future__ import annotations

import math

import numpy as np
import pandas as pd

from foldwise.models.wide_logistic import WideLogistic
from foldwise.runtime import materialize_parquet
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.planted import make_synthetic_rows
from tests.support.tables import create_df, collect_pandas


def test_small_fit_matches_dense_reference(any_spark):
    rows = make_synthetic_rows().assign(flat=0.1)
    rows["shop"] = [
        None if i % 50 == 0 else "main" if i % 3 == 0 else f"s{i % 130}"
        for i in rows.id
    ]
    model = WideLogistic(["b", "flat"], ["shop", "kind"], ridge=0.5).fit(
        create_df(any_spark, rows), "high"
    )
    dummies = pd.get_dummies(rows[["shop", "kind"]].fillna("(missing)")).astype(float)
    features = pd.concat(
        [plain.standardised(rows[["b"]]).assign(flat=0.0), dummies], axis=1
    )
    expected = pd.Series(
        plain.fit_ridge_logistic(features, rows.high, 0.5), ["intercept", *features]
    )
    actual = collect_pandas(model.coefficient_table()).set_index("term")
    assert model.converged and sorted(actual.index) == sorted(expected.index)
    assert_close(actual.coefficient[expected.index], expected, atol=2e-5)
    assert actual.n[dummies.columns].tolist() == dummies.sum().tolist() and actual.n[
        "b"
    ] == len(rows)

    new_rows = rows[:4].assign(
        shop=[None, "s1", "unseen", "main"], b=[*rows.b[:3], math.nan]
    )
    new_features = features[:3].assign(shop_s2=0.0)
    probs = collect_pandas(model.transform(create_df(any_spark, new_rows)), "id").prob
    assert_close(
        probs,
        [*plain.sigmoid(plain.with_intercept(new_features) @ expected), math.nan],
        atol=2e-5,
    )


def test_high_cardinality_fit_converges_to_optimum_in_few_passes(spark):
    df = spark.range(225_000).selectExpr(
        "if(id % 3 = 0, 0, id % 50000) AS number", "id % 7 AS day", "rand(1) AS x"
    )
    prob_expr = "1 / (1 + exp(2 - sin(number) - day / 4 - x))"
    df = materialize_parquet(
        df.selectExpr(
            "*", "concat('s', number) AS shop", f"rand(2) < {prob_expr} AS hit"
        )
    )
    model = WideLogistic(["x"], ["shop", "day"]).fit(df, "hit")
    assert model.converged and model.passes < 50
    coefficients = (
        collect_pandas(model.coefficient_table()).set_index("term").coefficient
    )
    assert len(coefficients) == 2 + 50_000 + 7

    rows = collect_pandas(df)
    terms = [name + "_" + rows[name].astype(str) for name in ("shop", "day")]
    x = plain.standardised(rows[["x"]]).x
    logits = (
        coefficients["intercept"]
        + coefficients["x"] * x
        + sum(term.map(coefficients) for term in terms)
    )
    residuals = plain.sigmoid(logits) - rows.hit
    gradient = pd.concat(
        [
            pd.Series({"x": residuals @ x}),
            *(residuals.groupby(term).sum() for term in terms),
        ]
    )
    gradient += 10 * coefficients.drop("intercept")
    # The ridge penalty alone has curvature 10, so this bound puts every coefficient within about 0.001 of the optimum.
    assert np.linalg.norm([*gradient, residuals.sum()]) < 0.01


def test_single_class_or_empty_input_yields_null_coefficients(spark):
    df = create_df(spark, make_synthetic_rows(20))
    for train_df, n_terms in ((df, 5), (df.limit(0), 2)):
        actual = collect_pandas(
            WideLogistic(["a"], ["kind"]).fit(train_df, "true").coefficient_table()
        )
        assert len(actual) == n_terms and actual.coefficient.isna().all()
