"""Test that a row with case weight n gives the same results as n copies of that row."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from foldwise.models.linear import LinearRegression
from foldwise.models.logistic import LogisticRegression
from foldwise.runtime import materialize_parquet
from foldwise.selection import explain
from foldwise.selection.resampling import Resampling
from foldwise.selection.workflow import Workflow
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import assert_same_table, create_df

CLASS_METRICS = ["accuracy", "kappa", "log_loss", "roc_auc"]


@pytest.fixture(scope="module")
def counted(spark):
    pdf = make_synthetic_rows(150)
    pdf["cases"] = np.random.default_rng(1).integers(0, 4, len(pdf)) * np.where(
        pdf.kind == "p", 9, 1
    )
    pdf.loc[7, "cases"] = 5000
    masked_columns = {
        "gapped": pdf.a.mask(pdf.id % 10 == 0),
        "sparse": pdf.b.mask(pdf.id == 7),
    }
    return materialize_parquet(
        create_df(
            spark, pdf.assign(**masked_columns, far=pdf.b + 1e6, fold=pdf.id % 2 + 1)
        )
    )


@pytest.fixture(scope="module")
def copied(counted):
    exploded_df = counted.where("cases > 0").selectExpr(
        "*", "explode(sequence(1, cases)) AS copy"
    )
    return materialize_parquet(
        exploded_df.withColumn("id", exploded_df.id * 10_000 + exploded_df["copy"])
    )


@pytest.mark.parametrize(
    "learner, outcome",
    [(LinearRegression(), "y"), (LogisticRegression(), "high")],
    ids=str,
)
def test_weighted_fit_matches_estimates_and_errors_of_expanded_rows(
    counted, copied, learner, outcome
):
    workflow = Workflow("id", outcome, PREDICTORS, learner)
    weighted_fit = replace(workflow, weight="cases").fit(counted)
    expanded_fit = workflow.fit(copied)
    for report_fn in (explain.coefficient_tests, explain.fit_summary):
        assert_same_table(
            report_fn(weighted_fit).toArrow(),
            report_fn(expanded_fit).toArrow(),
            tolerance=1e-6,
        )


def test_cross_validation_weights_training_and_validation_rows(counted, copied):
    def cross_validate(df, weight_column):
        workflow = Workflow(
            "id", "y", ["a", "b"], LinearRegression(), weight=weight_column
        )
        return (
            Resampling.given_folds(df, "id", 2, "fold")
            .evaluate(workflow)
            .summary()
            .toArrow()
        )

    assert_same_table(cross_validate(counted, "cases"), cross_validate(copied, None))


def test_bootstraps_weight_rows_instead_of_duplicating_them(counted):
    workflow = Workflow("id", "y", ["a", "b"], LinearRegression())
    bootstraps = Resampling.bootstraps(counted, "id", 3)
    expanded = Resampling(counted, lambda df: bootstraps.stack.expanded())
    assert (
        bootstraps.stack.fitting_rows.count()
        < 0.7 * expanded.stack.fitting_rows.count()
    )
    assert_same_table(
        *(
            resampling.evaluate(workflow).summary().toArrow()
            for resampling in (bootstraps, expanded)
        )
    )


def test_separated_outcomes_have_no_unique_fit(counted):
    workflow = Workflow(
        "id", "high", ["a", "flag"], LogisticRegression(), weight="cases"
    )
    expected_by_expr = {
        "id % 2": True,
        "int(high)": False,
        "int(high AND id < 20)": False,
    }
    for flag_expr, is_unique in expected_by_expr.items():
        assert (
            explain.has_unique_fit(
                workflow.fit(counted.selectExpr("*", f"{flag_expr} AS flag"))
            )
            == is_unique
        )


@pytest.mark.parametrize(
    "weight, problem", [("-cases", "negative"), ("cases / 2", "whole number")]
)
def test_weights_must_be_non_negative_integers(counted, weight, problem):
    with pytest.raises(Exception, match=problem):
        Workflow("id", "y", ["a"], LinearRegression(), weight="odd").fit(
            counted.selectExpr("*", f"{weight} AS odd")
        )
