"""Tests for modelling jobs: exact splits, output consistency, expected reports and held-out accuracy.

The largest hyperparameter searches run in full on the small dirty tables, and with fewer trees on tables large
enough to evaluate accuracy.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from foldwise.models.trees.forest import RandomForest
from foldwise.plans.catalog import get_sql_definitions
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close, mask_infinite
from tests.support.job_runs import CLEAN, DIRTY, runs
from tests.support.tables import run_sql

CLEAN_AND_DIRTY = (CLEAN, DIRTY)


def run_reference_sql(run, job: str) -> pd.DataFrame:
    return run_sql(run.data_dir, get_sql_definitions()[job]).to_pandas()


def assert_binary_auc_above(
    run, is_event: pd.Series, min_auc: float, min_test_rows: int
) -> None:
    rows = run.rows
    plain.assert_three_quarters_train(rows.split == "train", is_event)
    assert rows.iloc[:, 0].is_unique and rows.prob.between(0, 1).all()
    is_test = rows.split == "test"
    assert plain.auc(is_event, rows.prob) > 0.6
    assert (
        not run.is_judged(is_test.sum(), min_test_rows)
        or plain.auc(is_event[is_test], rows.prob[is_test]) > min_auc
    )


def assert_price_range_auc_above(run, min_auc: float) -> None:
    rows = run.rows
    classes = sorted(rows.price_range.unique())
    probs = np.vstack(rows.probs)
    test = rows[rows.split == "test"]
    plain.assert_three_quarters_train(rows.split == "train", rows.price_range)
    assert_close(probs.sum(axis=1), 1)
    assert (
        probs.shape[1] == len(classes)
        and (np.array(classes)[probs.argmax(axis=1)] == rows.pred_class).all()
    )
    assert (
        not run.is_judged(len(test), 400)
        or plain.hand_till_auc(test.price_range, test.probs, classes) > min_auc
    )


def assert_best_is_reported(
    run, candidates: pd.DataFrame, metric: str, parameters: list[str]
) -> None:
    scores = candidates[candidates.metric == metric]
    selected = scores.merge(run.rows[parameters].drop_duplicates())
    assert_close(
        selected["mean"].item(),
        scores["mean"].min() if metric == "rmse" else scores["mean"].max(),
    )


def read_raw_responses(run) -> pd.DataFrame:
    raw = (
        mask_infinite(run.input("airline_surveys"))
        .set_index("id")
        .sort_index()
        .drop(columns="sr")
    )
    for name in raw.select_dtypes(object):
        raw[name] = raw[name].map(
            lambda text: " ".join(map(str.capitalize, text.split())), na_action="ignore"
        )
    return raw


def read_valid_pumpkins(run) -> pd.DataFrame:
    return (
        run_reference_sql(run, "weigh_off_clean")
        .dropna(subset=["contest_year", "weight_lbs"])
        .query("20 < ott < 1000")
    )


@runs("weigh_off_model_comparison", on=CLEAN_AND_DIRTY)
def test_weight_models(run):
    assert sorted(run.rows.weight_lbs) == sorted(read_valid_pumpkins(run).weight_lbs)
    quartile = plain.assign_quartiles(run.rows.weight_lbs)
    train = run.rows[run.rows.fold.notna()]
    plain.assert_three_quarters_train(run.rows.fold.notna(), quartile)
    plain.assert_balanced_folds(train.fold, quartile, 10)
    for column in ("pred_forest", "pred_mars", "pred_spline"):
        assert (run.rows[column].notna() == run.rows.fold.notna()).all()
        assert (
            len(train) < 1500
            or plain.rmse(train.weight_lbs, train[column])
            < 0.7 * train.weight_lbs.std()
        )


@runs("weigh_off_spline_df_tuning", on=CLEAN_AND_DIRTY)
def test_spline_tuning(run):
    rows = run.rows.set_index("deg_free").sort_index()
    pumpkins = read_valid_pumpkins(run)
    best = rows.loc[rows.rmse.idxmin()]
    assert list(rows.index) == [1, 2, 3, 5, 7, 10]
    assert list(rows.index[rows.by_pct_loss]) == [
        rows.index[rows.rmse <= 1.05 * best.rmse].min()
    ]
    assert list(rows.index[rows.by_one_std_err]) == [
        rows.index[rows.rmse <= best.rmse + best.std_err].min()
    ]
    for deg_free in rows.index if len(pumpkins) >= 2000 else ():
        x = pumpkins.ott / 1000
        knots = x.quantile(np.linspace(0, 1, deg_free + 1)).to_numpy()
        cubic_terms = [
            np.maximum(x - knot, 0) ** 3 / (knots[-1] - knot) for knot in knots[:-1]
        ]
        basis = np.column_stack(
            [x, *(term - cubic_terms[-1] for term in cubic_terms[:-1])]
        )
        fitted = (
            plain.with_intercept(basis)
            @ plain.fit_least_squares(basis, pumpkins.weight_lbs)[0]
        )
        assert_close(
            rows.rmse[deg_free], plain.rmse(pumpkins.weight_lbs, fitted), rtol=0.1
        )


@runs("weigh_off_bagged_what_if", on=CLEAN_AND_DIRTY)
def test_what_if_grid(run):
    pumpkins = read_valid_pumpkins(run).query("weight_lbs > 0")
    top_countries = (
        pumpkins.country.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index[:3]
    )
    assert sorted(zip(run.rows.country, run.rows.ott)) == sorted(
        (country, ott)
        for country in [*top_countries, "Other"]
        for ott in range(200, 441, 40)
    )
    baseline = np.polyval(
        np.polyfit(np.log(pumpkins.ott), np.log(pumpkins.weight_lbs), 1),
        np.log(run.rows.ott),
    )
    for column in ("pred_tree", "pred_mars"):
        assert (
            abs(run.rows[column] - baseline) < (0.4 if len(pumpkins) >= 2000 else 1)
        ).all()
    assert len(run.report("test_metrics").dropna()) == 6
