from __future__ import annotations

import math

import numpy as np
import pandas as pd

from foldwise.operators.group_logistic import fit_logistic_by_group, compute_wald_tests
from foldwise.runtime import materialize_parquet
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.tables import create_df, collect_pandas

PREDICTORS = ["x", "year"]


def make_grouped_rows() -> pd.DataFrame:
    """Generate synthetic groups with different slopes. One has a third of the rows, and one has a null key."""
    rng = np.random.default_rng(0)
    group_ids = np.maximum(np.arange(3000) // 250 - 3, 0)
    rows = pd.DataFrame(
        {
            "x": rng.normal(size=len(group_ids)),
            "year": rng.normal(2000, 0.5, len(group_ids)),
        }
    )
    probability = plain.sigmoid(rows.x * (group_ids - 4) / 3 + rows.year - 2001)
    names = [f"group {n}" if n != 1 else None for n in group_ids]
    return rows.assign(group=names, hit=rng.random(len(rows)) < probability)


def expected_fit(rows: pd.DataFrame, successes, trials=1.0) -> list[np.ndarray]:
    coefficients, covariance = plain.fit_logistic(rows[PREDICTORS], successes, trials)
    return [coefficients, np.sqrt(np.diag(covariance))]


def test_each_group_matches_reference_fit(any_spark):
    rows = make_grouped_rows()
    invalid_rows = pd.DataFrame(
        {"x": [math.nan, math.inf], "year": 2000.0, "group": "group 0", "hit": True}
    )
    fits = fit_logistic_by_group(
        materialize_parquet(create_df(any_spark, pd.concat([rows, invalid_rows]))),
        PREDICTORS,
        "hit",
        by=["group"],
    )
    actual = (
        collect_pandas(compute_wald_tests(fits, PREDICTORS))
        .fillna({"group": ""})
        .set_index(["group", "term"])
    )
    assert len(actual) == 27 and set(actual.status) == {"fitted"}
    for name, group_rows in rows.fillna("").groupby("group"):
        tests = actual.loc[name].loc[["intercept", *PREDICTORS]]
        assert set(zip(tests.trials, tests.successes)) == {
            (len(group_rows), group_rows.hit.sum())
        }
        assert_close(
            [tests.estimate, tests.std_error], expected_fit(group_rows, group_rows.hit)
        )
        assert_close(
            tests.p_value, list(map(plain.normal_p, tests.estimate / tests.std_error))
        )


def test_groups_without_unique_finite_mle_report_reason(spark):
    base = make_grouped_rows()[:60]
    flag = (np.arange(len(base)) < 5).astype(float)
    groups = {
        "one outcome": base.assign(hit=True),
        "collinear: constant": base.assign(year=2000.1),
        "collinear: twins": base.assign(year=3 * base.x + 1),
        "separated: completely": base.assign(hit=base.x + base.year > 2000),
        "separated: a flag that only hits have": base.assign(
            x=flag, hit=base.hit | (flag > 0)
        ),
        "fitted: one row overlaps": base.assign(
            hit=(base.x > 0) ^ (base.x.rank() == 50)
        ),
        "fitted: a far outlier": base.assign(
            x=base.x.mask(base.index == base.hit.idxmax(), -1e4)
        ),
    }
    rows = pd.concat(
        group_rows.assign(group=name) for name, group_rows in groups.items()
    )
    for fit in fit_logistic_by_group(
        create_df(spark, rows), PREDICTORS, "hit", by=["group"]
    ).collect():
        group_rows = groups.pop(fit.group)
        assert fit.status == fit.group.partition(":")[0]
        if fit.status == "fitted":
            assert_close(
                [fit.coefficients, fit.std_errors],
                expected_fit(
                    group_rows[group_rows.x > -1e4], group_rows.hit[group_rows.x > -1e4]
                ),
            )
        else:
            assert fit.coefficients is None and fit.std_errors is None
    assert not groups


def test_ungrouped_binomial_counts_and_empty_input(spark):
    rows = make_grouped_rows()[:40].assign(trials=np.arange(40) * 1000)
    rows["hits"] = (rows.trials * plain.sigmoid(8 * rows.x - 12)).round().astype(int)
    df = create_df(spark, rows)
    fit = fit_logistic_by_group(df, PREDICTORS, "hits", "trials").first()
    valid_rows = rows[1:]
    assert_close(
        [fit.coefficients, fit.std_errors],
        expected_fit(valid_rows, valid_rows.hits, valid_rows.trials.to_numpy()),
        1e-6,
    )
    assert (
        fit_logistic_by_group(df, PREDICTORS, "hits", "trials", max_steps=1)
        .first()
        .status
        == "unfinished"
    )
    assert fit_logistic_by_group(df.limit(0), PREDICTORS, "hit", by=["group"]).isEmpty()
