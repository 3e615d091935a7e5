"""Tests for KNN imputation of multiple columns from a shared donor index."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from foldwise.features.imputation import KNNImputer
from foldwise.operators.neighbours import NeighbourSearch
from foldwise.operators.points import CELL
from foldwise.runtime import ROWS_PER_TASK_SETTING
from foldwise.stack import ResampleStack
from tests.support.brute_force import assert_close
from tests.support.tables import create_df

COLUMNS = list("abcdef")
N_ROWS = 6000
ROWS_PER_CELL = 64


def make_rows_with_missing_values(regional: bool = True) -> pd.DataFrame:
    """Generate six columns from two latent factors, with a few values missing at random.

    The last column is also missing across half of the latent space if `regional`, otherwise in a random 10% of rows.
    """
    rng = np.random.default_rng(0)
    factors = rng.random((N_ROWS, 2))
    values = factors @ rng.normal(size=(2, len(COLUMNS)))
    values[rng.random(values.shape) < 0.002] = np.nan
    values[factors[:, 0] < 0.5 if regional else rng.random(N_ROWS) < 0.1, -1] = np.nan
    values[:200] = values[0]
    return pd.DataFrame(values, columns=COLUMNS).assign(id=np.arange(N_ROWS))


def impute_brute_force(values: np.ndarray, k: int) -> np.ndarray:
    points = values / (np.nanmax(values, axis=0) - np.nanmin(values, axis=0))
    imputed = values.copy()
    for row, column in np.argwhere(np.isnan(values)):
        donors = np.flatnonzero(~np.isnan(values[:, column]))
        distances = np.nanmean(np.abs(points[donors] - points[row]), axis=1).round(9)
        imputed[row, column] = values[
            donors[distances.argsort(kind="stable")[:k]], column
        ].mean()
    return imputed


def stack_of(spark, rows: pd.DataFrame) -> ResampleStack:
    return ResampleStack.for_fitting(create_df(spark, rows), "id").with_roles(
        None, COLUMNS
    )


def assert_imputation_matches_brute_force(
    spark, rows: pd.DataFrame, in_cells: bool
) -> None:
    session = spark.newSession()
    if in_cells:
        session.conf.set(ROWS_PER_TASK_SETTING, 16 * ROWS_PER_CELL)
    stack = stack_of(session, rows)
    imputed = (
        KNNImputer(neighbours=3)
        .fit(stack)
        .apply(stack)
        .rows.toPandas()
        .sort_values("id")
    )
    assert_close(
        imputed[COLUMNS].to_numpy(), impute_brute_force(rows[COLUMNS].to_numpy(), 3)
    )


@pytest.mark.parametrize("in_cells", [False, True])
def test_imputed_values_match_brute_force(spark, in_cells):
    assert_imputation_matches_brute_force(
        spark, make_rows_with_missing_values(), in_cells
    )


def test_randomly_missing_values_need_far_fewer_comparisons_than_brute_force(
    spark, monkeypatch
):
    rows = make_rows_with_missing_values(regional=False)
    pair_counts = []
    original_in_cells = NeighbourSearch.in_cells

    def spy_in_cells(self, queries, donors, loads):
        pair_counts.extend(
            loads.get(cell, 0) * size
            for cell, size in donors.groupBy(CELL).count().collect()
        )
        return original_in_cells(self, queries, donors, loads)

    monkeypatch.setattr(NeighbourSearch, "in_cells", spy_in_cells)
    assert_imputation_matches_brute_force(spark, rows, in_cells=True)
    assert sum(pair_counts) < 0.1 * rows.isna().to_numpy().sum() * N_ROWS


def test_donors_are_not_duplicated_per_column(spark):
    stack = stack_of(spark, make_rows_with_missing_values())
    assert KNNImputer().learn(stack, COLUMNS).offering(stack, COLUMNS).count() == N_ROWS


def test_column_without_donors_stays_missing(tight_spark):
    rows = make_rows_with_missing_values()[200:400].assign(f=np.nan)
    stack = stack_of(tight_spark, rows)
    imputed = KNNImputer().fit(stack).apply(stack).rows.toPandas()
    assert imputed[COLUMNS].isna().sum().tolist() == [0, 0, 0, 0, 0, len(rows)]
