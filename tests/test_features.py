from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from foldwise.features.categorical import (
    Indicators,
    FillMissingLevel,
    MarkUnseenLevels,
    PoolRareLevels,
)
from foldwise.features.imputation import (
    LinearImputer,
    MeanImputer,
    MedianImputer,
    KNNImputer,
)
from foldwise.features.numeric import AddInteractions, LogTransform, Standardise
from foldwise.features.preprocessor import Preprocessor
from foldwise.features.splines import BSpline, NaturalSpline
from foldwise.sources.tables import SchemaError
from tests.support import brute_force as plain
from tests.support.brute_force import assert_close
from tests.support.tables import create_df, collect_pandas


@pytest.fixture
def baked(spark):
    """Return a function that fits ``steps`` on ``train`` and transforms ``test`` (default: ``train``)."""

    def fit_transform(steps, train: dict, test: dict | None = None) -> dict:
        def create_df_with_ids(columns):
            return create_df(
                spark, {"id": range(len(next(iter(columns.values())))), **columns}
            )

        preprocessor = Preprocessor.fit(
            create_df_with_ids(train), "id", list(train), steps
        )
        return (
            preprocessor.transform(create_df_with_ids(test or train))
            .orderBy("id")
            .drop("id")
            .toArrow()
            .to_pydict()
        )

    return fit_transform


def test_indicators_drop_first_level_and_sanitise_column_names(baked):
    train = {"x": ["b", "a", "c+", "C"]}
    test = {"x": ["b", "unseen", None]}
    assert baked([Indicators()], train, test) == {
        "x_a": [0, 0, None],
        "x_b": [1, 0, None],
        "x_c": [0, 0, None],
    }
    assert list(baked([Indicators(one_hot=True)], train)) == [
        "x_c",
        "x_a",
        "x_b",
        "x_c_2",
    ]


def test_rare_unseen_and_missing_levels(baked):
    train = {"x": [*"a" * 56, *"bbb", "c", None]}
    test = {"x": ["a", "b", "c", "d", None]}
    assert baked([PoolRareLevels(), FillMissingLevel()], train, test)["x"] == [
        "a",
        "b",
        "other",
        "other",
        "unknown",
    ]
    assert baked([MarkUnseenLevels()], train, test)["x"] == ["a", "b", "c", "new", None]


def test_numeric_steps(baked):
    train = {"x": [1.0, 3.0, 5.0, math.inf], "flat": [0.1] * 4}
    assert baked([Standardise()], train) == {"x": [-1, 0, 1, None], "flat": [0] * 4}
    assert baked([Standardise(["x"], scale=False)], train)["x"] == [-2, 0, 2, None]
    assert baked([LogTransform(offset=1)], {"x": [0, -1]}) == {"x": [0, None]}
    assert baked([AddInteractions(["x"], ["on"])], {"x": [2, 3], "on": [True, False]})[
        "x_x_on"
    ] == [2, 0]
    assert baked([MedianImputer()], {"x": [1, 2, 4, 90, None]})["x"][-1] == 3


def test_linear_imputer_can_require_unique_fit(baked):
    train = {"x": [1, 2, 3, 4], "copy": [2, 4, 6, 8], "y": [10, 20, 30, None]}
    assert baked([LinearImputer(["y"])], train)["y"][-1] == pytest.approx(40)
    assert baked([LinearImputer(["y"], only_unique=True)], train)["y"][-1] is None


def test_knn_imputer_requires_shared_non_null_column_and_breaks_ties_by_byte_order(
    baked,
):
    train = {"x": [0.0, 1.0, 9.0], "level": ["b", "a", "c"], "on": [True, True, False]}
    test = {
        "x": [0.2, None, None],
        "level": [None, None, "c"],
        "on": [None, None, False],
    }
    assert baked([KNNImputer(neighbours=2)], train, test) == {
        "x": [0.2, None, 4.5],
        "level": ["a", None, "c"],
        "on": [True, None, False],
    }


def test_b_splines_span_cubic_splines_within_and_beyond_boundary_knots(baked):
    x = np.linspace(0, 3, 31)
    grid = np.linspace(-1, 4, 41)
    basis = pd.DataFrame(baked([BSpline(["x"], 5)], {"x": x}, {"x": grid}))
    curve = grid**3 - 2 * np.maximum(grid - 1, 0) ** 3 + np.maximum(grid - 2, 0) ** 3
    assert_close(
        plain.with_intercept(basis) @ plain.fit_least_squares(basis, curve)[0],
        curve,
        atol=1e-9,
    )
    assert basis[(grid >= 0) & (grid <= 3)].stack().between(0, 1).all()


def test_natural_splines_are_linear_beyond_boundary_knots(baked):
    basis = pd.DataFrame(
        baked(
            [NaturalSpline(["x"], 4)],
            {"x": np.arange(20.0)},
            {"x": [-3.0, -2, -1, 20, 21, 22]},
        )
    )
    assert_close(
        [np.diff(basis[:3], 2, axis=0), np.diff(basis[3:], 2, axis=0)], 0, atol=1e-12
    )


def test_fitted_preprocessor_can_be_extended_without_refitting(spark):
    first_df = create_df(spark, {"id": [1, 2], "x": [1.0, 3.0]})
    second_df = create_df(spark, {"id": [3, 4], "x": [12.0, None]})
    extended = Preprocessor.fit(
        first_df, "id", ["x"], [Standardise(scale=False)]
    ).extended(second_df, [MeanImputer()])
    assert list(collect_pandas(extended.transform(second_df)).x) == [10, 10]


def test_transform_validates_input_schema(baked):
    with pytest.raises(SchemaError, match="column x is string, not bigint"):
        baked([Standardise()], {"x": [1, 2]}, {"x": ["1"]})
