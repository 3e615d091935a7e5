"""Test that spline bases and hinge searches keep a low per-row cost."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from foldwise.features.splines import BSpline
from foldwise.functions.randomness import derive_stream_seeds
from foldwise.models.blocks import Block
from foldwise.models.encoding import Encoding
from foldwise.runtime import materialize
from foldwise.selection.resampling import Resampling
from tests.support.brute_force import assert_close
from tests.support.generated_code import (
    JIT_METHOD_BYTES_LIMIT,
    measure_max_method_bytes,
)
from tests.support.planted import NUMERIC_PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df

ROWS = make_synthetic_rows(3000)
TARGET = (ROWS.y + np.sin(3 * ROWS.b) * ROWS.a).to_numpy()
BLOCK = Block(
    len(ROWS),
    3,
    ROWS[NUMERIC_PREDICTORS].to_numpy(),
    target=TARGET,
    seed=derive_stream_seeds(0, ROWS.id.to_numpy()),
)


def test_b_splines_with_per_fold_knots_stay_within_jit_limit(spark):
    df = materialize(create_df(spark, ROWS.assign(fold=ROWS.id % 10 + 1)))
    stack = Resampling.given_folds(df, "id", 10, "fold").stack.with_roles("y", ["a"])
    spline_stack = BSpline(["a"]).fit(stack).apply(stack)
    assert spline_stack.predictors == ("a_1", "a_2", "a_3")
    assert measure_max_method_bytes(spline_stack.rows) <= JIT_METHOD_BYTES_LIMIT
