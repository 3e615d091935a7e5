"""Tests for the serialized size and format of forest fragments."""

from __future__ import annotations

import numpy as np

from foldwise.models.trees.forest import RandomForest
from foldwise.models.trees.pieces import ForestFragment
from foldwise.selection.workflow import Workflow
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df


def test_packed_fragments_use_under_six_bytes_per_node(spark):
    fitted = Workflow("id", "y", PREDICTORS, RandomForest(trees=20, min_n=2)).fit(
        create_df(spark, make_synthetic_rows(2000))
    )
    fragments = fitted.model.pieces.toArrow()
    assert fragments.nbytes < 6 * sum(
        len(ForestFragment.read(row).span) for row in fragments.to_pylist()
    )


def test_uncompressed_fragment_is_read_and_packed_losslessly():
    arrays = {
        "column": np.array([300, 0, 0], "<i2"),
        "low": np.array([7, 0, 0], "<u2"),
        "span": np.array([65529, 0, 0], "<u2"),
        "child": np.array([1, 0, 1], "<i4"),
        "weight": np.array([70_000, 1, 69_999], "<f4"),
        "value": np.array([0, 0, -1000 - 2.0**-36, 0.5, 2.0**-36, 1], "<f8"),
        "link": np.array([-1, 0, -1, 1, 4, 0], "<i4"),
    }
    uncompressed = ForestFragment.read(
        {"n_roots": 1, "outputs": [0, 1]}
        | {name: array.tobytes() for name, array in arrays.items()}
    )
    round_tripped = ForestFragment.read(
        uncompressed.as_row(0, 0, 0, np.zeros(1)).to_pylist()[0]
    )
    for name, array in arrays.items():
        assert np.array_equal(getattr(round_tripped, name).ravel(), array)
