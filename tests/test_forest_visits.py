"""Tests for the data shuffled when scoring with a large forest."""

from __future__ import annotations

import numpy as np
import pandas as pd

from foldwise.functions.compact import compress_arrays, restored
from foldwise.models.trees.forest import RandomForest
from foldwise.models.trees.merging import deduplicate_codes
from foldwise.runtime import MODEL_BYTES_SETTING
from foldwise.selection.workflow import Workflow
from tests.support.planted import PREDICTORS, make_synthetic_rows
from tests.support.tables import create_df, collect_pandas
from tests.support.traffic import traffic


def test_compressed_arrays_round_trip():
    arrays = [
        np.array([np.nan, -1.5, 1e300]),
        np.arange(600, dtype=np.uint16).reshape(20, 30).T,
        np.zeros(0, np.int32),
    ]
    for actual, expected in zip(
        restored(compress_arrays(*arrays)), arrays, strict=True
    ):
        assert actual.dtype == expected.dtype and np.array_equal(
            actual, expected, equal_nan=True
        )


def test_deduplicates_codes_too_wide_for_one_integer():
    codes = np.random.default_rng(0).choice(np.array([0, 65535], np.uint16), (9, 2000))
    distinct, inverse = deduplicate_codes(codes)
    assert np.array_equal(distinct, np.unique(codes, axis=1)) and np.array_equal(
        distinct[:, inverse], codes
    )


def test_rows_with_identical_bins_are_deduplicated_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set(MODEL_BYTES_SETTING, 1000)
    fitted = Workflow("id", "y", PREDICTORS, RandomForest(trees=100)).fit(
        create_df(session, make_synthetic_rows())
    )
    scoring_df = create_df(
        session,
        pd.concat([make_synthetic_rows(50, seed=1)] * 200).assign(id=range(10_000)),
    )
    with traffic(session) as io_stats:
        predictions = (
            collect_pandas(fitted.transform(scoring_df), "id")
            .pred.to_numpy()
            .reshape(200, 50)
        )
    assert (predictions == predictions[0]).all()
    assert io_stats.shuffled < 3 * 100 * 10_000
