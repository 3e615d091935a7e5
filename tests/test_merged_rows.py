"""Tests for merging rows with identical bins before in-task tree training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from foldwise.functions.randomness import derive_stream_seeds
from foldwise.models.base import predict_all
from foldwise.models.design import INPUTS_COLUMN, TARGET_COLUMN
from foldwise.models.encoding import Encoding
from foldwise.models.trees.forest import RandomForest
from foldwise.models.work import TrainingPlan
from foldwise.stack import IN_FIT_SET, SEED
from tests.support.brute_force import assert_close
from tests.support.planted import make_synthetic_rows


@pytest.mark.parametrize(
    "outcome, shares", [("y", ()), ("high", (0.5, 0.5)), ("band", (0.3, 0.4, 0.3))]
)
def test_merging_rows_does_not_change_forest_predictions(monkeypatch, outcome, shares):
    rows = make_synthetic_rows(3000)
    learner = RandomForest(trees=20)
    edges = dict.fromkeys("ab", np.linspace(-2, 2, 9))
    encoding = Encoding(
        learner.needs, ["a", "b"], {}, {}, len(rows), 0, shares, edges=edges
    )
    inputs = pa.RecordBatch.from_pandas(
        rows[["a", "b"]], preserve_index=False
    ).to_struct_array()
    target = rows[outcome].factorize()[0] if shares else rows[outcome]
    seeds = derive_stream_seeds(0, rows.id.to_numpy()).view(np.int64)
    table = pa.table(
        {
            INPUTS_COLUMN: inputs,
            TARGET_COLUMN: target,
            SEED: seeds,
            IN_FIT_SET: [True] * len(rows),
        }
    )
    plan = TrainingPlan([learner], {0: encoding}, 1, len(rows))

    def train_and_predict() -> np.ndarray:
        return predict_all(
            1, encoding, list(plan.train_task(0, table)), encoding.block(inputs)
        )

    assert plan.training_block(0, table).size <= 100
    merged_predictions = train_and_predict()
    monkeypatch.setattr(RandomForest, "takes_merged_rows", False)
    assert_close(merged_predictions, train_and_predict(), atol=1e-12)
