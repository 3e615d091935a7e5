"""Tests that neighbour searches and repeated splits do not materialize a full copy of each row per cell or split."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foldwise.operators.neighbours import nearest
from foldwise.operators.sampling import rank_cutoff_condition, with_shuffled_rank
from foldwise.selection.resampling import Resampling
from foldwise.stack import IN_FIT_SET, RESAMPLE


def test_random_splits_checkpoint_each_row_once(spark, monkeypatch):
    input_df = spark.range(200).selectExpr(
        "nullif(id div 2, 7) AS id", "nullif(id div 2 % 3, 0) AS kind"
    )
    exploded_df = input_df.selectExpr("*", "explode(sequence(1, 25)) AS number")
    ranked_df = with_shuffled_rank(
        exploded_df, ["number", "id"], ["number", "kind"], 5, "resplit"
    )
    expected = ranked_df.selectExpr(
        "number", "id", "kind", rank_cutoff_condition(0.9)
    ).collect()
    checkpointed = []
    original_checkpoint = type(input_df).checkpoint

    def spy_checkpoint(df):
        checkpointed.append(original_checkpoint(df))
        return checkpointed[-1]

    monkeypatch.setattr(type(input_df), "checkpoint", spy_checkpoint)
    stack = Resampling.random_splits(input_df, "id", 25, 0.9, ["kind"], seed=5).stack
    actual = stack.rows.select(RESAMPLE, "id", "kind", IN_FIT_SET).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
    assert max(df.count() for df in checkpointed) == 200
