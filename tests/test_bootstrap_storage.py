from __future__ import annotations

from foldwise.selection.resampling import Resampling


def test_bootstrap_samples_checkpoint_each_row_once(spark, monkeypatch):
    input_df = spark.range(200)
    checkpointed_dfs = []
    original_checkpoint = type(input_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(input_df), "checkpoint", spy_checkpoint)
    assert Resampling.bootstraps(input_df, "id", 25).stack.rows.count() == 25 * 200
    assert max(df.count() for df in checkpointed_dfs) == 200
