from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators import sampling
from foldwise.selection.resampling import Resampling
from foldwise.stack import IN_FIT_SET, RESAMPLE, SEED
from tests.support import brute_force as plain
from tests.support.tables import create_df, collect_pandas, collect_tuples

N_ROWS = 203


@pytest.fixture
def table(spark):
    return create_df(
        spark,
        {
            "id": range(N_ROWS),
            "name": map(str, range(N_ROWS)),
            "kind": ["a"] * 180 + ["b"] * 22 + [None],
        },
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.sample_exact(df, "id", 50),
        lambda df: sampling.with_split_and_folds(df, "id", 4, ["kind"]),
        lambda df: sampling.compute_bootstrap_counts(df, "id", 3, ["kind"]),
        lambda df: sampling.compute_bootstrap_counts(df, "name", 3),
        lambda df: df.where(sampling.build_downsample_condition(df, "id", "kind")),
    ],
)
def test_sampling_is_independent_of_row_order_and_plan(table, tight_spark, draw):
    reordered_df = create_df(tight_spark, collect_pandas(table, "name")).repartition(5)
    assert collect_tuples(draw(table)) == collect_tuples(draw(reordered_df))


def test_split_and_fold_sizes_are_exact(table):
    rows = collect_pandas(
        sampling.with_split_and_folds(table, "id", 4, ["kind"])
    ).fillna({"kind": "none"})
    plain.assert_three_quarters_train(rows.split == "train", rows.kind)
    plain.assert_balanced_folds(rows.fold.dropna(), rows.kind, 4)
    assert (
        sampling.with_split(table.where("id < 100"), "id", train_share=0.29)
        .where("split = 'train'")
        .count()
        == 29
    )


def test_smaller_sample_is_prefix_of_larger_and_varies_by_seed(table):
    def sample_ids(size, seed=1):
        return list(
            collect_pandas(sampling.sample_exact(table, "id", size, seed), "draw").id
        )

    assert sample_ids(10) == sample_ids(1000)[:10] != sample_ids(10, seed=2)


def test_each_row_is_held_out_once_per_repeat(table):
    rows = collect_pandas(
        Resampling.folds(table, "id", 5, ["kind"], repeats=2).stack.rows
    )
    holdout_rows = rows[~rows[IN_FIT_SET]]
    folds = holdout_rows.assign(repeat=(holdout_rows[RESAMPLE] - 1) // 5).pivot(
        index="id", columns="repeat", values=RESAMPLE
    )
    assert len(rows) == 10 * N_ROWS and folds.notna().sum().tolist() == [N_ROWS, N_ROWS]
    assert (folds[0] + 5 != folds[1]).mean() > 0.6


def test_bootstrap_holdout_equals_out_of_bag_rows(table):
    stack = Resampling.bootstraps(table, "id", 4, ["kind"]).stack
    assert stack.rows.count() == 4 * N_ROWS
    for _, rows in collect_pandas(stack.expanded().rows).groupby(RESAMPLE):
        train_rows = rows[rows[IN_FIT_SET]]
        assert (
            train_rows.kind.value_counts().to_dict() == {"a": 180, "b": 22}
            and rows[SEED].is_unique
        )
        assert (
            sorted(rows.id[~rows[IN_FIT_SET]])
            == np.setdiff1d(range(N_ROWS), train_rows.id).tolist()
        )


def test_random_splits_differ_and_have_exact_sizes(table):
    train_ids = (
        collect_pandas(
            Resampling.random_splits(table, "id", 3, 0.9, ["kind"]).stack.fitting_rows
        )
        .groupby(RESAMPLE)
        .id
    )
    assert (
        train_ids.size().tolist() == [162 + 19] * 3
        and train_ids.agg(frozenset).nunique() == 3
    )
