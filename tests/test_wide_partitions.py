from __future__ import annotations

from dataclasses import replace

from foldwise.models.design import Design
from foldwise.models.logistic import LogisticRegression
from foldwise.models.training import _build_block_table
from foldwise.models.work import TrainingPlan
from foldwise.stack import FULL_DATA_RESAMPLE, ResampleStack


def test_partition_size_is_bounded_for_wide_rows(spark):
    df = spark.range(2000).selectExpr("id", "string(id) AS shop", "id % 2 = 0 AS sold")
    design = Design.learn(
        ResampleStack.for_fitting(df, "id").with_roles("sold", ["shop"])
    )
    for n_rows in (1_000_000, 20_000_000):
        resized_design = replace(
            design,
            encodings={
                FULL_DATA_RESAMPLE: replace(
                    design.encodings[FULL_DATA_RESAMPLE], n_fitted=n_rows
                )
            },
        )
        with _build_block_table(
            TrainingPlan.of(resized_design, [LogisticRegression(penalty=0.1)]),
            resized_design,
        ) as blocks:
            assert n_rows / blocks.n_partitions < 40_000
