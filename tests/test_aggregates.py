from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from foldwise.operators.aggregates import (
    ENTROPY,
    MEAN_DIFFERENCE,
    N_MISSING,
    Aggregate,
    aggregate_columns,
)
from foldwise.operators.columns import TEXT
from foldwise.runtime import materialize_parquet
from tests.support.brute_force import assert_close, mask_infinite
from tests.support.tables import create_df

BUILT_IN_AGGREGATES = {
    "n_missing": N_MISSING,
    "entropy": ENTROPY,
    "mean_difference": MEAN_DIFFERENCE,
}


def collect_aggregates(df, aggregates, **kwargs) -> dict[tuple[str, str], float | None]:
    rows = aggregate_columns(df, aggregates, **kwargs).collect()
    return {(row.column_name, row.statistic): row.value for row in rows}


@pytest.mark.parametrize("partitions, batch_rows", [(1, 10_000), (7, 13)])
def test_built_in_aggregates_match_numpy_under_any_partitioning(
    spark, partitions, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "far": 1e9 + rng.normal(size=900),
            "hot": np.where(
                np.arange(900) % 3, rng.exponential(size=900).round(2), 0.0
            ),
            "whole": rng.integers(-50, 50, 900),
            "a.b": rng.choice(["", " ", "x", "X", "é", None], 900),
        }
    )
    pdf.loc[:3, "hot"] = [math.nan, math.inf, -math.inf, -0.0]
    actual = collect_aggregates(
        materialize_parquet(create_df(session, pdf).repartition(partitions)),
        BUILT_IN_AGGREGATES,
    )
    for name, values in mask_infinite(pdf).items():
        non_null = values.dropna().to_numpy()
        proportions = values.value_counts(normalize=True)
        assert actual.pop((name, "n_missing")) == len(values) - len(non_null)
        assert_close(
            actual.pop((name, "entropy")),
            -(proportions * np.log2(proportions)).sum(),
            1e-12,
        )
        if name != "a.b":
            mean_difference = np.abs(non_null[:, None] - non_null).sum() / (
                len(non_null) * (len(non_null) - 1)
            )
            assert_close(actual.pop((name, "mean_difference")), mean_difference, 1e-12)
    assert not actual


def test_custom_aggregates_receive_each_value_once_in_sorted_bounded_chunks(spark):
    def merge_states(left, right):
        assert left[1] < right[0]
        return left[0], right[1], max(left[2], right[2], right[0] - left[1])

    custom_aggregates = {
        "widest_gap": Aggregate(
            lambda chunk: (*chunk.values[[0, -1]], np.diff(chunk.values).max()),
            merge_states,
            lambda state: state[2],
        ),
        "most_at_once": Aggregate(lambda chunk: len(chunk.values), max),
    }
    df = spark.range(8000).selectExpr(
        "id + if(id < 3000, 0, 41) + 9007199254740992 AS large", "string(id) AS name"
    )
    actual = collect_aggregates(df, custom_aggregates, columns=["large"])
    assert (
        actual["large", "widest_gap"] == 42 and actual["large", "most_at_once"] < 2000
    )
    char_count = Aggregate(
        lambda chunk: sum(len(text) * n for text, n in zip(chunk.values, chunk.counts)),
        columns=TEXT,
    )
    assert collect_aggregates(df, {"characters": char_count}) == {
        ("name", "characters"): len("".join(map(str, range(8000))))
    }


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], (0, None, None)),
        ([None], (1, None, None)),
        ([2], (0, 0, None)),
        ([2, 2], (0, 0, 0)),
    ],
)
def test_columns_with_few_values(spark, values, expected):
    actual = collect_aggregates(
        spark.createDataFrame([(value,) for value in values], "x int"),
        BUILT_IN_AGGREGATES,
    )
    assert tuple(actual["x", name] for name in BUILT_IN_AGGREGATES) == expected
