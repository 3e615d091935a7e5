from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from foldwise.functions.sql import aggregate
from foldwise.operators import binning, groups, joins, levels, ordering, reshape
from foldwise.operators.columns import (
    NUMERIC,
    TEXT,
    ColumnSelector,
    get_column_range,
    resolve_columns,
)
from foldwise.operators.quantiles import Distribution, quantiles
from foldwise.runtime import ROWS_PER_TASK_SETTING
from tests.support.brute_force import assert_close
from tests.support.tables import create_df, collect_pandas, collect_tuples


def make_skewed_rows(size: int = 600) -> pd.DataFrame:
    """Return skewed data in which about half the rows share one group key and some have a null key."""
    rng = np.random.default_rng(0)
    group_keys = [
        rng.choice(["hot", None, f"g{i % 97}"], p=[0.5, 0.1, 0.4]) for i in range(size)
    ]
    return pd.DataFrame(
        {"id": range(size), "group": group_keys, "x": rng.normal(size=size).round(1)}
    )


def test_running_totals_per_group(any_spark):
    rows = make_skewed_rows().sort_values(["x", "id"])
    partitioned = ordering.RangePartitionedTable.by_value(
        create_df(any_spark, rows), ["group"], ["x", "id"]
    )
    actual = collect_pandas(partitioned.sums(s="id").maxima(m="id").rows, "x", "id")
    by_group = rows.groupby("group", dropna=False).id
    assert_close(
        actual[["s_upto", "s_total", "m_upto"]].T,
        [by_group.cumsum(), by_group.transform("sum"), by_group.cummax()],
    )


def test_skewed_group_is_split_into_small_range_partitions(tight_spark):
    df = create_df(tight_spark, {"x": np.random.default_rng(0).lognormal(size=2000)})
    range_sizes = collect_pandas(
        ordering.RangePartitionedTable.by_value(df, [], ["x"])
        .table.groupBy("_ordered_range")
        .count()
    )["count"]
    assert len(range_sizes) >= 40 and range_sizes.max() <= 80


@pytest.mark.parametrize(
    "group, whole", [("id % 20", True), ("if(id < 30, null, id)", False)]
)
def test_range_partitions_only_when_a_group_is_large(tight_spark, group, whole):
    df = tight_spark.range(100).selectExpr("id", f"{group} AS g")
    partitioned = ordering.RangePartitionedTable.by_value(df, ["g"], ["id"])
    assert partitioned.single_range == whole
    actual = collect_pandas(partitioned.sums(n="1").rows, "id")
    assert list(actual.n_upto) == list(actual.groupby("g", dropna=False).cumcount() + 1)


def test_exact_quantiles(any_spark):
    rows = make_skewed_rows()
    probs = [0, 0.01, 0.25, 0.5, 0.9, 1]
    actual = collect_pandas(
        Distribution.of(create_df(any_spark, rows), "x", ["group"]).summary(probs),
        "group",
    )
    by_group = rows.groupby("group", dropna=False).x
    assert_close(
        np.vstack(actual.quantiles),
        [values.quantile(probs) for _, values in by_group],
        atol=1e-12,
    )
    assert_close(actual[["mean", "sd"]], by_group.agg(["mean", "std"]), atol=1e-12)


def test_quantiles_interpolate_and_handle_empty_input(spark):
    df = create_df(spark, {"x": [1, 2, 3, 4, None]})
    assert quantiles(df, "x") == [1.75, 2.5, 3.25]
    assert quantiles(df.limit(0), "x") == [None] * 3


def test_top_n_keeps_ties(spark):
    df = create_df(spark, {"g": "aaaaab", "x": [9, 7, 7, 1, None, 0]})
    assert collect_tuples(ordering.top_with_ties(df, "x", 2)) == [
        ("a", 7),
        ("a", 7),
        ("a", 9),
    ]
    assert collect_tuples(ordering.top_with_ties(df, "-x", 1, ["g"])) == [
        ("a", 1),
        ("b", 0),
    ]


def test_large_top_n_is_prefiltered_per_hash_bucket(any_spark):
    top_df = ordering.top_with_ties(
        any_spark.range(9000).selectExpr("id % 2 AS g", "id div 4 AS x"),
        "x",
        1501,
        ["g"],
    )
    assert (
        collect_pandas(top_df).groupby("g").x.agg(["size", "min"]).values.tolist()
        == [[1502, 1499]] * 2
    )
    assert "xxhash64" in top_df._jdf.queryExecution().optimizedPlan().toString()


def test_nulls_sort_last_in_both_directions(spark):
    df = create_df(spark, {"x": [None, -2, 1]})
    assert [row.x for row in ordering.sort_rows(df, "x").collect()] == [-2, 1, None]
    assert [row.x for row in ordering.sort_rows(df, "abs(x) DESC").collect()] == [
        -2,
        1,
        None,
    ]


def test_joins_are_null_safe(spark):
    left_df = create_df(spark, {"k": [1, 2, None], "v": "abc"})
    right_df = create_df(spark, {"k": [1, 1, None], "v": "xyz"})
    joined_df = joins.join(left_df, right_df, ["k"])
    assert joined_df.columns == ["k", "v", "v_right"]
    assert collect_tuples(joined_df) == [
        (1, "a", "x"),
        (1, "a", "y"),
        (2, "b", None),
        (None, "c", "z"),
    ]
    assert collect_tuples(joins.join(left_df, right_df, ["k"], "semi")) == [
        (1, "a"),
        (None, "c"),
    ]
    assert collect_tuples(joins.join(left_df, right_df.select("k"), how="anti")) == [
        (2, "b")
    ]
    with pytest.raises(ValueError, match="key"):
        joins.join(left_df, right_df.toDF("a", "b"))


def test_group_stats_are_joined_to_every_row_of_hot_key(any_spark):
    rows = make_skewed_rows()
    actual = collect_pandas(
        groups.with_group_stats(
            create_df(any_spark, rows).repartition(7), ["group"], total="sum(id)"
        ),
        "id",
    )
    assert_close(actual.total, rows.groupby("group", dropna=False).id.transform("sum"))


def test_large_lookup_table_is_not_broadcast(tight_spark):
    df = create_df(tight_spark, make_skewed_rows())
    plan = (
        groups.with_group_stats(df, ["group"], n="count(*)")
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    assert any(
        "SortMergeJoin" in line and "_slice" in line for line in plan.splitlines()
    )


def test_grouped_filters_and_shares(spark):
    df = create_df(spark, {"g": "aabb", "year": [1, 3, 2, 2], "n": [1, 3, 2, 2]})
    assert (
        groups.filter_by_group(df, ["g"], "year = latest", latest="max(year)").count()
        == 3
    )
    assert [row[-1] for row in collect_tuples(groups.with_share(df, ["g"]))] == [
        0.25,
        0.75,
        0.5,
        0.5,
    ]
    assert collect_tuples(groups.drop_boundary_periods(df, "year")) == [("b", 2, 2)] * 2
    assert aggregate(
        df, **groups.across(["year", "n"], {"top": "max({})"})
    ).first().asDict() == {
        "top_year": 3,
        "top_n": 3,
    }


def test_apply_per_group_rejects_oversized_groups(spark, tight_spark):
    rows = make_skewed_rows()
    min_ids_df = groups.apply_per_group(
        create_df(spark, rows),
        ["group"],
        lambda group: group[["id"]].nsmallest(1, "id"),
        "id long",
    )
    assert list(collect_pandas(min_ids_df, "id").id) == sorted(
        rows.groupby("group", dropna=False).id.min()
    )
    with pytest.raises(ValueError, match="too many"):
        groups.apply_per_group(
            create_df(tight_spark, rows), ["group"], lambda group: group, "id long"
        )


def test_pivot_fills_only_absent_cells_and_rejects_duplicates(spark):
    long_df = create_df(
        spark, {"id": [1, 1, 2], "name": ["a", "b c", "a"], "value": [1, None, 3]}
    )
    wide_df = reshape.to_wide(long_df, ["id"], "name", "value", fill="0")
    assert (wide_df.columns, collect_tuples(wide_df)) == (
        ["id", "a", "b c"],
        [(1, 1, None), (2, 3, 0)],
    )
    assert reshape.to_long(wide_df, ["a", "b c"], ["id"]).count() == 4
    with pytest.raises(PySparkException, match="More than one value"):
        reshape.to_wide(long_df.union(long_df), ["id"], "name", "value").collect()


def test_gap_filling_union_and_scenario_grid(spark):
    counts_df = create_df(spark, {"word": "ab", "band": [1, 2], "n": [5, 6]})
    assert collect_tuples(
        reshape.fill_missing_steps(counts_df, ["word"], "band", [1, 2], "n")
    ) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("b", 1, 0),
        ("b", 2, 6),
    ]
    union_df = reshape.union_tables(
        {"x": counts_df.select("n").limit(1), "y": counts_df.select("word").limit(1)}
    )
    assert collect_tuples(union_df) == [("x", 5, None), ("y", None, "a")]
    assert (
        reshape.build_scenario_grid(spark, "a int, b string", [1, 2, 2], "xy").count()
        == 4
    )


def test_row_keys_are_unique_for_duplicates_and_independent_of_order(spark):
    df = create_df(
        spark, {"a": ["x"] * 25_000 + [None, "y"], "b": [None] * 25_000 + ["x", "y"]}
    )
    keyed_rows = collect_tuples(reshape.with_row_key(df))
    assert len({key for *_, key in keyed_rows}) == len(keyed_rows) == 25_002
    assert keyed_rows == collect_tuples(reshape.with_row_key(df.repartition(5)))


def test_lumps_rare_levels_into_other(spark):
    df = create_df(spark, {"x": [*"aaabbccd", None]})

    def collect_levels(lumped_df):
        return {row.x for row in lumped_df.collect()}

    assert collect_levels(levels.lump_by_rank(df, "x", 2)) == {*"abc", "Other", None}
    assert collect_levels(levels.lump_by_share(df, "x", 0.25)) == {"a", "Other", None}
    assert collect_levels(levels.lump_by_count(df, "x", 3, weight="2")) == {
        *"abc",
        "Other",
        None,
    }


def test_levels_ranked_by_first_appearance(spark):
    first_seen_df = aggregate(
        create_df(spark, {"line": range(4), "x": "cacb"}), ["x"], first="min(line)"
    )
    assert collect_tuples(levels.rank_levels(first_seen_df, "x", "first")) == [
        ("a", 1, 2),
        ("b", 3, 3),
        ("c", 0, 1),
    ]


def test_column_selectors(spark):
    df = create_df(spark, {"id": [1], "x_a": [1.0], "x_b": ["b"], "flag": [True]})
    assert (NUMERIC.but("id").of(df), TEXT.of(df)) == (["x_a"], ["x_b"])
    assert ColumnSelector(prefix="x_").of(df) == get_column_range(df, "x_a", "x_b")
    with pytest.raises(ValueError, match="nope"):
        resolve_columns(df, ["id", "nope"])


def test_binning_handles_constant_columns(spark):
    df = create_df(spark, {"x": [1.0, 1.0], "y": [0.0, 5.0]})
    assert binning.histograms(df, {"x": 3}).count() == 0
    assert collect_tuples(binning.summarise_grid_bins(df, "x", "y", 10)) == [
        (0, 0, 1),
        (0, 9, 1),
    ]
    assert collect_pandas(
        binning.summarise_hex_bins(df, "x", "y", 12)
    ).centre_x.tolist() == [1, 1]


def test_lookup_join_spreads_hot_key_from_single_partition_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(0, 2000, 1, 1).selectExpr("id", "0L AS key")
    joined_df = joins.join_lookup(
        skewed_df,
        session.range(500).selectExpr("id AS key", "id + 1 AS value"),
        ["key"],
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.where("value = 1")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 700
