"""Add group statistics to rows by aggregating and joining, since a window would put a skewed group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from foldwise.functions.sql import aggregate, derive, quote, quote_all
from foldwise.operators.joins import join_group_values, join_lookup
from foldwise.runtime import get_rows_per_task, ship_package, get_shuffle_partitions


def across(columns: Sequence[str], templates: Mapping[str, str]) -> dict[str, str]:
    """Apply each SQL template, such as 'avg({})', to each column, naming the results ``<template name>_<column>``."""
    return {
        f"{name}_{c}": template.format(quote(c))
        for c in columns
        for name, template in templates.items()
    }


def propagate_nulls(column: str, statistic: str) -> str:
    """Wrap a SQL aggregate so that it returns null if the column has any nulls in the group, instead of skipping them."""
    return f"if(count({quote(column)}) = count(*), {statistic}, null)"


def with_group_stats(
    df: DataFrame, by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add SQL aggregates of each row's group, such as its size, or of the whole table when ``by`` is empty."""
    return join_lookup(df, aggregate(df, by, **aggregates), by)


def filter_by_group(
    df: DataFrame, by: Sequence[str], condition: str, /, **aggregates: str
) -> DataFrame:
    """Filter rows by a condition on their own columns and on named aggregates of their group."""
    return with_group_stats(df, by, **aggregates).where(condition).drop(*aggregates)


def with_total(
    counts: DataFrame, by: Sequence[str], name: str, count: str = "n"
) -> DataFrame:
    """Add the group total to each row of a table of counts."""
    return join_group_values(
        counts, aggregate(counts, by, **{name: f"sum({quote(count)})"}), by
    )


def with_share(
    counts: DataFrame, by: Sequence[str] = (), name: str = "share", count: str = "n"
) -> DataFrame:
    """Add each count's share of its group's total, or of the grand total."""
    with_totals = with_total(counts, by, "_total", count)
    return derive(with_totals, {name: f"try_divide({quote(count)}, _total)"}).drop(
        "_total"
    )


def drop_boundary_periods(series: DataFrame, period: str) -> DataFrame:
    """Remove the first and the last period of a series, which are usually incomplete."""
    column = quote(period)
    condition = f"{column} > _first AND {column} < _last"
    return filter_by_group(
        series, [], condition, _first=f"min({column})", _last=f"max({column})"
    )


def apply_per_group(
    df: DataFrame, by: Sequence[str], function: Callable, schema: str
) -> DataFrame:
    """Apply a pandas function to each group, after checking that every group fits in a single task."""
    max_group_size = (
        aggregate(aggregate(df, by, n="count(*)"), n="coalesce(max(n), 0)").first().n
    )
    if max_group_size > get_rows_per_task(df.sparkSession):
        raise ValueError(
            f"A group has {max_group_size:,} rows, too many for one task; aggregate it first."
        )
    ship_package(df.sparkSession)
    # An explicit partition count stops AQE from coalescing partitions by size, which is a poor proxy for compute cost.
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), *quote_all(by)
    )
    return repartitioned.groupBy(*quote_all(by)).applyInPandas(function, schema)
