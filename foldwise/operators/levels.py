"""Counting, lumping and ranking the levels of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldwise.functions.numbers import TIE_DECIMALS
from foldwise.functions.sql import (
    aggregate,
    derive,
    number,
    project,
    quote,
    quote_all,
    text,
)
from foldwise.functions.strings import MISSING_LABEL
from foldwise.operators.groups import with_share
from foldwise.operators.joins import (
    join_lookup,
    join_sized_lookup,
    estimate_table_bytes,
)
from foldwise.operators.ordering import top_with_ties, with_row_number
from foldwise.operators.reshape import to_long
from foldwise.runtime import materialize

# Critical z-value for a 95% confidence interval, rounded to the customary two decimals.
Z_95 = 1.96


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with a string ``level`` and nulls replaced by ``MISSING_LABEL``."""
    long_df = to_long(
        df, features, id_columns, name="feature", value="level", as_type="string"
    )
    return derive(long_df, level=f"coalesce(level, {text(MISSING_LABEL)})")


def count_levels(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Cross-tabulate many features against the ``by`` columns in one pass."""
    return materialize(
        aggregate(
            unpivot_features(df, features, by), ["feature", "level", *by], n="count(*)"
        )
    )


def compute_level_means(
    df: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    """Compute each level's mean outcome, standard error and 95% CI, ranked by ascending mean within each feature."""
    y = quote(outcome)
    means = aggregate(
        unpivot_features(df, features, [outcome]),
        ["feature", "level"],
        n="count(*)",
        mean=f"avg({y})",
        sd=f"if(count({y}) > 1 AND min({y}) = max({y}), 0, stddev_samp({y}))",
    )
    means = derive(means, sem="sd / sqrt(n)")
    means = derive(
        means, lwr=f"mean - {number(Z_95)} * sem", uppr=f"mean + {number(Z_95)} * sem"
    )
    return rank_levels(means, "level", "mean", by=["feature"], name="level_rank")


def rank_levels(
    summary: DataFrame,
    level: str,
    statistic: str,
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Rank levels from 1 by an ascending SQL statistic, breaking ties by the byte order of the level."""
    rounded = derive(summary, _statistic=f"round({statistic}, {TIE_DECIMALS})")
    ranked = with_row_number(rounded, ["_statistic", level], by, name)
    return project(ranked, summary.columns, **{name: f"int({quote(name)})"})


def build_level_dictionary(
    df: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build a (column_name, level, code) table that numbers each column's non-null values from 1 by first occurrence.

    Rows are ordered by the ``order`` columns, ascending with nulls last.
    """
    sort_key = ", ".join(f"{column} IS NULL, {column}" for column in quote_all(order))
    long_df = to_long(
        derive(df, _place=f"struct({sort_key})"),
        columns,
        ["_place"],
        value="level",
        as_type="string",
    )
    first_seen = aggregate(
        long_df.where("level IS NOT NULL"),
        ["column_name", "level"],
        _place="min(_place)",
    )
    return with_row_number(
        first_seen, ["_place", "level"], ["column_name"], "code"
    ).drop("_place")


def encode_levels(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace string columns with ``<column>_code``, which is null for levels missing from ``dictionary``.

    ``dictionary`` has the schema returned by ``build_level_dictionary``.
    """
    dictionary = materialize(dictionary)
    n_bytes = estimate_table_bytes(dictionary)
    for name in columns:
        codes = project(
            dictionary.where(f"column_name = {text(name)}"),
            [],
            **{name: "level", f"{name}_code": "code"},
        )
        df = join_sized_lookup(df, codes, [name], n_bytes).drop(name)
    return df


def lump_by_rank(
    df: DataFrame, column: str, top_n: int, other: str = "Other", weight: str = "1"
) -> DataFrame:
    """Keep the ``top_n`` most frequent levels, including ties, and relabel the rest as ``other``. Nulls are kept."""
    return _lump_levels(
        df,
        column,
        top_with_ties(_count_non_null_levels(df, column, weight), "_n", top_n),
        other,
    )


def lump_by_share(
    df: DataFrame,
    column: str,
    threshold: float,
    other: str = "Other",
    weight: str = "1",
) -> DataFrame:
    """Relabel levels as ``other`` unless their share of non-null rows exceeds ``threshold``. Nulls are kept."""
    shares = with_share(
        _count_non_null_levels(df, column, weight), name="_share", count="_n"
    )
    return _lump_levels(
        df, column, shares.where(f"_share > {number(threshold)}"), other
    )


def lump_by_count(
    df: DataFrame,
    column: str,
    threshold: float,
    other: str = "Other",
    weight: str = "1",
) -> DataFrame:
    """Relabel levels as ``other`` unless their row count, or total ``weight``, exceeds ``threshold``. Nulls are kept."""
    return _lump_levels(
        df,
        column,
        _count_non_null_levels(df, column, weight).where(f"_n > {number(threshold)}"),
        other,
    )


def _count_non_null_levels(df: DataFrame, column: str, weight: str) -> DataFrame:
    return aggregate(
        df.where(f"{quote(column)} IS NOT NULL"), [column], _n=f"sum({weight})"
    )


def _lump_levels(
    df: DataFrame, column: str, frequent_levels: DataFrame, other: str
) -> DataFrame:
    flagged = join_lookup(
        df, project(frequent_levels, [column], _kept="true"), [column]
    )
    lumped_sql = f"if(_kept OR {quote(column)} IS NULL, {quote(column)}, {text(other)})"
    return derive(flagged, {column: lumped_sql}).drop("_kept")


def compute_hierarchy_shares(df: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Compute each node's count and share of its parent at every ``depth`` of a column hierarchy, as for a treemap."""
    labelled = project(
        df,
        [],
        **{
            c: f"coalesce(string({quote(c)}), {text(MISSING_LABEL)})" for c in hierarchy
        },
    )
    leaves = aggregate(labelled, hierarchy, n="count(*)")
    counts = leaves.rollup(*quote_all(hierarchy)).agg(expr("sum(n) AS n"))
    path = f"array_compact(array({', '.join(quote_all(hierarchy))}))"
    nodes = materialize(derive(counts, depth=f"size({path})").where("depth > 0"))
    return with_share(
        derive(nodes, _parent=f"slice({path}, 1, depth - 1)"), ["_parent"]
    ).drop("_parent")
