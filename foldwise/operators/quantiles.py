"""Exact quantiles and box plot statistics from value counts.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module counts the values,
ranks them with a distributed cumulative sum, and collects only the few adjacent to a requested quantile position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from foldwise.functions.numbers import TIE_DECIMALS
from foldwise.functions.sql import (
    aggregate,
    to_sql_literal,
    derive,
    number,
    project,
    quote,
    struct,
)
from foldwise.operators.joins import join_group_values, join_lookup
from foldwise.operators.ordering import RangePartitionedTable

QUARTILES = (0.25, 0.5, 0.75)
FENCE_IQR_MULTIPLIER = 1.5
_MAX_COMMON_DENOMINATOR = 100_000


class Distribution:
    """Per-group value counts of a numeric column, as rows (by..., value, n), computed once and reusable."""

    def __init__(self, counts: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        self.ordered = RangePartitionedTable.by_value(counts, by, ["value"])

    @classmethod
    def of(cls, df: DataFrame, column: str, by: Sequence[str] = ()) -> Distribution:
        """Build a distribution from the non-null values of ``column``."""
        values = project(df, by, value=f"double({quote(column)})").where(
            "value IS NOT NULL"
        )
        return cls(aggregate(values, [*by, "value"], n="count(*)"), by)

    @property
    def counts(self) -> DataFrame:
        return self.ordered.rows

    def summary(self, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
        """Return each group's n, minimum, maximum, mean, sample sd and quantiles, interpolated at (n - 1) * p."""
        probabilities_sql = to_sql_literal(
            [float(p) for p in probabilities], "array<double>"
        )
        step = f"(greatest(n_total - 1, 1) / {_find_common_denominator(probabilities)})"
        is_near_grid_point = (
            f"floor(n_upto / {step}) >= ceil((n_upto - n - 1) / {step})"
        )
        group_stats = aggregate(
            self.ordered.sums(n="n", mass="n * value").rows,
            self.by,
            size="coalesce(sum(n), 0)",
            minimum="min(value)",
            maximum="max(value)",
            mass="sum(n * value)",
            squares="sum(n * pow(value - mass_total / n_total, 2))",
            marks=f"sort_array(collect_list(if({is_near_grid_point}, {struct(upto='n_upto', value='value')}, null)))",
        )
        low, high = (
            f"get(filter(marks, m -> m.upto > {rounding}((size - 1) * p)), 0).value"
            for rounding in ("floor", "ceil")
        )
        bounds = f"transform({probabilities_sql}, p -> {struct(low=low, high=high, part='(size - 1) * p % 1')})"
        return project(
            group_stats,
            self.by,
            n="size",
            minimum="minimum",
            maximum="maximum",
            mean="if(minimum = maximum, minimum, try_divide(mass, size))",
            sd="sqrt(try_divide(if(minimum = maximum, 0, squares), size - 1))",
            quantiles=f"transform({bounds}, q -> if(q.low = q.high, q.low, q.low + q.part * (q.high - q.low)))",
        )

    def box_plots(self, **extra_aggs: str) -> DataFrame:
        """Return each group's quartiles, whiskers (the most extreme values inside the fences) and outlier count.

        ``extra_aggs`` adds SQL aggregates over the columns ``value`` and ``n``.
        """
        quartiles = project(
            self.summary(),
            [*self.by, "mean"],
            q1="quantiles[0]",
            median="quantiles[1]",
            q3="quantiles[2]",
        )
        margin = f"{number(FENCE_IQR_MULTIPLIER)} * (q3 - q1)"
        flagged = derive(
            join_group_values(self.counts, quartiles, self.by),
            inside=f"value BETWEEN q1 - {margin} AND q3 + {margin}",
        )
        return aggregate(
            flagged,
            self.by,
            n="sum(n)",
            minimum="min(value)",
            **{name: f"max({name})" for name in ("q1", "mean", "median", "q3")},
            maximum="max(value)",
            whisker_low="min(if(inside, value, null))",
            whisker_high="max(if(inside, value, null))",
            n_outliers="sum(if(inside, 0, n))",
            **extra_aggs,
        )

    def mid_ranks(self) -> DataFrame:
        """Return each distinct value with the average rank of its tied rows."""
        return project(
            self.ordered.sums(n="n").rows,
            [*self.by, "value"],
            rank="n_upto - (n - 1) / 2",
        )


def _find_common_denominator(probabilities: Sequence[float]) -> int:
    """Return the least common denominator, which puts all quantile positions on a grid testable with one division."""
    denominator = math.lcm(
        *(
            Fraction(p).limit_denominator(_MAX_COMMON_DENOMINATOR).denominator
            for p in probabilities
        )
    )
    if denominator > _MAX_COMMON_DENOMINATOR or any(
        abs(p - round(p * denominator) / denominator) > 1e-15 for p in probabilities
    ):
        raise ValueError(
            f"Probabilities must be fractions with a common denominator up to {_MAX_COMMON_DENOMINATOR:,}."
        )
    return denominator


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float] = QUARTILES
) -> list[float | None]:
    """Return the exact quantiles of a column. Each is None if the column has no non-null values."""
    return (
        Distribution.of(df, column)
        .summary(probabilities)
        .select("quantiles")
        .first()
        .quantiles
    )


def find_outliers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows outside their group's IQR fences, with the group size ``n``, ``side`` and exceeded ``fence``."""
    value = quote(column)
    margin = f"{number(FENCE_IQR_MULTIPLIER)} * (quantiles[1] - quantiles[0])"
    quartiles = Distribution.of(df, column, by).summary([0.25, 0.75])
    fences = project(
        quartiles,
        [*by, "n"],
        _low=f"quantiles[0] - {margin}",
        _high=f"quantiles[1] + {margin}",
    )
    outliers = join_lookup(df, fences, by).where(
        f"greatest(_low - {value}, {value} - _high) > {number(10**-TIE_DECIMALS)}"
    )
    is_low = f"{value} < _low"
    return project(
        outliers,
        [*df.columns, "n"],
        side=f"if({is_low}, 'low', 'high')",
        fence=f"if({is_low}, _low, _high)",
    )
