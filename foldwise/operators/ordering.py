"""Running totals, ranks and top-k queries that never sort a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise.functions.sql import (
    aggregate,
    as_column,
    derive,
    project,
    quote,
    quote_all,
)
from foldwise.runtime import materialize, get_rows_per_task, materialize_parquet

MAX_RANGES = 20_000
_RANGES_PER_TASK = 4
_GROUP = "_ordered_group"
_RANGE = "_ordered_range"


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table whose groups are range-partitioned by their sort order.

    A running aggregate combines a window within each range with the aggregate of all preceding ranges,
    so even a heavily skewed group is distributed across the cluster. ``order`` holds SQL sort keys.
    """

    table: DataFrame
    order: Sequence[str]
    single_range: bool

    @classmethod
    def by_value(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        max_group_rows: float = math.inf,
    ) -> RangePartitionedTable:
        """Materialize ``df`` and, if any group is large, bucket it by quantiles of the first (numeric) ``order`` column.

        Equal values fall in the same range, so aggregate duplicates into counts first. If an upper bound on the group
        size is known, passing it as ``max_group_rows`` can avoid the row count.
        """
        table = cls.by_range(df, by, order, "0").table
        rows_per_range = get_rows_per_task(df.sparkSession) / _RANGES_PER_TASK
        if max_group_rows <= rows_per_range:
            return cls(table, quote_all(order), single_range=True)
        table = materialize(table)
        n_ranges = min(math.ceil(table.count() / rows_per_range), MAX_RANGES)
        if n_ranges <= 1 or (
            by
            and table.groupBy(_GROUP)
            .count()
            .where(col("count") > rows_per_range)
            .isEmpty()
        ):
            return cls(table, quote_all(order), single_range=True)
        return cls(
            _bucket_by_quantiles(table.drop(_RANGE), order[0], n_ranges),
            quote_all(order),
            single_range=False,
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str], range_expr: str
    ) -> RangePartitionedTable:
        """Assign ranges with the SQL expression ``range_expr``, which must be non-decreasing in the sort order."""
        group = f"struct({', '.join(quote_all(by))})" if by else "0"
        return cls(
            derive(df, {_GROUP: group, _RANGE: range_expr}),
            quote_all(order),
            single_range=False,
        )

    @classmethod
    def by_rows(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        descending: Sequence[str] = (),
    ) -> RangePartitionedTable:
        """Range-partition ``df`` on all sort columns and materialize it. This also splits ties on the first column."""
        keys = [
            as_column(name).desc() if name in descending else as_column(name)
            for name in (*by, *order)
        ]
        table = materialize_parquet(
            cls.by_range(
                df.repartitionByRange(*keys), by, order, "spark_partition_id()"
            ).table
        )
        return cls(
            table,
            [quote(name) + " DESC" * (name in descending) for name in order],
            single_range=False,
        )

    @property
    def rows(self) -> DataFrame:
        return self.table.drop(_GROUP, _RANGE)

    def sums(self, **values: str) -> RangePartitionedTable:
        """For each named SQL expression, add its inclusive running sum ``<name>_upto`` and group total ``<name>_total``."""
        return self._running("sum", "{} + coalesce({}, 0)", values)

    def maxima(self, **values: str) -> RangePartitionedTable:
        """Like ``sums``, but add the running maximum and the group maximum."""
        return self._running("max", "greatest({}, {})", values)

    def _running(
        self, agg_function: str, combine_template: str, values: dict[str, str]
    ) -> RangePartitionedTable:
        range_window = (
            f"PARTITION BY {_GROUP}, {_RANGE} ORDER BY {', '.join(self.order)}"
        )

        def build_window_sql(value: str, window: str, frame_end: str) -> str:
            return f"{agg_function}({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

        cumulative = {
            f"{name}_upto": build_window_sql(value, range_window, "CURRENT ROW")
            for name, value in values.items()
        }
        if self.single_range:
            totals = {
                f"{name}_total": build_window_sql(
                    value, range_window, "UNBOUNDED FOLLOWING"
                )
                for name, value in values.items()
            }
            return replace(self, table=derive(self.table, cumulative | totals))

        group_window = f"PARTITION BY {_GROUP} ORDER BY {_RANGE}"
        per_range = aggregate(
            self.table,
            [_GROUP, _RANGE],
            **{n: f"{agg_function}({v})" for n, v in values.items()},
        )
        offsets = project(
            per_range,
            [_GROUP, _RANGE],
            **{
                f"{name}_upto": build_window_sql(name, group_window, "1 PRECEDING")
                for name in values
            },
            **{
                f"{name}_total": build_window_sql(
                    name, group_window, "UNBOUNDED FOLLOWING"
                )
                for name in values
            },
        )
        running = {
            name: combine_template.format(expr, name)
            for name, expr in cumulative.items()
        }
        return replace(
            self,
            table=derive(self.table.join(offsets, [_GROUP, _RANGE], "left"), running),
        )


def _bucket_by_quantiles(table: DataFrame, column: str, n_ranges: int) -> DataFrame:
    keyed = derive(
        table,
        _cut=f"nanvl(coalesce(double({quote(column)}), double('-inf')), double('inf')) + 0D",
    )
    boundaries = keyed.approxQuantile(
        "_cut", [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    return (
        Bucketizer(splits=splits, inputCol="_cut", outputCol=_RANGE)
        .transform(keyed)
        .drop("_cut")
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
    descending: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, sorting by the ``order`` columns (ascending unless in ``descending``)."""
    numbered = (
        RangePartitionedTable.by_rows(df, by, order, descending).sums(_row="1").rows
    )
    return project(numbered, df.columns, **{name: "_row_upto"})


def filter_by_position(
    df: DataFrame, first: int, last: int | None = None, position: str = "position"
) -> DataFrame:
    """Return the rows at one position or in an inclusive range. Out-of-range positions match no rows."""
    return df.where(as_column(position).between(first, first if last is None else last))


def top_with_ties(
    df: DataFrame, score: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the ``k`` highest non-null values of a SQL expression, including ties with the k-th."""
    scored = derive(df, _score=score).where("_score IS NOT NULL")
    if by:
        return top_per_group(scored, "_score DESC", k, by).drop("_score")
    return scored.where(
        as_column("_score") >= get_kth_highest(scored, "_score", k).scalar()
    ).drop("_score")


def top_per_group(df: DataFrame, order: str, k: int, by: Sequence[str]) -> DataFrame:
    """Return the rows of each group with rank at most ``k`` under a SQL sort order.

    For small k, Spark limits each input partition to its local top k before the shuffle. For larger k it would sort
    the whole group in one task, so the group is first salted into buckets that are each reduced to their top k.
    """

    def filter_top_k(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        ranked = derive(
            rows, _rank=f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
        )
        return ranked.where(f"_rank <= {k}").drop("_rank")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        n_buckets = max(get_rows_per_task(df.sparkSession) // k, 2)
        df = filter_top_k(
            df,
            [
                *quote_all(by),
                f"pmod(xxhash64({', '.join(quote_all(df.columns))}), {n_buckets})",
            ],
        )
    return filter_top_k(df, quote_all(by))


def get_kth_highest(df: DataFrame, score: str, k: int) -> DataFrame:
    """Return a 1x1 DataFrame with the k-th highest value of a SQL expression, or the minimum if there are fewer than k."""
    top_k = sort_rows(project(df, [], score=score), "score DESC").limit(k)
    return aggregate(top_k, score="min(score)")


def sort_rows(df: DataFrame, *order: str) -> DataFrame:
    """Sort by SQL expressions such as 'abs(estimate) DESC', with nulls last in either direction."""
    keys = []
    for expression in order:
        column = F.expr(expression.removesuffix(" DESC"))
        keys.append(
            column.desc_nulls_last()
            if expression.endswith(" DESC")
            else column.asc_nulls_last()
        )
    return df.orderBy(*keys)
