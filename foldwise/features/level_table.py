"""Sparse one-hot encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.functions.sql import aggregate, array, derive, project, quote_all
from foldwise.operators.joins import join_sized_lookup
from foldwise.operators.ordering import with_row_number
from foldwise.runtime import materialize_parquet

_BYTES_PER_LEVEL = 24


@dataclass(frozen=True)
class LevelTable:
    """Lookup table that maps each level of ``columns``, including null, to a sparse vector index.

    ``levels`` has one row (place, level, n, position) per column and level, where ``place`` is the column index.
    Positions are zero-based and ordered by column, then by level in byte order. The table is joined to the input, so
    levels are never pooled or collected to the driver.
    """

    columns: Sequence[str]
    levels: DataFrame
    sizes: Sequence[int]
    n_bytes: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> LevelTable:
        long_df = df.selectExpr(
            f"posexplode({_to_string_array_sql(columns)}) AS (place, level)"
        )
        counts_df = materialize_parquet(
            aggregate(long_df, ["place", "level"], n="count(*)")
        )
        levels_df = materialize_parquet(
            derive(
                with_row_number(counts_df, ["place", "level"]),
                position="int(position - 1)",
            )
        )
        size_sql = f"sum({_BYTES_PER_LEVEL} + coalesce(octet_length(level), 0))"
        stats_by_index = {
            row.place: row[1:]
            for row in aggregate(
                counts_df, ["place"], n="count(*)", size=size_sql
            ).collect()
        }
        column_stats = [
            stats_by_index.get(index, (0, 0)) for index in range(len(columns))
        ]
        return cls(
            list(columns),
            levels_df,
            [n for n, _ in column_stats],
            [size for _, size in column_stats],
        )

    def with_positions(self, df: DataFrame, output_col: str = "positions") -> DataFrame:
        """Add an array of each row's non-zero vector indices: one per column, or null for an unseen level."""
        result_df = derive(df, _levels=_to_string_array_sql(self.columns))
        position_cols = [f"_position{index}" for index in range(len(self.columns))]
        for index, position_col in enumerate(position_cols):
            lookup_df = project(
                self.levels.where(f"place = {index}"),
                [],
                _level="level",
                **{position_col: "position"},
            )
            result_df = join_sized_lookup(
                derive(result_df, _level=f"_levels[{index}]"),
                lookup_df,
                ["_level"],
                self.n_bytes[index],
            )
        return project(
            result_df,
            df.columns,
            **{output_col: f"cast({array(position_cols)} AS array<int>)"},
        )


def _to_string_array_sql(columns: Sequence[str]) -> str:
    return f"cast({array(f'string({column})' for column in quote_all(columns))} AS array<string>)"
