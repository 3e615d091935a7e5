"""Column selection by type, name or position."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from foldwise.functions.strings import clean_names

_TYPES_BY_KIND = {
    "numeric": (NumericType,),
    "text": (StringType,),
    "flag": (BooleanType,),
    "timestamp": (TimestampType, TimestampNTZType),
    "date": (DateType,),
}


def get_column_kind(df: DataFrame, name: str) -> str:
    """Classify a column's data type as 'numeric', 'text', 'flag', 'timestamp', 'date' or 'other'."""
    data_type = df.schema[name].dataType
    return next(
        (
            kind
            for kind, types in _TYPES_BY_KIND.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


@dataclass(frozen=True)
class ColumnSelector:
    """A column selection rule. It is resolved lazily, so it also matches columns added by earlier steps."""

    kinds: Sequence[str] = ()
    prefix: str = ""
    suffix: str = ""
    excluded: Sequence[str] = ()

    def but(self, *names: str) -> ColumnSelector:
        return replace(self, excluded=(*self.excluded, *names))

    def of(self, df: DataFrame, among: Sequence[str] | None = None) -> list[str]:
        return [
            name
            for name in (df.columns if among is None else among)
            if name.startswith(self.prefix)
            and name.endswith(self.suffix)
            and name not in self.excluded
            and (not self.kinds or get_column_kind(df, name) in self.kinds)
        ]


ALL = ColumnSelector()
NUMERIC = ColumnSelector(("numeric",))
TEXT = ColumnSelector(("text",))
NUMBERS_AND_FLAGS = ColumnSelector(("numeric", "flag"))

Columns = ColumnSelector | Sequence[str]


def resolve_columns(
    df: DataFrame, columns: Columns, among: Sequence[str] | None = None
) -> list[str]:
    """Resolve a selector, a list or a single name to column names. Raise ``ValueError`` for unknown columns."""
    if isinstance(columns, ColumnSelector):
        return columns.of(df, among)
    names = [columns] if isinstance(columns, str) else list(columns)
    unknown = [name for name in names if name not in df.columns]
    if unknown:
        raise ValueError(f"Unknown columns: {', '.join(unknown)}")
    return names


def get_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    types = dict(df.dtypes)
    return {name: types[name] for name in resolve_columns(df, columns)}


def get_column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last`` inclusive, in schema order."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to unique snake_case names."""
    return df.toDF(*clean_names(df.columns))
