"""Numeric column expressions that return null instead of raising on invalid values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    expr,
    floor,
    lit,
    regexp_extract,
    replace,
    try_multiply,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from foldwise.functions.sql import as_column, derive, number, quote

# Scores equal to this many decimals are treated as ties, so floating-point error never affects a ranking.
TIE_DECIMALS = 9


def is_finite(*names: str) -> str:
    """Build a SQL predicate that checks whether all the named columns are finite."""
    return (
        " AND ".join(f"abs(double({quote(name)})) < double('inf')" for name in names)
        or "true"
    )


def non_finite_to_null(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return derive(
        df,
        {
            name: f"if({is_finite(name)}, {quote(name)}, null)"
            for name in _get_float_columns(df, columns)
        },
    )


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null, leaving infinite values unchanged."""
    return derive(
        df,
        {
            name: f"if(isnan({quote(name)}), null, {quote(name)})"
            for name in _get_float_columns(df, columns)
        },
    )


def _get_float_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    names = df.columns if columns is None else columns
    return [
        name
        for name in names
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    ]


def parse_number(column: Column | str) -> Column:
    """Parse the first number in a string, ignoring commas: '1,234.5 lb' gives 1234.5."""
    digits = regexp_extract(
        replace(as_column(column), lit(",")), r"-?[0-9]+(?:\.[0-9]+)?", 0
    )
    return digits.try_cast("double")


def parse_first_integer(column: Column | str) -> Column:
    """Parse the first sequence of digits in a string as a double: '250000-350000' gives 250000."""
    return regexp_extract(as_column(column), "[0-9]+", 0).try_cast("double")


def floor_to_multiple(column: Column | str, width: int) -> Column:
    """Round down to a multiple of ``width``, e.g. a year to its decade."""
    return try_multiply(floor(as_column(column) / width), lit(width))


def bin_upper_edge(column: Column | str, width: int, min_value: float | None) -> Column:
    """Return the upper edge of each value's right-closed bin. The first bin also includes ``min_value``."""
    edge = ceil(as_column(column) / width) * width
    first_edge = expr(f"(floor({number(min_value)} / {width}) + 1) * {width}")
    return when(edge > first_edge, edge).when(edge <= first_edge, first_edge)


def band(
    column: Column | str, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bucket values into labelled bins by inclusive upper bound. Values above all bounds get the last label."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError(
            "Give one label per upper limit and one for the values above them."
        )
    value = as_column(column)
    result = when(value.isNull(), None)
    for bound, label in zip(upper_bounds, labels):
        result = result.when(value <= bound, label)
    return result.otherwise(labels[-1])
