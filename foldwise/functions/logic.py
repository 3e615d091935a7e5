"""Conditional and recoding expressions with explicit null handling."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from foldwise.functions.sql import as_column


def if_else(condition: Column, true_value: Any, false_value: Any) -> Column:
    """Choose between two values, returning null when the condition is null."""
    return when(condition, true_value).when(~condition, false_value)


def is_in(column: Column | str, values: Collection) -> Column:
    """Test membership in ``values``, returning false instead of null."""
    return coalesce(as_column(column).isin(*values), lit(False))


def merge_levels(
    column: Column | str, level_groups: Mapping[str, Collection]
) -> Column:
    """Replace each listed value with its group name and cast all other values to string."""
    value = as_column(column)
    result = when(value.isNull(), None)
    for name, members in level_groups.items():
        result = result.when(value.isin(*members), name)
    return result.otherwise(value.cast("string"))


def recode(column: Column | str, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``; unmapped values become null."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map, as_column(column))


def ordinal_encode(column: Column | str, levels: Sequence) -> Column:
    """Encode each value as its 1-based position in ``levels``; unknown values become null."""
    return recode(
        column, {level: position for position, level in enumerate(levels, start=1)}
    )
