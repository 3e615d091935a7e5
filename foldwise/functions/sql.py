"""Helpers for building SQL expression strings.

Operators that touch many columns build their expressions as strings: Spark parses a whole
expression in one call, whereas every ``Column`` method is a separate round trip to the JVM.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[\w ().,:+<>-]*", re.ASCII)


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` from either an existing expression or an exact column name."""
    return expr(quote(column)) if isinstance(column, str) else column


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def to_sql_literal(value: Any, data_type: str) -> str:
    """Convert a JSON-serializable value to an expression that Catalyst constant-folds into a single literal."""
    # JSON-escape single quotes, which would end the SQL string, and dollar signs, which could trigger substitution.
    escaped_json = re.sub(
        "['$]", lambda match: f"\\u{ord(match[0]):04x}", json.dumps([value])
    )
    return f"from_json(r'{escaped_json}', 'array<{data_type}>')[0]"


def text(value: str | None) -> str:
    """Build a SQL string literal."""
    return (
        f"'{value}'"
        if value is not None and _PLAIN_TEXT.fullmatch(value)
        else to_sql_literal(value, "string")
    )


def number(value: float | None) -> str:
    """Build a full-precision SQL double literal, or null if ``value`` is None or not finite."""
    return (
        f"({float(value)!r}D)"
        if value is not None and math.isfinite(value)
        else "double(null)"
    )


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def explode_structs(structs: Iterable[str]) -> str:
    """Build a SQL generator expression that explodes each row into one row per struct."""
    return f"inline({array(structs)})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        sql if sql == quote(name) else f"{sql} AS {quote(name)}"
        for name, sql in expressions.items()
    ]


def derive(
    df: DataFrame, expressions: Mapping[str, str] | None = None, /, **more: str
) -> DataFrame:
    """Add or replace columns in a single projection."""
    column_exprs = {**(expressions or {}), **more}
    if not column_exprs:
        return df
    if column_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *alias_expressions(column_exprs))
    return df.selectExpr(
        *alias_expressions({name: quote(name) for name in df.columns} | column_exprs)
    )


def project(df: DataFrame, keep: Iterable[str], /, **expressions: str) -> DataFrame:
    """Select the ``keep`` columns and add the given expressions."""
    return df.selectExpr(*quote_all(keep), *alias_expressions(expressions))


def aggregate(
    df: DataFrame, by: Iterable[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by the ``by`` columns and compute the given aggregate expressions."""
    return df.groupBy(*map(expr, quote_all(by))).agg(
        *map(expr, alias_expressions(expressions))
    )
