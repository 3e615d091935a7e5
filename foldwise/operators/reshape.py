"""Reshape DataFrames between wide, long and nested formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from foldwise.functions.sql import (
    aggregate,
    to_sql_literal,
    derive,
    project,
    quote,
    quote_all,
    explode_structs,
    struct,
    text,
)
from foldwise.runtime import collect_bounded
from foldwise.sources.tables import create_local_table

MAX_AXIS_LENGTH = 100_000
MAX_WIDE_COLUMNS = 10_000
_COPIES_PER_CHUNK = 10_000


def union_tables(
    tables: Iterable[DataFrame] | Mapping[str, DataFrame], label: str = "model"
) -> DataFrame:
    """Union tables by column name, with nulls for missing columns. A mapping's keys are added as the column ``label``."""
    if isinstance(tables, Mapping):
        tables = [
            table.selectExpr(f"{text(name)} AS {quote(label)}", "*")
            for name, table in tables.items()
        ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
    as_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into one row per input row and column, keeping nulls."""
    entries = (
        struct(**{name: text(column), value: f"cast({quote(column)} AS {as_type})"})
        for column in columns
    )
    return df.selectExpr(*quote_all(id_columns), explode_structs(entries))


def collect_axis_values(
    df: DataFrame, column: str, limit: int = MAX_AXIS_LENGTH
) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as years or classes."""
    distinct = project(df, [column]).where(f"{quote(column)} IS NOT NULL").distinct()
    return sorted(
        row[0]
        for row in collect_bounded(distinct, f"different values of {column}", limit)
    )


def to_wide(
    df: DataFrame,
    by: Sequence[str],
    name: str,
    value: str,
    levels: Sequence[str] | None = None,
    fill: str = "null",
) -> DataFrame:
    """Pivot to one column per level of ``name``. Only absent entries get the SQL value ``fill``; duplicates raise."""
    if levels is None:
        levels = collect_axis_values(
            project(df, [], level=f"string({quote(name)})"), "level", MAX_WIDE_COLUMNS
        )
    pivot_exprs = {}
    for level in levels:
        is_level = f"string({quote(name)}) = {text(level)}"
        pivot_exprs[level] = (
            f"CASE count_if({is_level}) WHEN 0 THEN {fill} WHEN 1 THEN max(if({is_level}, {quote(value)}, null)) "
            f"ELSE raise_error({text(f'More than one value for a cell of {level}')}) END"
        )
    return aggregate(df, by, **pivot_exprs)


def nest_along_axis(
    df: DataFrame,
    by: Sequence[str],
    axis: str,
    steps: Sequence,
    value: str,
    fill: str = "null",
    name: str = "series",
) -> DataFrame:
    """Collect each group into a dense array of (axis, value) structs with one element for each of ``steps``.

    The input must have at most one row per group and step, so group size is bounded by the number of ``steps``.
    """
    entry = struct(step=quote(axis), value=quote(value))
    value_maps = aggregate(
        df,
        by,
        _known=f"map_from_entries(collect_list(if({quote(axis)} IS NULL, null, {entry})))",
    )
    element = struct(
        **{axis: "step", value: f"coalesce(try_element_at(_known, step), {fill})"}
    )
    all_steps = to_sql_literal(list(steps), f"array<{dict(df.dtypes)[axis]}>")
    return project(
        value_maps, by, **{name: f"transform({all_steps}, step -> {element})"}
    )


def unnest(df: DataFrame, name: str = "series") -> DataFrame:
    """Explode an array of structs into rows."""
    return df.selectExpr(
        *quote_all(column for column in df.columns if column != name),
        f"inline({quote(name)})",
    )


def fill_missing_steps(
    df: DataFrame,
    by: Sequence[str],
    axis: str,
    steps: Sequence,
    value: str,
    fill: str = "0",
) -> DataFrame:
    """Return one row per group for each of ``steps``, using ``fill`` for missing values."""
    return unnest(
        nest_along_axis(df, by, axis, steps, value, fill, "_series"), "_series"
    )


def repeat_rows(df: DataFrame, count_column: str, name: str = "copy") -> DataFrame:
    """Replicate each row the number of times given in ``count_column``, numbering the copies from 0.

    Copies are split into chunks that are shuffled before being exploded, so a row can have any number of copies.
    """
    count = quote(count_column)
    chunks = derive(
        df.where(f"{count} > 0"),
        _run=f"explode(sequence(0L, {count} - 1, {_COPIES_PER_CHUNK}L))",
    )
    copy_index = (
        f"explode(sequence(_run, least(_run + {_COPIES_PER_CHUNK}, {count}) - 1))"
    )
    return derive(
        chunks.repartition(xxhash64(*quote_all(chunks.columns))), {name: copy_index}
    ).drop("_run")


def counts_to_weighted_cases(
    counts: DataFrame, key: str, successes: str, failures: str
) -> DataFrame:
    """Split each row of success and failure counts into two rows with ``success``, weight ``cases`` and ``case_key``."""
    count_columns = {"true": successes, "false": failures}
    rows = counts.selectExpr(
        "*",
        explode_structs(
            struct(success=outcome, cases=quote(name))
            for outcome, name in count_columns.items()
        ),
    )
    return derive(rows, case_key=f"concat_ws(':', success, {quote(key)})")


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a deterministic surrogate key derived from the row's values. Duplicate rows are kept and get distinct keys."""
    copies = repeat_rows(
        aggregate(df, df.columns, _copies="count(*)"), "_copies", "_copy"
    )
    row_hash = f"md5(to_json(struct({', '.join(quote_all(df.columns))})))"
    return project(copies, df.columns, **{name: f"concat({row_hash}, '-', _copy)"})


def build_scenario_grid(
    spark: SparkSession, schema: str, *values: Iterable
) -> DataFrame:
    """Build the Cartesian product of a few values per column, as rows for a fitted model to score."""
    return create_local_table(
        spark, product(*(dict.fromkeys(column) for column in values)), schema
    )
