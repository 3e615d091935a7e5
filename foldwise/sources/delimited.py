"""CSV I/O with headers that round-trips arbitrary text and full numeric precision, using NA for missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.functions.numbers import nan_to_null
from foldwise.functions.sql import array, derive, quote, quote_all, struct, text
from foldwise.sources.tables import SchemaError, as_schema, create_local_table
from foldwise.sources.versions import create_writer_with_marker

NULL_MARKER = "NA"
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header. Nulls, NaN and empty strings are written as NA."""
    create_writer_with_marker(nan_to_null(df)).options(
        **_CSV_OPTIONS, lineSep="\n"
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sampling_ratio: float = 1.0,
    line_end: str | None = "\n",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header, treating empty fields and NA as null.

    With a ``schema``, a header mismatch raises immediately and a value of the wrong type fails the query.
    Without one, types are inferred from ``sampling_ratio`` of the rows. Pass ``line_end=None`` for files
    with unknown line endings; this also normalises line breaks inside quoted fields.
    Multiline records make a file unsplittable. If there are none, pass ``multiline=False`` to read splits in parallel.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    if line_end:
        reader = reader.option("lineSep", line_end)
    if schema is None:
        return reader.csv(path, inferSchema=True, samplingRatio=sampling_ratio)
    schema = as_schema(schema)
    header = reader.csv(path).columns
    if header != schema.names:
        raise SchemaError(
            f"{path}: the header is {header}, but {schema.names} was declared"
        )
    return reader.schema(schema).csv(path)


def replace_line_breaks(df: DataFrame) -> DataFrame:
    """Replace each carriage return and line feed in string columns with a space, so each record fits on one line."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return derive(
        df,
        {
            name: f"translate({quote(name)}, {text('\r\n')}, '  ')"
            for name in string_columns
        },
    )


def parse_numeric_columns(
    raw_df: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Cast string columns to double, keeping every row. Values that are not finite decimal numbers become null.

    ``problems`` lists the parse errors in column order, each with its ``column_name``, ``raw_text`` and full ``record``.
    """

    def build_parse_expr(column: str) -> str:
        cast_expr = f"try_cast({column} AS double)"
        return f"if({column} RLIKE {text(DECIMAL_PATTERN)} AND abs({cast_expr}) < double('inf'), {cast_expr}, null)"

    def build_error_expr(name: str) -> str:
        error_struct = struct(
            column_name=text(name),
            raw_text=quote(name),
            record=f"struct({', '.join(quote_all(raw_df.columns))})",
        )
        return f"if({quote(name)} IS NOT NULL AND {build_parse_expr(quote(name))} IS NULL, {error_struct}, null)"

    errors_expr = f"array_compact({array(build_error_expr(name) for name in raw_df.columns if name in numeric_columns)})"
    return derive(
        raw_df,
        {name: build_parse_expr(quote(name)) for name in numeric_columns},
        problems=errors_expr,
    )


def find_type_mismatches(declared_df: DataFrame, inferred_df: DataFrame) -> DataFrame:
    """Return the columns whose inferred type differs from the declared type."""
    inferred_types = dict(inferred_df.dtypes)
    rows = [
        (name, data_type, inferred_types.get(name))
        for name, data_type in declared_df.dtypes
        if inferred_types.get(name) != data_type
    ]
    return create_local_table(
        declared_df.sparkSession,
        rows,
        "column_name string, declared string, inferred string",
    )
