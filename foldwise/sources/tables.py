"""Batch and streaming table readers, and schema validation."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.dates import midnight
from foldwise.functions.sql import as_column


class SchemaError(ValueError):
    """Raised when a table lacks the columns or types that a job or model requires."""


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required_schema: StructType | str | None = None,
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``, optionally validating required columns."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    if required_schema is not None:
        require_columns(df, required_schema, name)
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source rejects a path to a single file, but accepts a glob that matches a file or a directory.
    escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", get_table_path(data_dir, name))
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def filter_trailing_years(
    df: DataFrame, column: str, run_date: date, years: int
) -> DataFrame:
    """Keep rows after midnight ``years`` years before ``run_date``. The plain comparison allows predicate pushdown."""
    return df.where(as_column(column) > midnight(run_date, years))


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(
    df: DataFrame, required_schema: StructType | str, table_name: str
) -> None:
    """Raise a ``SchemaError`` listing every required column that is missing or has the wrong type."""
    actual_types, errors = dict(df.dtypes), []
    for field in as_schema(required_schema):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values via Arrow, converting NaN to null."""
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), schema
    )
