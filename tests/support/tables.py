"""Helpers for comparing tables and for reading input tables without Spark."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def read_input(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(row[field.name])
            for field in table.schema
            if field.type.id not in inexact_type_ids
        ]
        rounded_floats = [
            f"{row[field.name] + 0.0:.6e}"
            for field in table.schema
            if isinstance(row[field.name], float)
        ]
        return exact_values, [value is None for value in row.values()], rounded_floats

    inexact_type_ids = (pa.float64().id, pa.list_(pa.null()).id)
    return sorted(table.to_pylist(), key=sort_key)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(
            _is_close(a[key], b[key], tolerance) for key in a
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return a == b


def create_df(spark, columns: dict | pd.DataFrame):
    """Create a Spark DataFrame from columns of values. NaN is preserved and None becomes null."""
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(list(values)) for name, values in dict(columns).items()}
        )
    )


def collect_pandas(df, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def collect_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
