"""Shared column expressions for operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    transform,
)

from foldwise.functions.sql import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: Column | str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(as_column(column).cast("string"), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in log2(n) passes, doubling the stride on each pass."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, add_shifted
        )

    return evaluate_once(numbers, scan)


def sha256(value: Column | str) -> Column:
    return sha2(as_column(value), 256)


def hex64(value: Column | str) -> Column:
    """Format the bits of a long as 16 lowercase hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))
