"""Null-safe joins and a lookup join that handles key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, DataType, DatetimeType, NumericType, StructType

from foldwise.functions.sql import aggregate, derive, quote, quote_all
from foldwise.runtime import get_broadcast_threshold, materialize, get_rows_per_task

MAX_HOT_KEYS = 100_000
STREAM_SALT_BUCKETS = 8


def join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "left",
    suffix: str = "_right",
) -> DataFrame:
    """Perform a null-safe 'left', 'inner', 'semi' or 'anti' equi-join.

    Without ``on``, all shared columns are join keys. Shared non-key columns of ``right`` are renamed with ``suffix``.
    Spark chooses the join strategy from runtime size statistics.
    """
    keys = (
        [name for name in left.columns if name in right.columns]
        if on is None
        else list(on)
    )
    if not keys:
        raise ValueError("A join needs at least one key column.")
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"Unknown kind of join: {how}")
    right_keys = {name: f"_right_key_{position}" for position, name in enumerate(keys)}
    renames = {
        name: name + suffix for name in right.columns if name in left.columns
    } | right_keys
    condition = " AND ".join(
        f"{quote(name)} <=> {alias}" for name, alias in right_keys.items()
    )
    renamed = right.toDF(*(renames.get(name, name) for name in right.columns))
    return left.join(renamed, expr(condition), how).drop(*right_keys.values())


def join_group_values(
    df: DataFrame, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join a table with one row per group. If ``by`` is empty, add its single row's columns to every row."""
    if by:
        return join(df, per_group, by)
    with_struct = df.withColumn("_attached", per_group.selectExpr("struct(*)").scalar())
    return with_struct.select("*", "_attached.*").drop("_attached")


def join_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, handling key skew in ``df``.

    The lookup table is broadcast if its estimated size is small enough. Otherwise, keys that exceed the per-task row
    limit are salted, and only their lookup rows are replicated. A stream cannot be counted in advance, so all of its
    keys are salted into a fixed number of buckets.
    """
    if not on:
        return join_group_values(df, lookup, on)
    lookup = materialize(lookup)
    return join_sized_lookup(df, lookup, on, estimate_table_bytes(lookup))


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the size of a table in bytes in one pass. Return 0 if it is empty."""
    row_bytes = " + ".join(
        _estimate_bytes_sql(quote(field.name), field.dataType) for field in table.schema
    )
    return aggregate(table, size=f"coalesce(sum({row_bytes}), 0)").first().size


def join_sized_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], n_bytes: int
) -> DataFrame:
    """Like ``join_lookup``, for a lookup table whose size is known to be at most ``n_bytes``."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    if n_bytes <= get_broadcast_threshold(df.sparkSession):
        return join(df, broadcast(lookup), on)
    if df.isStreaming:
        return _join_with_salt(df, lookup, on, str(STREAM_SALT_BUCKETS))
    bucket_counts = aggregate(
        df, on, _slices=f"int(ceil(count(*) / {rows_per_task}))"
    ).where("_slices > 1")
    # Any key outside the top MAX_HOT_KEYS holds a tiny share of the rows, so it is joined unsalted.
    hot_keys = broadcast(
        materialize(bucket_counts.orderBy(desc("_slices")).limit(MAX_HOT_KEYS))
    )
    return _join_with_salt(
        join(df, hot_keys, on), join(lookup, hot_keys, on), on, "coalesce(_slices, 1)"
    )


def _join_with_salt(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], n_buckets_sql: str
) -> DataFrame:
    """Salt each key into ``n_buckets_sql`` buckets and join, replicating the key's lookup row for every bucket.

    The salt is a hash of the row's values and its input partition ID, so duplicate rows are spread out too.
    """
    hash_inputs = [
        *quote_all(name for name, data_type in df.dtypes if "map<" not in data_type),
        "spark_partition_id()",
    ]
    salted = derive(
        df, _slice=f"int(pmod(xxhash64({', '.join(hash_inputs)}), {n_buckets_sql}))"
    ).drop("_slices")
    replicated = derive(
        lookup, _slice=f"explode(sequence(0, {n_buckets_sql} - 1))"
    ).drop("_slices")
    return join(salted, replicated, [*on, "_slice"]).drop("_slice")


def _estimate_bytes_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _estimate_bytes_sql(f"{value}.{quote(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _estimate_bytes_sql("_item", data_type.elementType)
        return f"8 + coalesce(aggregate({value}, 0L, (_sum, _item) -> _sum + {item_bytes}), 0)"
    return (
        "8"
        if isinstance(data_type, (NumericType, DatetimeType))
        else f"8 + coalesce(octet_length(string({value})), 0)"
    )
