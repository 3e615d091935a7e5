"""Exact-size samples, splits, folds and bootstraps, determined only by a seed and the row keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foldwise.functions.randomness import (
    DEFAULT_SEED,
    fast_hash,
    keyed_digest,
    keyed_hash,
)
from foldwise.functions.sql import (
    aggregate,
    array,
    to_sql_literal,
    derive,
    number,
    project,
    quote,
    quote_all,
)
from foldwise.operators.columns import get_column_kind
from foldwise.operators.joins import join
from foldwise.operators.ordering import RangePartitionedTable
from foldwise.operators.quantiles import quantiles
from foldwise.operators.reshape import unnest
from foldwise.runtime import (
    collect_bounded,
    materialize,
    materialize_with_min_partitions,
    get_rows_per_task,
    get_shuffle_partitions,
)

_BUCKETS_PER_PARTITION = 8
_MIN_BUCKET_BITS = 10


def with_shuffled_rank(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    seed: int,
    salt: str,
    portable: bool = False,
) -> DataFrame:
    """Add ``_rank``, each row's zero-based position in its group by seeded key hash, and the group's ``_size``.

    Hashes are uniform, so their prefixes split even the largest group into balanced buckets without scanning the
    data. With ``portable``, use a slower hash that is also available in other engines.
    """
    bucket_bits = (
        get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION
    ).bit_length()
    if portable:
        hash_expr = keyed_digest(seed, salt, *quote_all(key))
        bucket_expr = f"left(_hash, {math.ceil(bucket_bits / 4)})"
    else:
        hash_expr = fast_hash(seed, salt, *quote_all(key))
        bucket_expr = f"_hash >> {64 - bucket_bits}"
    return _with_rank_and_size(
        RangePartitionedTable.by_range(
            derive(df, _hash=hash_expr), by, ["_hash", *key], bucket_expr
        ),
        df.columns,
    )


def _with_rank_and_size(
    table: RangePartitionedTable, columns: Sequence[str]
) -> DataFrame:
    return project(
        table.sums(_row="1").rows, columns, _rank="_row_upto - 1", _size="_row_total"
    )


def rank_cutoff_condition(fraction: float) -> str:
    """Return a SQL predicate that selects the first ``fraction`` of each group by shuffled rank.

    The fraction is a decimal literal because 0.29 * 100 is less than 29 in binary floating point.
    """
    return f"_rank < floor({fraction:.12f}BD * _size)"


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, numbered by ``draw``.

    A smaller sample is a prefix of a larger one.
    """
    if size > get_rows_per_task(df.sparkSession):
        sampled_df = with_shuffled_rank(
            df, [key], [], seed, "sample", portable=True
        ).where(f"_rank < {size}")
        return project(sampled_df, df.columns, draw="_rank + 1")
    sampled_df = (
        derive(df, _hash=keyed_digest(seed, "sample", quote(key)))
        .orderBy("_hash", quote(key))
        .limit(size)
    )
    return project(
        sampled_df,
        df.columns,
        draw=f"bigint(row_number() OVER (ORDER BY _hash, {quote(key)}))",
    )


def with_quartile(df: DataFrame, column: str, name: str = "stratum") -> DataFrame:
    """Add a stratum from 1 to 4 for a numeric column: one plus the number of its quartiles strictly below the value."""
    indicators = (
        f"int({quote(column)} > {number(quartile)})"
        for quartile in quantiles(df, column)
    )
    return derive(df, {name: " + ".join(["1", *indicators])})


def with_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str] = (),
    train_share: float = 0.75,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: 'train' for exactly floor(train_share * n) random rows of each stratum, else 'test'."""
    ranked_df = with_shuffled_rank(df, [key], strata, seed, "split", portable=True)
    return project(
        ranked_df,
        df.columns,
        split=f"if({rank_cutoff_condition(train_share)}, 'train', 'test')",
    )


def with_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    name: str = "fold",
) -> DataFrame:
    """Add a fold from 1 to ``n_folds``, round-robin by shuffled rank. Per stratum, fold sizes differ by at most one."""
    ranked_df = with_shuffled_rank(df, [key], strata, seed, "fold", portable=True)
    return project(ranked_df, df.columns, **{name: f"int(_rank % {n_folds}) + 1"})


def with_split_and_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    strata: Sequence[str] = (),
    train_share: float = 0.75,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``, and a ``fold`` that is null for test rows."""
    split_df = materialize(with_split(df, key, strata, train_share, seed))
    return derive(
        with_folds(split_df, key, n_folds, [*strata, "split"], seed),
        fold="if(split = 'train', fold, null)",
    )


def compute_bootstrap_counts(
    df: DataFrame,
    key: str,
    n_resamples: int,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per ``resample`` and input row, with its bootstrap count in ``times_drawn``.

    Each stratum is resampled with replacement to its original size. Rows are ranked by key if it is numeric, otherwise
    by key hash, and each draw hashes to one of those ranks. Every row is materialized once with an array of its
    counts, so the result is cheap to reuse.
    """
    if get_column_kind(df, key) == "numeric":
        ranked_df = _with_rank_and_size(
            RangePartitionedTable.by_value(df, strata, [key]), df.columns
        )
    else:
        ranked_df = with_shuffled_rank(df, [key], strata, seed, "order")
    ranked_df = materialize_with_min_partitions(ranked_df)
    join_keys = [*strata, "_rank"]
    exploded_df = project(
        ranked_df,
        [*join_keys, "_size"],
        resample=f"explode(sequence(1, {n_resamples}))",
    )
    hash_expr = keyed_hash(seed, "boot", "resample", *quote_all(strata), "_rank")
    draws_df = project(
        exploded_df, ["resample", *strata], _rank=f"{hash_expr} % _size"
    ).repartition("_rank")
    counts_df = aggregate(
        draws_df,
        join_keys,
        _drawn=array(
            f"int(sum(int(resample = {r})))" for r in range(1, n_resamples + 1)
        ),
    )
    joined_df = materialize_with_min_partitions(
        project(
            join(ranked_df, counts_df.hint("merge"), join_keys), [*df.columns, "_drawn"]
        )
    )
    resamples_df = joined_df.selectExpr(
        "*",
        f"posexplode(coalesce(_drawn, array_repeat(0, {n_resamples}))) AS (_place, _times)",
    )
    return resamples_df.selectExpr(
        "_place + 1 AS resample", *quote_all(df.columns), "_times AS times_drawn"
    )


def build_downsample_condition(
    df: DataFrame,
    key: str,
    label: str,
    by: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> str:
    """Return a SQL predicate that randomly downsamples every class to the exact size of its group's smallest class.

    Hashes are counted per bucket, and only the bucket containing each class's cutoff hash is sorted. The full input
    rows are never shuffled.
    """
    hash_expr = fast_hash(seed, "balance", *quote_all([*by, key]))
    bucket_bits = max(
        (get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION).bit_length(),
        _MIN_BUCKET_BITS,
    )
    hashes_df = derive(
        project(df, [*by, label], _hash=hash_expr),
        _range=f"_hash >> {64 - bucket_bits}",
    )
    bucket_counts_df = materialize(
        aggregate(hashes_df, [*by, label, "_range"], _n="count(*)")
    )
    class_sizes_df = aggregate(bucket_counts_df, [*by, label], _n="sum(_n)")
    quotas_df = unnest(
        aggregate(
            class_sizes_df,
            by,
            _quota="min(_n)",
            _all=f"collect_list(struct({quote(label)}))",
        ),
        "_all",
    )
    partition_clause = f"PARTITION BY {', '.join(quote_all([*by, label]))}"
    buckets_df = derive(
        join(bucket_counts_df, quotas_df),
        _room=f"_quota + _n - sum(_n) OVER ({partition_clause} ORDER BY _range)",
    )
    cutoff_buckets_df = broadcast(buckets_df.where("_room BETWEEN 1 AND _n"))
    ranked_df = derive(
        join(hashes_df, cutoff_buckets_df, how="inner"),
        _rank=f"row_number() OVER ({partition_clause} ORDER BY _hash)",
    )
    class_id_expr = (
        "xxhash64("
        + ", ".join(f"{column}, {column} IS NULL" for column in quote_all([*by, label]))
        + ")"
    )
    cutoffs = collect_bounded(
        project(
            ranked_df.where("_rank = _room"), [], place=class_id_expr, draw="_hash"
        ),
        "classes",
    )
    class_ids = to_sql_literal([cutoff.place for cutoff in cutoffs], "array<bigint>")
    cutoff_hashes = to_sql_literal([cutoff.draw for cutoff in cutoffs], "array<bigint>")
    return f"{hash_expr} <= get({cutoff_hashes}, int(array_position({class_ids}, {class_id_expr})) - 1)"
