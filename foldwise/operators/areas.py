"""Exact ROC AUC for large prediction sets, such as those produced by a grid search.

Scores are range-partitioned and shuffled as packed arrays rather than as rows. Each task counts the pairs within a
range, and cross-range pairs are derived from the per-range totals. Range boundaries come from a sample, which affects
only load balancing, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.functions.arrow import (
    rebatch_to_tables,
    group_indices_by_value,
    to_floats,
)
from foldwise.functions.compact import compress_arrays, narrow, restored
from foldwise.functions.randomness import DEFAULT_SEED
from foldwise.functions.sql import aggregate, derive, project, quote_all
from foldwise.operators.ordering import MAX_RANGES
from foldwise.runtime import get_parallelism, get_rows_per_task, ship_package

_SAMPLE_ROWS_PER_RANGE = 64
_ROWS_PER_CHUNK = 2**20
_SCORES_PER_PARTITION = 2**23
# Sort before summing so that groups with the same AUC values tie exactly, regardless of row order.
_ORDERED_MEAN = "try_divide(aggregate(sort_array(collect_list(_area)), 0D, (_sum, _one) -> _sum + _one), count(_area))"


def compute_packed_auc(
    df: DataFrame,
    truth: str,
    scores: Sequence[str],
    by: Sequence[str],
    weight: str | None,
    n_rows: int,
) -> DataFrame:
    """Compute ``roc_auc`` per group for a materialized DataFrame of roughly ``n_rows`` rows.

    The ``by`` columns must be non-negative integers. ``truth`` is the zero-based class index, and ``scores`` lists the
    scores in class order. With a single score, this matches ``metrics.roc_auc`` for class 0 against class 1; with more,
    it matches ``metrics.hand_till_auc``.
    """
    spark = df.sparkSession
    score_exprs = {f"_score{i}": f"double({score})" for i, score in enumerate(scores)}
    scores_df = project(
        df, by, _truth=f"int({truth})", _weight=f"bigint({weight or 1})", **score_exprs
    )
    n_ranges = min(
        max(math.ceil(n_rows / get_rows_per_task(spark)), get_parallelism(spark)),
        MAX_RANGES,
    )
    sample = (
        scores_df.select(*score_exprs)
        .sample(min(_SAMPLE_ROWS_PER_RANGE * n_ranges / n_rows, 1.0), DEFAULT_SEED)
        .toArrow()
    )
    cuts = [
        np.unique(np.sort(to_floats(column))[::_SAMPLE_ROWS_PER_RANGE])
        for column in sample.columns
    ]

    ship_package(spark)
    valid_df = scores_df.where("_truth IS NOT NULL AND _weight > 0")
    packed_df = valid_df.mapInArrow(
        partial(_pack_scores, by, cuts), "_class long, _range long, _cases binary"
    )
    n_partitions = max(
        math.ceil(n_rows * len(scores) / _SCORES_PER_PARTITION), get_parallelism(spark)
    )
    grouped = packed_df.repartition(n_partitions, "_class", "_range").groupBy(
        "_class", "_range"
    )
    long_columns = dict.fromkeys(
        ["_class", "_range", "_other", "_own", "_others"], "0L"
    )
    schema = project(df, by, **long_columns, _wins="0D").schema.toNullable()
    counts_df = grouped.applyInArrow(
        lambda table: _count_pairs(by, max(len(scores), 2), table), schema
    )

    pair_keys = [*by, "_class", "_other"]
    below_expr = f"sum(_others) OVER (PARTITION BY {', '.join(quote_all(pair_keys))} ORDER BY _range) - _others"
    auc_expr = "try_divide(sum(_wins + double(_own) * _below), double(sum(_own)) * sum(_others))"
    return aggregate(
        aggregate(derive(counts_df, _below=below_expr), pair_keys, _area=auc_expr),
        by,
        roc_auc=_ORDERED_MEAN,
    )


def _pack_scores(
    by: Sequence[str], cuts: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack scores by class and range, pre-aggregating duplicate rows so that frequent scores do not cause skew."""
    for table in rebatch_to_tables(_ROWS_PER_CHUNK, batches):
        for class_index, class_cuts in enumerate(cuts):
            group_keys = [*by, f"_score{class_index}", "_truth"]
            aggregated = table.group_by(group_keys, use_threads=False).aggregate(
                [("_weight", "sum")]
            )
            aggregated = aggregated.filter(
                ~np.isnan(to_floats(aggregated[f"_score{class_index}"]))
            )
            *groups, score, truth, weight = (
                aggregated[name].to_numpy() for name in [*group_keys, "_weight_sum"]
            )
            arrays = *groups, score, narrow(truth), narrow(weight)
            ranges = group_indices_by_value(class_cuts.searchsorted(score))
            if packed := {
                range_id: compress_arrays(*(arr.take(rows) for arr in arrays))
                for range_id, rows in ranges
            }:
                partition_keys = {
                    "_class": [class_index] * len(packed),
                    "_range": list(packed),
                }
                yield pa.record_batch(
                    {**partition_keys, "_cases": list(packed.values())}
                )


def _count_pairs(by: Sequence[str], n_classes: int, packed: pa.Table) -> pa.Table:
    """Compute class totals and concordant pair counts per group and negative class. Ties count as half a pair."""
    class_index = packed["_class"][0].as_py()
    range_id = packed["_range"][0].as_py()
    arrays = *groups, score, _, _ = [
        np.hstack(chunks)
        for chunks in zip(*map(restored, packed["_cases"].to_pylist()))
    ]
    order = np.argsort(score)
    for column in groups:
        order = order.take(np.argsort(narrow(column).take(order), kind="stable"))
    *groups, score, truth, weight = (arr.take(order) for arr in arrays)
    is_group_start = np.arange(len(order)) == 0
    for column in groups:
        is_group_start[1:] |= column[1:] != column[:-1]
    score_starts = np.flatnonzero(
        is_group_start | np.append(True, score[1:] != score[:-1])
    )
    group_starts = np.flatnonzero(is_group_start.take(score_starts))

    def sum_class_weights(label: int) -> np.ndarray:
        return np.add.reduceat(weight * (truth == label), score_starts, dtype=np.int64)

    positives = sum_class_weights(class_index)
    tables = []
    for other_class in (label for label in range(n_classes) if label != class_index):
        negatives = sum_class_weights(other_class)
        negatives_below = negatives.cumsum() - negatives
        negatives_below -= negatives_below.take(group_starts).repeat(
            np.diff(group_starts, append=len(score_starts))
        )
        keys = {"_class": class_index, "_range": range_id, "_other": other_class}
        counts = {
            "_own": positives,
            "_others": negatives,
            "_wins": positives * (negatives_below + negatives / 2),
        }
        tables.append(
            {name: column[is_group_start] for name, column in zip(by, groups)}
            | {name: np.full(len(group_starts), value) for name, value in keys.items()}
            | {
                name: np.add.reduceat(values, group_starts)
                for name, values in counts.items()
            }
        )
    return pa.concat_tables(map(pa.table, tables))
