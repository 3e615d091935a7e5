"""A regression tree with exact split finding and its full cost-complexity pruning path.

Values are not binned. At each level, Spark aggregates the outcome by node, predictor and distinct value, then computes
cumulative sums over range partitions of those values, so even the root split is distributed across the cluster.
Only the best splits are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from foldwise.functions.arrow import call_arrow_udf, from_floats, to_matrix
from foldwise.functions.numbers import is_finite
from foldwise.functions.sql import (
    aggregate,
    array,
    derive,
    number,
    project,
    quote,
    quote_all,
)
from foldwise.models.trees.pruning import compute_pruning_alphas
from foldwise.models.trees.splitting import TIE_RATIO
from foldwise.operators.joins import join_group_values
from foldwise.operators.ordering import RangePartitionedTable
from foldwise.runtime import collect_bounded, materialize, materialize_parquet
from foldwise.sources.tables import create_local_table

MAX_DEPTH = 62
NO_NODE = -1

# A gain below this fraction of a node's squared error is floating-point noise.
_MIN_GAIN = 1e-20
_NODE_SCHEMA = "node bigint, depth int, n bigint, pred double, split_column string, threshold double, pruned_at double"
_PRUNING_PATH_SCHEMA = "cost_complexity double, leaves int, relative_error double"


@dataclass(frozen=True)
class ExactTree:
    """A regression tree stored as parallel arrays sorted by node ID (``number``).

    The root is node 1, and node k has children 2k and 2k + 1. Rows go to the left child when the predictor at index
    ``axis`` is below ``threshold``. ``gain`` is the fraction of the root's squared error that a split removes, or 0
    for a leaf.
    """

    predictors: Sequence[str]
    number: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        outcome: str,
        predictors: Sequence[str],
        min_n: int,
        max_depth: int,
    ) -> ExactTree:
        """Grow a tree up to ``max_depth``, splitting each node with at least ``min_n`` rows to minimise squared error.

        Rows with a missing or non-finite value are dropped. Thresholds are midpoints between adjacent values within
        the node. Ties are broken by predictor order, then by the smaller threshold.
        """
        if max_depth > MAX_DEPTH:
            raise ValueError(
                f"Nodes can be numbered to a depth of {MAX_DEPTH} at most."
            )
        valid_df = df.where(is_finite(outcome, *predictors))
        training_df = materialize_parquet(
            project(
                valid_df,
                [],
                x=_to_double_array(predictors),
                y=f"double({quote(outcome)})",
            )
        )
        n, mean, root_error = aggregate(
            training_df, n="count(*)", mean="avg(y)", error="var_pop(y) * count(*)"
        ).first()
        active_df = derive(training_df, node="1L", centre=number(mean))
        max_node_size = n
        splits = []
        for depth in range(max_depth):
            level_splits = (
                _find_best_splits(active_df, max_node_size)
                if max_node_size >= min_n
                else []
            )
            splits += level_splits
            max_node_size = max(
                (max(split.n_left, split.n_right) for split in level_splits), default=0
            )
            if max_node_size >= min_n and depth + 1 < max_depth:
                active_df = materialize(
                    _assign_rows_to_children(active_df, level_splits, min_n)
                )
        return cls._of_splits(
            list(predictors), splits, root_error, has_root=n > 0
        )._measured(training_df)

    @property
    def pruned_at(self) -> np.ndarray:
        """The smallest cost complexity c at which each split is pruned, or 0 for a leaf.

        Pruning at c keeps the smallest subtree that minimises (squared error / root squared error) + c * leaves.
        """
        return compute_pruning_alphas(self._first_child, self.gain)

    def pruned(self, cost_complexity: float) -> ExactTree:
        keep_split = self.pruned_at > cost_complexity
        keep_node = (self.number == 1) | np.isin(
            self.number // 2, self.number[keep_split]
        )
        node_arrays = (
            self.number,
            self.n,
            self.mean,
            self.axis,
            self.threshold,
            self.gain * keep_split,
        )
        return ExactTree(
            self.predictors, *(values[keep_node] for values in node_arrays)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``pred`` column with the mean of each row's leaf, or null if a value on its decision path is missing."""
        return df.withColumn(
            "pred",
            call_arrow_udf(
                df.sparkSession,
                self._predict,
                "double",
                _to_double_array(self.predictors),
            ),
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. ``split_column``, ``threshold`` and ``pruned_at`` are null for leaves."""
        splits = zip(
            np.take(self.predictors, self.axis).tolist(), self.threshold, self.pruned_at
        )
        rows = [
            (
                node_id,
                node_id.bit_length() - 1,
                n,
                mean,
                *(split if gain else [None] * 3),
            )
            for node_id, n, mean, gain, split in zip(
                self.number.tolist(), self.n, self.mean, self.gain, splits
            )
        ]
        return create_local_table(spark, rows, _NODE_SCHEMA)

    def path(self, spark: SparkSession) -> DataFrame:
        """Return the pruning path, with one row per optimal subtree.

        Each row has the ``cost_complexity`` at which the subtree becomes optimal, its number of ``leaves`` and its
        ``relative_error``.
        """
        alphas, alpha_indices = np.unique(self.pruned_at, return_inverse=True)
        pruned_splits, pruned_gain = (
            np.cumsum(np.bincount(alpha_indices, values))
            for values in (self.gain > 0, self.gain)
        )
        leaf_counts = (1 + pruned_splits[-1:] - pruned_splits).astype(int)
        relative_errors = np.maximum(1 - pruned_gain[-1:] + pruned_gain, 0)
        return create_local_table(
            spark, zip(alphas, leaf_counts, relative_errors), _PRUNING_PATH_SCHEMA
        )

    @classmethod
    def _of_splits(
        cls,
        predictors: Sequence[str],
        splits: Sequence[Row],
        root_error: float,
        has_root: bool,
    ) -> ExactTree:
        """Build a tree without counts or means, with each threshold just above the largest value in the left child."""
        child_ids = [2 * split.node + side for split in splits for side in (0, 1)]
        node_ids = np.array([1, *sorted(child_ids)] if has_root else [], np.int64)
        tree = cls(
            predictors,
            node_ids,
            *(
                np.zeros(len(node_ids), dtype)
                for dtype in (int, float, int, float, float)
            ),
        )
        for split in splits:
            index = node_ids.searchsorted(split.node)
            tree.axis[index], tree.gain[index] = split.axis, split.gain / root_error
            tree.threshold[index] = np.nextafter(split.value, np.inf)
        return tree

    def _measured(self, df: DataFrame) -> ExactTree:
        """Compute node counts and means in one pass, using per-leaf minimums to move each threshold to its midpoint."""
        assigned_df = df.withColumn(
            "leaf", call_arrow_udf(df.sparkSession, self._leaves, "long", "x")
        )
        min_values_sql = array(
            f"min(x[{axis}])" for axis in range(len(self.predictors))
        )
        n = self.n.copy()
        mean = self.mean.copy()
        threshold = self.threshold.copy()
        min_values = np.zeros((len(n), len(self.predictors)))
        left_child = self._first_child
        for row in collect_bounded(
            aggregate(
                assigned_df, ["leaf"], n="count(*)", mean="avg(y)", low=min_values_sql
            ),
            "leaves",
        ):
            n[row.leaf], mean[row.leaf], min_values[row.leaf] = row.n, row.mean, row.low
        for node in np.flatnonzero(self.gain)[::-1]:
            children = slice(left_child[node], left_child[node] + 2)
            n[node], min_values[node] = n[children].sum(), min_values[children].min(
                axis=0
            )
            mean[node] = n[children] @ mean[children] / n[node]
            midpoint = (
                np.nextafter(threshold[node], -np.inf) / 2
                + min_values[left_child[node] + 1, self.axis[node]] / 2
            )
            threshold[node] = max(midpoint, threshold[node])
        return replace(self, n=n, mean=mean, threshold=threshold)

    @property
    def _first_child(self) -> np.ndarray:
        return self.number.searchsorted(2 * self.number)

    def _leaves(self, features: pa.Array) -> pa.Array:
        x = to_matrix(features)
        left_child = self._first_child
        nodes = np.full(len(x), 0 if len(self.number) else NO_NODE)
        is_split = np.append(self.gain > 0, False)
        while len(active_rows := np.flatnonzero(is_split[nodes])):
            active_nodes = nodes[active_rows]
            values = x[active_rows, self.axis[active_nodes]]
            nodes[active_rows] = np.where(
                np.isfinite(values),
                left_child[active_nodes] + (values >= self.threshold[active_nodes]),
                NO_NODE,
            )
        return pa.array(nodes)

    def _predict(self, features: pa.Array) -> pa.Array:
        return from_floats(
            np.append(self.mean, np.nan)[self._leaves(features).to_numpy()]
        )


def _to_double_array(columns: Sequence[str]) -> str:
    return array(f"double({column})" for column in quote_all(columns))


def _find_best_splits(df: DataFrame, max_node_size: int) -> list[Row]:
    """Return the best split for each node where splitting reduces the error.

    Each row has the predictor index, the largest value in the left child, the gain, and both children's sizes and means.
    """
    exploded_df = df.selectExpr(
        "node", "centre", "y - centre AS residual", "posexplode(x) AS (axis, value)"
    )
    group_keys = ["node", "centre", "axis"]
    value_stats_df = aggregate(
        exploded_df,
        [*group_keys, "value"],
        n="count(*)",
        s="sum(residual)",
        q="sum(residual * residual)",
    )
    cumulative_df = (
        RangePartitionedTable.by_value(
            value_stats_df, group_keys, ["value"], max_node_size
        )
        .sums(n="n", s="s", q="q")
        .rows
    )
    splits_df = derive(
        cumulative_df.where("n_upto < n_total"),
        n_left="n_upto",
        n_right="n_total - n_upto",
    )
    splits_df = derive(
        splits_df,
        left="try_divide(s_upto, n_left)",
        right="try_divide(s_total - s_upto, n_right)",
    )
    gains_df = derive(
        splits_df, gain="pow(left - right, 2) * n_left * n_right / n_total"
    )
    gains_df = gains_df.where(f"gain > {number(_MIN_GAIN)} * q_total")
    tied_df = join_group_values(
        gains_df, aggregate(gains_df, ["node"], best="max(gain)"), ["node"]
    ).where(f"gain >= best * {number(TIE_RATIO)}")
    tiebreak_sql = "min(struct(axis, value, gain, n_left, n_right, centre + left AS left, centre + right AS right))"
    return collect_bounded(
        aggregate(tied_df, ["node"], first=tiebreak_sql).select("node", "first.*"),
        "nodes on one level",
    )


def _assign_rows_to_children(
    df: DataFrame, splits: Sequence[Row], min_n: int
) -> DataFrame:
    """Assign rows to child nodes, keeping only the children that are large enough to split further."""
    schema = "node long, axis int, value double, gain double, n_left long, n_right long, left double, right double"
    splits_df = broadcast(create_local_table(df.sparkSession, splits, schema))
    assigned_df = derive(df.join(splits_df, "node"), goes_right="x[axis] > value")
    active_df = assigned_df.where(f"if(goes_right, n_right, n_left) >= {min_n}")
    return project(
        active_df,
        ["x", "y"],
        node="2 * node + int(goes_right)",
        centre="if(goes_right, right, left)",
    )
