"""Distributed connected components over long node ids, without collecting any component into a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from foldwise.runtime import ship_package, materialize_parquet


def build_spanning_edges(adjacency: DataFrame) -> DataFrame:
    """Reduce adjacency lists (``node``, ``neighbours``) to edges from ``node`` to a smaller ``parent``.

    Connectivity is preserved. Each batch emits at most one edge per node, which avoids shuffling every pair in a dense
    cluster.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src = np.repeat(
                batch["node"].to_numpy(),
                pc.list_value_length(batch["neighbours"]).to_numpy(),
            )
            nodes, roots = _find_local_roots(
                src, batch["neighbours"].flatten().to_numpy()
            )
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
            )

    ship_package(adjacency.sparkSession)
    return adjacency.mapInArrow(process_partition, "node long, parent long")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    Edges must point from ``node`` to a smaller ``parent``. Roots are omitted from the ``node`` column. Each iteration
    attaches a node's parents to its smallest parent and then applies pointer jumping, so path lengths halve and the
    edge count never grows. Both sides of each join are materialized, which lets Spark split the skewed partition of a
    high-degree node.
    """
    edges = materialize_parquet(edges)
    while True:
        min_parents = materialize_parquet(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        grandparents = min_parents.select(
            col("node").alias("root"), col("root").alias("above")
        )
        is_min_parent = col("parent") == col("root")
        updated_edges = (
            edges.join(min_parents, "node")
            .join(grandparents, "root", "left")
            .select(
                when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
                coalesce("above", "root").alias("parent"),
                (~is_min_parent | col("above").isNotNull()).alias("moved"),
            )
        )
        edges = materialize_parquet(
            updated_edges.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return min_parents


def _find_local_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes = np.union1d(src, dst)
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    root = np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return nodes, nodes[root]
