"""A streaming sink that writes one table per micro-batch, for transformations that only batch queries support."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foldwise.runtime import materialize_with_min_partitions
from foldwise.sources.tables import create_local_table
from foldwise.sources.versions import entries, find_latest_version, publish

_BATCH_PREFIX = "batch-"


def create_batch_writer(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Create a writer that applies ``transform`` to each micro-batch and publishes it exactly once under its batch ID.

    After a restart, Spark replays an uncommitted batch with the same ID and rows. If its output was committed, the
    replay is a no-op; otherwise it writes the next version, and the partial one is never read. ``table_path`` is tied
    to ``checkpoint_dir``: a new checkpoint restarts batch IDs at zero and therefore needs a new table.
    """

    def publish_once(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{table_path}/{_BATCH_PREFIX}{batch_id:010d}"
        if find_latest_version(batch_df.sparkSession, batch_path) is None:
            publish(transform(materialize_with_min_partitions(batch_df)), batch_path)

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(publish_once)


def read_batches(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read all batches committed by a writer from ``create_batch_writer``."""
    version_paths = (
        find_latest_version(spark, f"{table_path}/{name}")
        for name in entries(spark, table_path)
        if name.startswith(_BATCH_PREFIX)
    )
    committed_paths = [path for path in version_paths if path]
    return (
        spark.read.schema(schema).parquet(*committed_paths)
        if committed_paths
        else create_local_table(spark, [], schema)
    )
