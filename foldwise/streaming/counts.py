"""Incremental updates to a table of per-period aggregates, from a stream with late and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldwise.functions.sql import aggregate
from foldwise.operators.joins import join
from foldwise.runtime import materialize
from foldwise.sources.versions import find_latest_version, publish


def aggregate_deduplicated_stream(
    stream_df: DataFrame, key: str, group_keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Deduplicate the stream on ``key``, then aggregate by ``group_keys``.

    There is no watermark, because a row or its duplicate can arrive arbitrarily late. The state store therefore
    retains every key, hash-partitioned by that key.
    """
    return aggregate(stream_df.dropDuplicates([key]), group_keys, **aggregates)


def upsert(updates_df: DataFrame, table_path: str, keys: Sequence[str]) -> None:
    """Upsert ``updates_df`` on ``keys`` and publish the result as a new version of the table. Idempotent."""
    updates_df, current_path = materialize(updates_df), find_latest_version(
        updates_df.sparkSession, table_path
    )
    if current_path is not None:
        updates_df = updates_df.unionByName(
            join(
                updates_df.sparkSession.read.parquet(current_path),
                updates_df,
                keys,
                "anti",
            )
        )
    publish(updates_df, table_path)


def create_upsert_writer(
    aggregates_df: DataFrame, table_path: str, keys: Sequence[str], checkpoint_dir: str
) -> DataStreamWriter:
    """Create a writer that upserts each micro-batch's updated groups and resumes from ``checkpoint_dir``."""
    writer = aggregates_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(
        lambda updates_df, _: upsert(updates_df, table_path, keys)
    )
