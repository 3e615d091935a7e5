"""Helpers for starting streaming queries."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query. If no state store provider is configured, use RocksDB so that state can exceed the JVM heap."""
    with _query_start_lock:
        if spark.conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()
