"""Spark session configuration, size limits and checkpointing utilities used across the library."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

ROWS_PER_TASK_SETTING = "spark.foldwise.rowsPerTask"
MODEL_BYTES_SETTING = "spark.foldwise.maxModelBytes"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
DEFAULT_ROWS_PER_TASK = 1_000_000
DEFAULT_MODEL_BYTES = 2**31
MAX_COLLECTED_ROWS = 1_000_000
MAX_CONCURRENT_JOBS = 8
_BROADCAST_BYTES_PER_ROW = 32

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training submits many short queries; these three settings reduce per-query planning overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.Lock()
_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("foldwise").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum row count for a single task or broadcast; larger inputs use a partitioned plan."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum table size, in bytes, for choosing a broadcast join over a shuffle join."""
    return get_rows_per_task(spark) * _BROADCAST_BYTES_PER_ROW


def get_max_model_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MODEL_BYTES_SETTING, str(DEFAULT_MODEL_BYTES)))


def check_model_size(spark: SparkSession, n_bytes: int) -> None:
    """Raise ``ValueError`` if a model is too large to collect or broadcast. Models are never shrunk to fit."""
    limit = get_max_model_bytes(spark)
    if n_bytes > limit:
        raise ValueError(
            f"The model takes at least {n_bytes:,} bytes, but {MODEL_BYTES_SETTING} is {limit:,}. "
            "Raise that, or use fewer trees or larger nodes."
        )


def get_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; only a local session may leave that unset."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="foldwise-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives later reads column pruning and size statistics."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame to one partition per core, only if it has fewer."""
    n_cores = get_parallelism(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def materialize_with_min_partitions(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with at least one partition per core, for repeated reads by expensive per-row work."""
    checkpointed_df = materialize(df)
    repartitioned_df = ensure_min_partitions(checkpointed_df)
    return (
        checkpointed_df
        if repartitioned_df is checkpointed_df
        else materialize(repartitioned_df)
    )


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect fitted state to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that short jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        package_dir = Path(__file__).parent
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        zip_path = (
            Path(SparkFiles.getRootDirectory())
            / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as zip_file:
            for source_path in sorted(package_dir.rglob("*.py")):
                zip_file.write(source_path, source_path.relative_to(package_dir.parent))
        sc.addPyFile(str(zip_path))
        _contexts_with_package.add(sc)
