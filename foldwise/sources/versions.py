"""Versioned tables, where each write creates a new numbered directory alongside the previous ones.

Readers use the latest committed version, so they never see a partial write and a failed run leaves the previous
version in place. Old versions are never deleted. Assumes a single writer per table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_VERSION_DIGITS = 8


def get_next_version_path(spark: SparkSession, table_path: str) -> str:
    """Return the output path for the table's next version."""
    return _get_version_path(
        table_path, max(_list_versions(spark, table_path), default=0) + 1
    )


def find_latest_version(
    spark: SparkSession, table_path: str, marker: str = "_SUCCESS"
) -> str | None:
    """Return the path of the latest version that contains the ``marker`` file, or None."""
    return next(_iter_committed_versions(spark, table_path, marker), None)


def list_committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Return the paths of all committed versions, oldest first."""
    return list(_iter_committed_versions(spark, table_path, "_SUCCESS"))[::-1]


def entries(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def create_writer_with_marker(df: DataFrame) -> DataFrameWriter:
    """Create a writer that emits a _SUCCESS marker on commit, regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def publish(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as a new version of the table and return that version's path."""
    path = get_next_version_path(df.sparkSession, table_path)
    create_writer_with_marker(df).parquet(path)
    return path


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table's latest committed version."""
    path = find_latest_version(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"Nothing has been published at {table_path}.")
    return spark.read.parquet(path)


def _get_version_path(table_path: str, version: int) -> str:
    return f"{table_path}/v{version:0{_VERSION_DIGITS}d}"


def _list_versions(spark: SparkSession, table_path: str) -> list[int]:
    return [
        int(name[1:])
        for name in entries(spark, table_path)
        if name.startswith("v") and name[1:].isdecimal()
    ]


def _iter_committed_versions(
    spark: SparkSession, table_path: str, marker: str
) -> Iterator[str]:
    for version in sorted(_list_versions(spark, table_path), reverse=True):
        fs, marker_path = _resolve_hadoop_path(
            spark, f"{_get_version_path(table_path, version)}/{marker}"
        )
        if fs.exists(marker_path):
            yield _get_version_path(table_path, version)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
