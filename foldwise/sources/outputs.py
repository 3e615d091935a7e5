"""Output storage for a job's reports, exports and models."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime import run_concurrently, new_scratch_path
from foldwise.sources.delimited import write_csv
from foldwise.sources.model_store import save_model
from foldwise.sources.versions import get_next_version_path, publish, read_published

log = logging.getLogger(__name__)


class OutputStore:
    """Versioned outputs under ``<output_dir>/<job>``. Without ``output_dir``, uses a new shared scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark, self.job = spark, job
        self.folder = f"{output_dir or new_scratch_path(spark, 'outputs')}/{job}"
        log.info("%s writes to %s", job, self.folder)

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def report(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Publish the tables concurrently as Parquet, each under its name. Callables are also evaluated concurrently."""

        def publish_table(name: str) -> None:
            table = tables[name]
            publish(
                table if isinstance(table, DataFrame) else table(), self.location(name)
            )

        run_concurrently(self.spark, publish_table, tables)

    def read(self, name: str) -> DataFrame:
        return read_published(self.spark, self.location(name))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV with a header and return the output directory."""
        path = get_next_version_path(self.spark, self.location(name))
        write_csv(df, path)
        return path

    def store_model(self, model: Any) -> str:
        """Save a fitted workflow or preprocessor under the job's name and return the location to load it from."""
        save_model(self.spark, model, self.location("model"), self.job)
        return self.location("model")
