"""A table partitioned by calendar month, for feeds with trailing-window reads and late-arriving data.

Each batch writes one new version containing only the partitions it changes. A partition is read from the latest
committed version that contains it. Writes are therefore atomic across months, failed writes are invisible to readers,
and no file is ever overwritten or deleted. Assumes a single writer per archive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from foldwise.functions.sql import derive, quote, text
from foldwise.operators.joins import join
from foldwise.operators.reshape import union_tables
from foldwise.runtime import collect_bounded, materialize_parquet
from foldwise.sources.tables import as_schema, create_local_table, require_columns
from foldwise.sources.versions import (
    entries,
    list_committed_versions,
    create_writer_with_marker,
    get_next_version_path,
)

# Partition column, encoded as the integer yyyyMM.
MONTH_COLUMN = "year_month"


@dataclass(frozen=True)
class MonthlyArchive:
    """A table with a declared ``schema``, partitioned by the month of its wall-clock ``time`` and keyed by ``key``."""

    spark: SparkSession
    location: str
    schema: StructType | str
    time: str
    key: Sequence[str]

    def add(self, batch_df: DataFrame) -> list[int]:
        """Insert rows whose key is not yet in their month's partition, and return the months that changed.

        Only the partitions for months in the batch are read. Idempotent: replaying a batch writes nothing.
        """
        require_columns(batch_df, self.schema, "The delivery")
        time_column = quote(self.time)
        null_time_error = (
            f"raise_error({text(f'A row without {self.time} cannot be archived.')})"
        )
        with_month_df = derive(
            batch_df,
            {
                MONTH_COLUMN: f"coalesce(100 * year({time_column}) + month({time_column}), {null_time_error})"
            },
        )
        deduplicated_df = with_month_df.select(
            self._stored_schema.names
        ).dropDuplicates([MONTH_COLUMN, *self.key])
        batch_months = _collect_months(with_month_df)
        inserts_df = materialize_parquet(
            join(
                deduplicated_df,
                self._months(batch_months.__contains__),
                [MONTH_COLUMN, *self.key],
                "anti",
            )
        )
        changed_months = _collect_months(inserts_df)
        if changed_months:
            merged_df = inserts_df.unionByName(
                self._months(changed_months.__contains__)
            )
            # Rebalancing splits a skewed month across several tasks and coalesces a small one into a single file.
            output_df = merged_df.hint("rebalance", MONTH_COLUMN).sortWithinPartitions(
                MONTH_COLUMN, self.time
            )
            create_writer_with_marker(output_df).partitionBy(MONTH_COLUMN).parquet(
                get_next_version_path(self.spark, self.location)
            )
        return sorted(changed_months)

    def read(self) -> DataFrame:
        """Read all rows, including ``MONTH_COLUMN``. Filtering on that column enables partition pruning."""
        return self._months(lambda month: True)

    def after(self, cutoff: date | datetime) -> DataFrame:
        """Read rows strictly after the wall-clock ``cutoff``. Earlier partitions are pruned before file listing."""
        start_month = 100 * cutoff.year + cutoff.month
        predicate = f"{MONTH_COLUMN} >= {start_month} AND {quote(self.time)} > timestamp_ntz'{cutoff.isoformat()}'"
        return self._months(lambda month: month >= start_month).where(predicate)

    def versions_by_month(self) -> dict[int, str]:
        """Map each month to the path of the latest committed version that contains it."""
        return {
            int(name.removeprefix(f"{MONTH_COLUMN}=")): version_path
            for version_path in list_committed_versions(self.spark, self.location)
            for name in entries(self.spark, version_path)
            if name.startswith(f"{MONTH_COLUMN}=")
        }

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*as_schema(self.schema), StructField(MONTH_COLUMN, IntegerType())]
        )

    def _months(self, month_filter: Callable[[int], bool]) -> DataFrame:
        partitions_by_version = defaultdict(list)
        for month, version_path in self.versions_by_month().items():
            if month_filter(month):
                partitions_by_version[version_path].append(
                    f"{version_path}/{MONTH_COLUMN}={month}"
                )
        scans = [
            self.spark.read.schema(self._stored_schema)
            .option("basePath", version_path)
            .parquet(*partition_paths)
            for version_path, partition_paths in partitions_by_version.items()
        ]
        return union_tables(
            scans or [create_local_table(self.spark, [], self._stored_schema)]
        )


def _collect_months(df: DataFrame) -> set[int]:
    return {
        row[MONTH_COLUMN]
        for row in collect_bounded(df.select(MONTH_COLUMN).distinct(), "months")
    }
