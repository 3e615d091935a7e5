"""Key salting for skewed data: splits the rows of each hot key into salt buckets so no single task gets them all."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from foldwise.runtime import get_shuffle_partitions, materialize_parquet

SLICES_PER_PARTITION = 2


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets (``slices``) for each hot key, meaning each key that needs more than one."""

    key: str
    heavy: DataFrame

    @classmethod
    def even(cls, rows: DataFrame, key: str, weight: Column | int = 1) -> SaltingPlan:
        """Build a plan that sizes salt buckets to at most half the average load of a shuffle partition.

        Fewer than two keys per partition can exceed that load, so the hot keys are safe to broadcast.
        """
        key_loads = materialize_parquet(
            rows.groupBy(key).agg(F.sum(lit(weight)).alias("load"))
        )
        total_load = key_loads.agg(F.sum("load")).first()[0] or 0
        max_load = max(
            total_load
            / (SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
            1,
        )
        hot_keys = key_loads.where(col("load") > max_load).select(
            key, ceil(col("load") / max_load).alias("slices")
        )
        return cls(key, broadcast(hot_keys))

    def deal(self, rows: DataFrame, by: str) -> DataFrame:
        """Salt each row, adding its key's bucket count (``slices``) and its own salt (``slice``).

        The salt is a hash of column ``by`` and the input partition id, so rows with null or duplicate ``by`` values are
        also spread out. A retried task reads the same partition and assigns the same salts.
        """
        salt_hash = xxhash64(struct(by, spark_partition_id()))
        hashed = self.with_slices(rows.withColumn("slice", salt_hash))
        return hashed.withColumn("slice", pmod("slice", "slices"))

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every salt (``slice``) of its key."""
        salts = explode(sequence(lit(0), col("slices") - 1))
        return self.with_slices(rows).withColumn("slice", salts).drop("slices")

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the salt bucket count (``slices``) of each row's key, which is 1 unless the key is hot."""
        return rows.join(self.heavy, self.key, "left").fillna({"slices": 1})
