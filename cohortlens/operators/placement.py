"""Explicit partition assignment and audits of the resulting row distribution."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column
from cohortlens.operators.groups import fill_missing_groups


@dataclass(frozen=True)
class Placement:
    """A layout of dedicated partitions for hot keys, followed by shared ones for all other rows.

    `hot` maps each hot key, in order, to its number of dedicated partitions. Assign more than one
    when a key has too many rows for a single task.
    """

    hot: Mapping[object, int]
    shared: int

    def __post_init__(self) -> None:
        if self.shared < 1 or any(count < 1 for count in self.hot.values()):
            raise ValueError(
                "every hot key, and the remaining rows, need at least one partition"
            )

    @classmethod
    def isolating(
        cls, hot_key: object, num_partitions: int, hot_partitions: int = 1
    ) -> "Placement":
        """Reserve the first `hot_partitions` out of `num_partitions` for `hot_key`."""
        if num_partitions < 2:
            raise ValueError(
                f"isolating a key takes at least two partitions, not {num_partitions}"
            )
        return cls({hot_key: hot_partitions}, num_partitions - hot_partitions)

    @classmethod
    def sized(
        cls,
        hot_key_counts: Mapping[object, int],
        total_rows: int,
        rows_per_partition: int,
        min_shared: int,
    ) -> "Placement":
        """Allocate one partition per `rows_per_partition` rows, per hot key and for the rest."""
        hot_partitions = {
            key: max(1, math.ceil(count / rows_per_partition))
            for key, count in hot_key_counts.items()
        }
        remaining_rows = total_rows - sum(hot_key_counts.values())
        return cls(
            hot_partitions,
            max(min_shared, math.ceil(remaining_rows / rows_per_partition)),
        )

    @property
    def partitions(self) -> int:
        return sum(self.hot.values()) + self.shared

    def owner(self, partition_id: ColumnOrName) -> Column:
        """Return the hot key a partition is reserved for, or null for a shared partition."""
        upper_bounds = zip(self.hot, accumulate(self.hot.values()), strict=True)
        key_exprs = (
            F.when(column(partition_id) < end, key) for key, end in upper_bounds
        )
        return F.coalesce(*key_exprs, F.lit(None))

    def partition_id(self, key_col: ColumnOrName, salt_col: ColumnOrName) -> Column:
        """Return a row's partition id, using integer `salt_col` modulo its key's partition count."""
        *hot_offsets, shared_offset = accumulate(self.hot.values(), initial=0)
        # Hot key indices are 1-based, which leaves index 0 for the shared partitions.
        key_idx = (
            F.array_position(F.lit(list(self.hot)), column(key_col))
            if self.hot
            else F.lit(0)
        )
        key_idx = F.coalesce(key_idx.cast("int"), F.lit(0))
        offset = F.get(F.lit([shared_offset, *hot_offsets]), key_idx)
        num_partitions = F.get(F.lit([self.shared, *self.hot.values()]), key_idx)
        return (offset + F.pmod(column(salt_col), num_partitions)).cast("int")

    def apply(
        self, df: DataFrame, key_col: ColumnOrName, salt_col: ColumnOrName
    ) -> DataFrame:
        """Repartition by exact partition id. Hash partitioning would cause collisions."""
        return df.repartitionById(self.partitions, self.partition_id(key_col, salt_col))


def partition_ids(spark: SparkSession, num_partitions: int) -> DataFrame:
    """Return a DataFrame with one row per `partition_id`."""
    return spark.range(0, num_partitions, 1, 1).selectExpr(
        "CAST(id AS INT) AS partition_id"
    )


def audit_partitions(
    df: DataFrame, num_partitions: int, **aggregates: Column
) -> DataFrame:
    """Compute `row_count` and extra `aggregates` per physical partition, including empty ones."""
    counts_df = (
        df.withColumn("partition_id", F.spark_partition_id())
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("row_count"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
    )
    return fill_missing_groups(
        counts_df, partition_ids(df.sparkSession, num_partitions)
    )
