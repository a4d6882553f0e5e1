"""Isolate hot origin airports in dedicated partitions and audit the row distribution."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.flights.lines import assign_row_ids, origin
from cohortlens.operators.placement import Placement, audit_partitions
from cohortlens.plans.storage import summary_snapshot

HOT_ORIGIN = "ATL"
NUM_PARTITIONS = 4
# Roughly 128 MB per partition.
TARGET_ROWS_PER_PARTITION = 4_000_000


def partition_lines(numbered_df: DataFrame, placement: Placement) -> DataFrame:
    """Repartition lines according to `placement`, distributing them round-robin by `row_id`."""
    return placement.apply(numbered_df, origin(), "row_id")


def audit_hot_origin(
    partitioned_df: DataFrame, hot_origin: str, partitions: int
) -> DataFrame:
    """Return `row_count` and `hot_count` for each physical partition."""
    return audit_partitions(
        partitioned_df, partitions, hot_count=F.count_if(origin() == hot_origin)
    )


def audit_with_preview(
    partitioned_df: DataFrame, hot_origin: str, partitions: int, k: int
) -> tuple[DataFrame, list[str]]:
    """Return the `audit_hot_origin` counts and the first `k` lines by partition and `row_id`.

    Both share one query plan, so the lines are repartitioned once and never fully sorted.
    """
    with_partition_df = partitioned_df.withColumn(
        "partition_id", F.spark_partition_id()
    )
    preview_df = with_partition_df.orderBy("partition_id", "row_id").limit(k)
    audit_df = audit_hot_origin(partitioned_df, hot_origin, partitions)
    combined_df = summary_snapshot(
        audit_df.unionByName(preview_df, allowMissingColumns=True)
    )
    rows = (
        combined_df.filter("row_id IS NOT NULL")
        .select("partition_id", "row_id", "line")
        .collect()
    )
    return combined_df.filter("row_id IS NULL").select(*audit_df.columns), [
        row.line for row in sorted(rows)
    ]


def plan_hot_origin_partitions(
    lines_df: DataFrame,
    hot_origin: str = HOT_ORIGIN,
    partition_rows: int = TARGET_ROWS_PER_PARTITION,
) -> Placement:
    """Build a placement that isolates one origin, targeting `partition_rows` rows per partition."""
    total_count, hot_count = lines_df.agg(
        F.count("*"), F.count_if(origin() == hot_origin)
    ).first()
    return Placement.sized(
        {hot_origin: hot_count}, total_count, partition_rows, NUM_PARTITIONS - 1
    )


def plan_isolation(
    lines_df: DataFrame,
    min_share: Fraction,
    shared_partitions: int,
    partition_rows: int | None = None,
) -> Placement:
    """Reserve partitions for origins with at least `min_share` of the rows, most frequent first.

    At most 1 / `min_share` origins qualify. Each gets one partition, and the remaining rows get
    `shared_partitions`. If `partition_rows` is set, both counts scale up to meet that target size.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must lie above 0 and up to 1, not {min_share}")
    counts_df = summary_snapshot(
        lines_df.groupBy(origin()).agg(F.count("*").alias("flights"))
    )
    total_count = counts_df.agg(F.sum("flights")).first()[0] or 0
    hot_origins_df = counts_df.filter(
        F.col("flights") >= math.ceil(total_count * min_share)
    ).dropna()
    hot_counts = dict(
        sorted(hot_origins_df.collect(), key=lambda row: (-row.flights, row.origin))
    )
    if partition_rows is None:
        return Placement(dict.fromkeys(hot_counts, 1), shared_partitions)
    return Placement.sized(hot_counts, total_count, partition_rows, shared_partitions)


def isolate_and_audit(lines_df: DataFrame, placement: Placement) -> DataFrame:
    """Repartition lines and return each partition's hot origin, row count and distinct origin count."""
    partitioned_df = partition_lines(assign_row_ids(lines_df), placement)
    audit_df = audit_partitions(
        partitioned_df, placement.partitions, origin_count=F.count_distinct(origin())
    )
    hot_origin_col = placement.owner("partition_id").cast("string")
    return audit_df.select(
        "partition_id", hot_origin_col.alias("hot_origin"), "row_count", "origin_count"
    )
