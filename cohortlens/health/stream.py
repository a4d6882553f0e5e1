"""Streaming class profile, updated as survey responses arrive."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.health.profile import (
    CLASS_COLUMN,
    MAIN_INDICATORS,
    SCHEMA,
    compute_class_profile,
)
from cohortlens.operators.classes import with_percentage
from cohortlens.plans.storage import summary_snapshot
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.streaming.tables import BatchTable

PROFILE_SCHEMA = (
    f"{CLASS_COLUMN} double, row_count bigint, percentage double, "
    + ", ".join(f"avg_{name} double" for name in MAIN_INDICATORS)
)


def maintain_profile(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> DataFrame:
    """Write class counts, percentages and means to `profile` per batch and return the table."""
    table = BatchTable(spark, f"{output}/profile", PROFILE_SCHEMA)

    def write_batch(profile_df: DataFrame, batch_id: int) -> None:
        snapshot_df = summary_snapshot(profile_df)
        table.replace(with_percentage(snapshot_df), batch_id)

    feed.run_batches(
        compute_class_profile(feed.read(spark, SCHEMA)), "complete", write_batch, output
    )
    return table.read()
