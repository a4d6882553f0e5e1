"""Streaming job that updates the retention curve as subscriber exports arrive."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.churn.cohort import SCHEMA, build_silver_table, build_survival_table
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.streaming.tables import BatchTable
from cohortlens.survival.kaplan_meier import kaplan_meier
from cohortlens.survival.tables import aggregate_by_time

CURVE_SCHEMA = (
    "time double, at_risk bigint, events bigint, censored bigint, survival double"
)


def maintain_curve(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> DataFrame:
    """Overwrite the Kaplan-Meier `curve` table after each micro-batch and return the final curve.

    Streaming state is limited to the event and censoring counts per tenure.
    """
    curve_table = BatchTable(spark, f"{output}/curve", CURVE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        curve_table.replace(kaplan_meier(batch_df, also_at=[0]), batch_id)

    counts_df = aggregate_by_time(
        build_survival_table(build_silver_table(feed.read(spark, SCHEMA)))
    )
    feed.run_batches(counts_df, "complete", write_batch, output)
    return curve_table.read()
