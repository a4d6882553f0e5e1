"""Streaming aggregation of yearly consumption per customer."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.cards.consumption import BILL_SCHEMA, yearly_totals
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.streaming.tables import BatchTable


def maintain_yearly_totals(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> DataFrame:
    """Upsert each micro-batch's updated totals into the `totals` table and return that table.

    No watermark is set, because late-arriving refunds must always be counted.
    """
    key_cols = ["customer_id", "billing_year"]
    totals = yearly_totals(feed.read(spark, BILL_SCHEMA)).selectExpr(
        *key_cols, "row_count", "double(total) AS year_total_consumption"
    )
    table = BatchTable(spark, f"{output}/totals", totals.schema, key_cols)
    feed.run_batches(totals, "update", table.upsert, output)
    return table.read()
