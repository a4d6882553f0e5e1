"""Streaming aggregation of invoice lines into hourly order and unit counts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import hour_start
from cohortlens.operators.cleaning import CleaningRules
from cohortlens.retail.orders import RULES, SCHEMA
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.streaming.tables import BatchTable


def maintain_hourly_orders(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    rules: CleaningRules = RULES,
) -> DataFrame:
    """Upsert each micro-batch's updated hourly aggregates into `hours` and return that table.

    Streaming does not support exact distinct counts, so orders are deduplicated on hour and invoice
    number before counting. No watermark is set, so late-arriving lines are always counted.
    """
    clean = rules.kept(feed.read(spark, SCHEMA))
    lines = clean.withColumn("hour_start", hour_start("invoice_date"))
    orders = lines.select("hour_start", "invoice_no")
    distinct_orders = orders.mapInArrow(
        _deduplicate_batches, orders.schema
    ).dropDuplicates()
    hourly_totals = (
        lines.selectExpr("hour_start", "true AS is_line", "quantity")
        .unionByName(distinct_orders, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.count("invoice_no").alias("order_count"),
            F.count("is_line").alias("line_count"),
            F.sum("quantity").alias("units"),
        )
    )
    table = BatchTable(spark, f"{output}/hours", hourly_totals.schema, ["hour_start"])
    feed.run_batches(hourly_totals, "update", table.upsert, output)
    return table.read()


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each Arrow batch before the shuffle.

    Streaming `dropDuplicates` does no map-side deduplication, so without this every line of a very
    large invoice would be shuffled to a single task.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
