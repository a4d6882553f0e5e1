"""Predefined flight queries over a folder containing the `flight_lines` table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.flights import isolation, job, lines, stream
from cohortlens.operators.placement import Placement, audit_partitions
from cohortlens.plans.storage import run_folder
from cohortlens.sources.tables import load, table_path
from cohortlens.streaming.feeds import FileStreamSource

MIN_HOT_SHARE = Fraction(1, 20)
SHARED_PARTITIONS = 8


def data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines except the header and its duplicates."""
    return lines.drop_header_lines(load(spark, folder, "flight_lines"))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data lines with zero-based row IDs assigned in file order."""
    return lines.assign_row_ids(data_lines(spark, folder))


def line_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each data line's origin airport, which is the partition key."""
    return data_lines(spark, folder).select("line_pos", lines.origin())


def _partition_by_size(
    spark: SparkSession, folder: str, partition_rows: int
) -> tuple[DataFrame, int]:
    lines_df = data_lines(spark, folder)
    placement = isolation.plan_hot_origin_partitions(
        lines_df, partition_rows=partition_rows
    )
    return (
        isolation.partition_lines(lines.assign_row_ids(lines_df), placement),
        placement.partitions,
    )


def partition_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines into four partitions and return each with its row ID, origin and partition ID."""
    placement = Placement.isolating(isolation.HOT_ORIGIN, isolation.NUM_PARTITIONS)
    partitioned_df = isolation.partition_lines(numbered_lines(spark, folder), placement)
    partition_id = F.spark_partition_id().alias("partition_id")
    return partitioned_df.select("row_id", lines.origin(), partition_id, "line")


def partition_sizes(
    spark: SparkSession,
    folder: str,
    partition_rows: int = isolation.TARGET_ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the row count per partition, with the number of partitions scaled to the input."""
    return audit_partitions(*_partition_by_size(spark, folder, partition_rows))


def hot_lines_by_partition(
    spark: SparkSession,
    folder: str,
    partition_rows: int = isolation.TARGET_ROWS_PER_PARTITION,
) -> DataFrame:
    """Count the hot origin's rows per partition to verify that they are isolated."""
    partitioned_df, partitions = _partition_by_size(spark, folder, partition_rows)
    return isolation.audit_hot_origin(
        partitioned_df, isolation.HOT_ORIGIN, partitions
    ).drop("row_count")


def hot_origin_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the isolation job and return the total and hot origin row counts per partition."""
    return job.isolate_hot_origin(spark, table_path(folder, "flight_lines")).audit


def auto_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Isolate each origin with at least 5% of the rows in its own partition and audit the result."""
    lines_df = data_lines(spark, folder)
    placement = isolation.plan_isolation(lines_df, MIN_HOT_SHARE, SHARED_PARTITIONS)
    return isolation.isolate_and_audit(lines_df, placement)


def balanced_isolation(
    spark: SparkSession,
    folder: str,
    partition_rows: int = isolation.TARGET_ROWS_PER_PARTITION,
) -> DataFrame:
    """Isolate hot origins, splitting each across enough partitions to avoid skew."""
    lines_df = data_lines(spark, folder)
    placement = isolation.plan_isolation(
        lines_df, MIN_HOT_SHARE, SHARED_PARTITIONS, partition_rows
    )
    return isolation.isolate_and_audit(lines_df, placement)


def delay_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Return flight counts and delay statistics per origin airport."""
    return lines.aggregate_delays_by_origin(data_lines(spark, folder))


def typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed and quarantine tables, and return each line's status and fields."""
    result = job.load_typed(data_lines(spark, folder), run_folder(spark, "flight-load"))
    flights_df = result.flights.selectExpr(
        "line_pos", "'ok' AS status", *lines.FIELD_TYPES
    )
    return flights_df.unionByName(
        result.quarantine.drop("line"), allowMissingColumns=True
    )


def streamed_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines into four partition directories and return the row counts of each."""
    source = FileStreamSource(table_path(folder, "flight_lines"))
    return stream.route_lines(spark, source, run_folder(spark, "flight-routing"))
