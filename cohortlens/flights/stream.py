"""Route streaming flight lines to hot origin and shared partition directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.flights.isolation import HOT_ORIGIN, NUM_PARTITIONS
from cohortlens.flights.lines import HEADER, SCHEMA, origin
from cohortlens.operators.groups import fill_missing_groups
from cohortlens.operators.placement import Placement, partition_ids
from cohortlens.streaming.feeds import FileStreamSource


def route_lines(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    hot_origin: str = HOT_ORIGIN,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Append each line exactly once to `lines/partition_id=N` and return per-partition counts.

    Every task writes to all directories, which avoids a shuffle and a hot origin bottleneck.
    """
    placement = Placement.isolating(hot_origin, partitions)
    routed_df = (
        feed.read(spark, SCHEMA)
        .filter(F.col("line") != HEADER)
        .withColumn("partition_id", placement.partition_id(origin(), "line_pos"))
    )
    sink_path = f"{output}/lines"
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("partition_id")
        .option("path", sink_path)
    )
    feed.run(writer, output)

    counts_df = (
        spark.read.schema(routed_df.schema)
        .parquet(sink_path)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(origin() == hot_origin).alias("hot_count"),
        )
    )
    return fill_missing_groups(counts_df, partition_ids(spark, partitions))
