"""Flight lines of the form `date,delay,distance,origin,destination`.

Lines are split at every comma: quotes are not special, and case and spaces are kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import matches_fully, split_field
from cohortlens.operators.cleaning import first_failed_check
from cohortlens.operators.groups import with_share
from cohortlens.operators.numbering import add_row_numbers_by_position
from cohortlens.plans.storage import summary_snapshot
from cohortlens.sources.tables import is_parquet
from cohortlens.sources.text_files import read_data_lines

SCHEMA = "line_pos bigint, line string"
HEADER = "date,delay,distance,origin,destination"

FIELD_TYPES = {
    "departure": "string",
    "delay": "int",
    "distance": "int",
    "origin": "string",
    "destination": "string",
}
# Field patterns in line order, keyed by the status reported when they fail to match.
VALIDATION_PATTERNS = {
    "bad_date": "[0-9]{8}",
    "bad_delay": "(?:-?[0-9]{1,9})?",
    "bad_distance": "[0-9]{1,9}",
    "bad_airport": "[A-Z]{3},[A-Z]{3}",
}


def origin() -> Column:
    """Extract the origin airport from `line`, or null if the line has too few fields."""
    return split_field("line", 3).alias("origin")


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the header (the line with the lowest `line_pos`) and any exact duplicates of it."""
    # Looking up the position first scans only one narrow column and then a single row group.
    header = lines_df.filter(
        F.col("line_pos") == lines_df.agg(F.min("line_pos")).first()[0]
    ).first()
    return lines_df if header is None else lines_df.filter(F.col("line") != header.line)


def assign_row_ids(lines_df: DataFrame) -> DataFrame:
    """Return each `line` with a consecutive, zero-based `row_id` assigned in `line_pos` order."""
    return add_row_numbers_by_position(lines_df, "line_pos", "row_id").select(
        "row_id", "line"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and number data lines from text files or a Parquet table of `line_pos` and `line`."""
    if is_parquet(spark, path):
        return assign_row_ids(drop_header_lines(spark.read.parquet(path)))
    return read_data_lines(spark, path)


def with_validation_status(lines_df: DataFrame) -> DataFrame:
    """Add a `status` column: `ok`, `field_count` or the status of the first invalid field."""
    patterns = list(VALIDATION_PATTERNS.values())
    checks = {"field_count": F.size(F.split("line", ",")) == len(FIELD_TYPES)}
    for num_patterns, status in enumerate(VALIDATION_PATTERNS, start=1):
        checks[status] = F.col("line").rlike(
            rf"\A{','.join(patterns[:num_patterns])}(?:,|\z)"
        )
    # Fast path: nearly all lines are valid and need only this one regex match.
    is_valid = matches_fully("line", ",".join(patterns))
    return lines_df.withColumn(
        "status", F.when(is_valid, "ok").otherwise(first_failed_check(checks))
    )


def parse_fields(lines_df: DataFrame) -> DataFrame:
    """Replace each valid `line` with five typed columns. An empty delay becomes null."""
    field_exprs = (
        f"try_cast(fields[{index}] AS {data_type}) AS {name}"
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    )
    split_df = lines_df.withColumn("fields", F.split("line", ","))
    return split_df.selectExpr("*", *field_exprs).drop("line", "fields")


def aggregate_delays_by_origin(lines_df: DataFrame) -> DataFrame:
    """Return flight count, share and delay statistics per origin, ignoring non-integer delays."""
    raw_delay = split_field("line", 1)
    delay = F.when(matches_fully(raw_delay, "-?[0-9]{1,9}"), raw_delay.try_cast("int"))
    origin_stats_df = (
        lines_df.select(origin(), delay.alias("delay"))
        .groupBy("origin")
        .agg(
            F.count("*").alias("flights"),
            F.count("delay").alias("known_delays"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    return with_share(summary_snapshot(origin_stats_df), "flights").select(
        "origin", "flights", "share", "known_delays", "avg_delay", "max_delay"
    )
