"""The common input schema for all survival estimators.

A survival table has a `time` column, the counts of `events` and `censored` subjects at that time,
and any additional columns. A row can represent one subject or many, so a table can be aggregated
once, or updated incrementally by a stream, and then reused by several estimators.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column, quoted
from cohortlens.operators.cells import label_by_position, cells

OUTCOME_COLUMNS = ("time", "events", "censored")


def survival_table(
    df: DataFrame, duration: str, event: str, *extra_cols: ColumnOrName
) -> DataFrame:
    """Build a survival table with one row per subject.

    `event` is 1 or true for an observed event, and 0 or false for a censored subject. Subjects
    with a null or NaN duration or event are dropped. A negative or infinite duration fails the
    job, since it indicates an upstream data error.
    """
    time = column(duration)
    duration_error = F.raise_error(f"{duration} must be finite and not negative")
    observed = column(event).cast("boolean").cast("int")
    return df.dropna(subset=[duration, event]).select(
        *map(column, extra_cols),
        F.when((time < 0) | (time == math.inf), duration_error)
        .otherwise(time)
        .alias("time"),
        observed.alias("events"),
        (1 - observed).alias("censored"),
    )


def aggregate_by_time(table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `events` and `censored` for each combination of `by` and `time`."""
    return table.groupBy(*map(quoted, by), "time").agg(
        F.sum("events").alias("events"), F.sum("censored").alias("censored")
    )


def aggregate_by_factors(table: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Unpivot `factors` and aggregate the counts by `factor`, `level` and `time` in one scan."""
    counts = aggregate_by_time(
        cells(table, factors, "string", OUTCOME_COLUMNS), ["column_position", "value"]
    )
    label_columns = label_by_position(factors).alias("factor"), F.col("value").alias(
        "level"
    )
    return counts.select(*label_columns, *OUTCOME_COLUMNS)
