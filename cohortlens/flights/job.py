"""Entry points for the flight jobs: hot origin isolation and typed table loading."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.flights.isolation import (
    HOT_ORIGIN,
    NUM_PARTITIONS,
    audit_with_preview,
    partition_lines,
)
from cohortlens.flights.lines import (
    read_numbered_lines,
    parse_fields,
    with_validation_status,
)
from cohortlens.operators.placement import Placement
from cohortlens.plans.overlap import run_concurrently
from cohortlens.sources.tables import write_table

log = logging.getLogger(__name__)

PREVIEW_LINES = 5


@dataclass(frozen=True)
class IsolationResult:
    """Repartitioned lines, per-partition counts and a preview in partition order."""

    placed: DataFrame
    audit: DataFrame
    first_lines: list[str]


@dataclass(frozen=True)
class TypedLoadResult:
    """Output tables of the typed load. Each input line appears in exactly one of them."""

    flights: DataFrame
    quarantine: DataFrame


def isolate_hot_origin(
    spark: SparkSession,
    source: str,
    hot_origin: str = HOT_ORIGIN,
    partitions: int = NUM_PARTITIONS,
    hot_partitions: int = 1,
) -> IsolationResult:
    """Isolate the hot origin in the leading partitions, balance the rest and audit the result.

    The lines are not persisted. Each action on `placed` repeats the shuffle and only then sorts
    each partition into file order. For large inputs, use `plan_hot_origin_partitions` to choose
    the partition counts.
    """
    placement = Placement.isolating(hot_origin, partitions, hot_partitions)
    numbered_df = read_numbered_lines(spark, source)
    partitioned_df = partition_lines(numbered_df, placement)
    audit_df, preview_lines = audit_with_preview(
        partitioned_df, hot_origin, partitions, PREVIEW_LINES
    )
    log.info("First placed lines: %s", preview_lines)
    return IsolationResult(
        partitioned_df.sortWithinPartitions("row_id"), audit_df, preview_lines
    )


def load_typed(lines_df: DataFrame, output: str) -> TypedLoadResult:
    """Write valid lines to the typed `flights` table, overwriting existing output.

    Invalid lines are written unchanged to `quarantine`, with the failure reason in `status`.
    """
    validated_df = with_validation_status(lines_df)
    typed_df = parse_fields(validated_df.filter("status = 'ok'").drop("status"))
    flights_df, quarantine_df = run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(typed_df, f"{output}/flights"),
        lambda: write_table(
            validated_df.filter("status != 'ok'"), f"{output}/quarantine"
        ),
    )
    return TypedLoadResult(flights_df, quarantine_df)
