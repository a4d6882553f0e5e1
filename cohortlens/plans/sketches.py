"""Approximate aggregates. Each task emits a fixed-size sketch instead of shuffling its keys.

Sketches are merged in two stages, because a single merge task would be overloaded by the sketches
of a very large number of tasks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column, quoted

_MERGE_GROUP_EXPR = "spark_partition_id() % 1024"


def find_frequent_values(df: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Find the values that account for at least `min_share` of a column's non-null rows.

    Returns the value, `approx_rows` and `approx_share`, whose error is below `min_share` / 4.
    There are no false negatives, and no value with a share below `min_share` / 2 is returned, so
    the result has at most 2 / `min_share` rows.
    """
    max_items = math.ceil(2 / min_share)
    # A Misra-Gries sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(14 / min_share)
    return (
        df.filter(column(col_name).isNotNull())
        .withColumn("_group", F.expr(_MERGE_GROUP_EXPR))
        .groupBy("_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({quoted(col_name)}, {num_counters}) AS sketch"
            ),
            F.count("*").alias("total"),
        )
        # Without a grouping key, an empty partition would emit an untyped sketch, which fails.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_items}))", "total")
        .selectExpr(
            f"item AS {quoted(col_name)}",
            "count AS approx_rows",
            "count / total AS approx_share",
        )
        .filter(F.col("approx_share") >= 0.75 * min_share)
    )


def approx_distinct_counts(
    df: DataFrame,
    group_by: Sequence[str],
    count_cols: Mapping[str, str],
    log2_size: int = 14,
) -> DataFrame:
    """Return each group's exact `row_count` and approximate counts of distinct non-null values.

    `count_cols` maps each output column to the column it counts. The theta sketch is exact up to
    2 ** `log2_size` values; beyond that, the default size has a standard error of 0.8%. Estimates
    depend only on the set of values, not on row order or duplicates.
    """
    # Hash the values first, because the sketch would otherwise skip empty strings.
    sketch_template = (
        f"theta_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {log2_size:d})"
    )
    sketches = (
        F.expr(sketch_template.format(quoted(source_col))).alias(name)
        for name, source_col in count_cols.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, log2_size)).alias(name)
        for name in count_cols
    )
    return (
        df.withColumn("_group", F.expr(_MERGE_GROUP_EXPR))
        .groupBy(*group_by, "_group")
        .agg(F.count("*").alias("row_count"), *sketches)
        .groupBy(*group_by)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
