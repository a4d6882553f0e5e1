"""Per-class summary statistics: row counts, means and trends across ordered classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import quoted
from cohortlens.operators.groups import with_share

# Smaller differences between means are treated as floating-point error.
_TREND_TOLERANCE = 1e-12


def class_means(
    df: DataFrame, group_cols: Sequence[str], measure_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `avg_<measure>` per class. A 0/1 measure yields its prevalence.

    Supports streaming DataFrames.
    """
    mean_exprs = (
        F.expr(f"avg({quoted(name)}) AS {quoted(f'avg_{name}')}")
        for name in measure_cols
    )
    return df.groupBy(*group_cols).agg(F.count("*").alias("row_count"), *mean_exprs)


def with_percentage(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Insert `percentage` after `row_count`: its fraction of the group total, to six decimals."""
    select_exprs = [quoted(name) for name in counts_df.columns]
    select_exprs.insert(
        counts_df.columns.index("row_count") + 1, "round(share, 6) AS percentage"
    )
    return with_share(counts_df, "row_count", group_cols).selectExpr(*select_exprs)


def class_trend(
    df: DataFrame, class_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute each measure's mean and trend across a low-cardinality, ordinal `class_col`.

    `mean_change` is the difference from the previous class with a non-null mean. `direction` is
    `rising`, `falling` or `flat` if all of the measure's changes agree, `mixed` if they do not,
    and null if there is only one class to compare.
    """
    means_df = (
        df.filter(F.col(class_col).isNotNull())
        .groupBy(class_col)
        .agg(
            *(F.expr(f"avg({quoted(name)}) AS {quoted(name)}") for name in measure_cols)
        )
        .unpivot(class_col, None, "indicator", "mean_value")
        .filter("mean_value IS NOT NULL")
    )
    window = Window.partitionBy("indicator")
    delta = F.col("mean_value") - F.lag("mean_value").over(window.orderBy(class_col))
    min_delta = F.min("mean_change").over(window)
    max_delta = F.max("mean_change").over(window)
    direction = (
        F.when(min_delta > 0, "rising")
        .when(max_delta < 0, "falling")
        .when(min_delta == max_delta, "flat")
        .when(min_delta < max_delta, "mixed")
    )
    return means_df.withColumn(
        "mean_change", F.when(F.abs(delta) < _TREND_TOLERANCE, 0.0).otherwise(delta)
    ).select(
        "indicator",
        class_col,
        "mean_value",
        "mean_change",
        direction.alias("direction"),
    )
