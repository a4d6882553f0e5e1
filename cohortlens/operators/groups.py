"""Post-processing for grouped results: add totals, shares and rows for missing groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import quoted
from cohortlens.plans.joins import join_null_safe


def with_group_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if `group_cols` is empty.

    If `df` is a subset, pass the full DataFrame as `among` to aggregate over that instead.
    A window would buffer each group in a single task, so this aggregates first and joins back.
    """
    among = df if among is None else among
    if not group_cols:
        return df.withColumns(
            {name: among.agg(agg).scalar() for name, agg in aggregates.items()}
        )
    agg_df = among.groupBy(*group_cols).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_null_safe(df, agg_df, group_cols)


def with_share(
    counts_df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add `share` to an aggregated table: `value_col` as a fraction of its group total."""
    totals_df = with_group_aggregates(
        counts_df, {"_total": F.sum(value_col)}, group_cols, among
    )
    return totals_df.withColumn("share", F.try_divide(value_col, "_total")).drop(
        "_total"
    )


def fill_missing_groups(counts_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add a zero-filled row for each group in `groups_df` that is missing from `counts_df`."""
    measure_cols = [name for name in counts_df.columns if name not in groups_df.columns]
    sum_exprs = (
        F.coalesce(F.sum(quoted(name)), F.lit(0)).alias(name) for name in measure_cols
    )
    return (
        groups_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*groups_df.columns)
        .agg(*sum_exprs)
    )
