"""Reconciliation of two DataFrames that are expected to match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType

from cohortlens.functions.names import column
from cohortlens.plans.joins import join_null_safe


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join on `keys` with null-safe equality, suffixing non-key columns present on both sides."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for df, suffix in zip((left, right), suffixes, strict=True)
    )
    return join_null_safe(left, right, keys, how)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    diff_cols: Mapping[str, str],
    suffixes: tuple[str, str] = ("_left", "_right"),
    how: str = "inner",
    tolerance: float = 1e-9,
) -> DataFrame:
    """Join two DataFrames on `keys` and compute left minus right for each measure.

    `diff_cols` maps each output column to the measure it compares. Floating-point sums are
    order-dependent, so a difference within `tolerance` times the larger magnitude is reported as 0.
    Pass `how="full"` to include keys present on only one side.
    """

    def compute_diff(measure: str) -> Column:
        left_value, right_value = (column(measure + suffix) for suffix in suffixes)
        diff = left_value - right_value
        threshold = F.greatest(F.abs(left_value), F.abs(right_value)) * tolerance
        return F.when(F.abs(diff) <= threshold, 0.0).otherwise(diff)

    joined_df = join_with_suffixes(left, right, keys, suffixes, how)
    return joined_df.withColumns(
        {name: compute_diff(measure) for name, measure in diff_cols.items()}
    )


def compare_multisets(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets of rows, by column position and with null-safe equality.

    Returns one row of `expected_rows`, `actual_rows`, `missing_rows` and `extra_rows`. Numbers are
    compared by value regardless of type, but never equal strings. Rows with different column
    counts never match.
    """
    group_cols = [f"_{index}" for index in range(len(expected.columns))]
    if schemas_compatible(expected, actual):
        expected, actual = expected.toDF(*group_cols), actual.toDF(*group_cols)
    else:
        group_cols = ["side"]
        expected, actual = expected.selectExpr("0 AS side"), actual.selectExpr(
            "1 AS side"
        )
    return (
        expected.selectExpr("*", "1 AS wanted", "0 AS found")
        .union(actual.selectExpr("*", "0 AS wanted", "1 AS found"))
        .groupBy(*group_cols)
        .agg(F.sum("wanted").alias("wanted"), F.sum("found").alias("found"))
        .selectExpr(
            "coalesce(sum(wanted), 0) AS expected_rows",
            "coalesce(sum(found), 0) AS actual_rows",
            "coalesce(sum(greatest(wanted - found, 0)), 0) AS missing_rows",
            "coalesce(sum(greatest(found - wanted, 0)), 0) AS extra_rows",
        )
    )


def schemas_compatible(left: DataFrame, right: DataFrame) -> bool:
    """Return whether both schemas have the same column count and comparable types by position."""
    return len(left.schema) == len(right.schema) and all(
        _types_compatible(a.dataType, b.dataType)
        for a, b in zip(left.schema, right.schema, strict=True)
    )


def _types_compatible(left: DataType, right: DataType) -> bool:
    both_numeric = isinstance(left, NumericType) and isinstance(right, NumericType)
    return (
        both_numeric
        or NullType() in (left, right)
        or left.simpleString() == right.simpleString()
    )
