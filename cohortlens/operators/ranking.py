"""Top-k ranking. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    End `order_by` with a tie-breaker to make the result deterministic.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not group_by:
        # Spark optimises away a redundant limit, so coalesce to one partition explicitly.
        top_df = (
            df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
        )
        return top_df.withColumn(
            "place", F.expr("int(monotonically_increasing_id()) + 1")
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")


def min_row_per_group(
    df: DataFrame, group_by: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Return one row per group with the lowest value. Unlike `min`, this treats null as lowest."""
    return top_k(df, [F.asc_nulls_first(value_col), tie_breaker], 1, group_by).drop(
        "place"
    )
