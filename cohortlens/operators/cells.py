"""Aggregate many columns in a single scan by unpivoting them into rows.

Several aggregates for each of many columns would be too wide for Spark's code generation. Values
are keyed by column position, which is about twice as fast to group by as the column name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import quoted
from cohortlens.plans.literals import create_literal_df


def cells(
    df: DataFrame, columns: Sequence[str], data_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (`column_position`, `value`) rows, retaining `id_cols`."""
    values_sql = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS (column_position, value)"
    )


def label_by_position(labels: Sequence) -> Column:
    """Look up the label at index `column_position`."""
    return F.get(F.lit(list(labels)), "column_position")


def summarise_columns(
    unpivoted_df: DataFrame, columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Compute SQL aggregates for each unpivoted column. All aggregates are null for empty input."""
    columns_df = create_literal_df(
        unpivoted_df.sparkSession,
        enumerate(columns),
        "column_position int, column_name string",
    )
    agg_df = unpivoted_df.groupBy("column_position").agg(*map(F.expr, agg_exprs))
    return columns_df.join(agg_df, "column_position", "left")
