"""Data profiling: table sizes, column statistics, value counts, key skew and orphaned keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from cohortlens.functions.names import quoted
from cohortlens.functions.numbers import finite
from cohortlens.operators.cells import label_by_position, cells, summarise_columns
from cohortlens.plans.literals import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, column count and exact row count of each table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, nullability and null count, in one scan per table."""
    return union_all(_profile_table_columns(name, df) for name, df in tables.items())


def _profile_table_columns(table_name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    non_null_counts = ", ".join(f"count({quoted(field.name)})" for field in fields)
    return (
        df.selectExpr("count(*) AS row_count", f"array({non_null_counts}) AS filled")
        .selectExpr("row_count", "posexplode(filled) AS (column_position, filled)")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_position",
            label_by_position(df.columns).alias("column_name"),
            label_by_position([_type_name(field.dataType) for field in fields]).alias(
                "data_type"
            ),
            label_by_position([field.nullable for field in fields]).alias(
                "is_nullable"
            ),
            "row_count",
            F.expr("row_count - filled AS null_count"),
        )
    )


def _type_name(data_type: DataType) -> str:
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return null, non-finite and valid counts per column, and min/max/mean of the valid values."""
    return summarise_columns(
        cells(df, df.columns, "double").withColumn("valid", finite("value")),
        df.columns,
        "count(*) - count(value) AS null_count",
        "count(value) - count(valid) AS non_finite_count",
        "count(valid) AS valid_count",
        "min(valid) AS min_value",
        "max(valid) AS max_value",
        "avg(valid) AS mean_value",
    ).fillna(0, ["null_count", "non_finite_count", "valid_count"])


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per `column_name` and `level` (cast to string, including null) in one scan."""
    return (
        cells(df, columns, "string")
        .groupBy("column_position", F.col("value").alias("level"))
        .agg(F.count("*").alias("row_count"))
        .select(label_by_position(columns).alias("column_name"), "level", "row_count")
    )


def profile_key_skew(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null count, exact distinct count and most frequent value of each candidate key."""
    # A zero-count null row keeps each key in the report even when the table is empty.
    placeholder_df = create_literal_df(
        df.sparkSession,
        [(key, None, 0) for key in keys],
        "column_name string, level string, row_count bigint",
    )
    return (
        count_levels(df, keys)
        .unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(row_count) AS all_rows"),
            F.expr("sum(row_count) FILTER (WHERE level IS NULL) AS null_rows"),
            F.expr("count(level) AS distinct_values"),
            F.expr(
                "min((-row_count, level, row_count)) FILTER (WHERE level IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "column_name AS key_name",
            "null_rows",
            "distinct_values",
            "top.level AS top_value",
            "top.row_count AS top_rows",
            "try_divide(top.row_count, all_rows) AS top_share",
        )
    )


def count_key_matches(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return `left_rows` and `right_rows` for each `key` value in the left table, including null.

    Both sides are aggregated before the join, so hot keys cause neither skew nor row explosion.
    """
    left_counts = left.groupBy(F.col(left_key).alias("key")).agg(
        F.count("*").alias("left_rows")
    )
    right_counts = right.groupBy(F.col(right_key).alias("key")).agg(
        F.count("*").alias("right_rows")
    )
    return left_counts.join(right_counts, "key", "left").fillna(0, "right_rows")


def count_orphans(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Count the rows an inner join to `parent_df` would drop due to a null or unmatched key."""
    is_orphan = "key IS NOT NULL AND right_rows = 0"
    return count_key_matches(df, key, parent_df, key).selectExpr(
        "coalesce(sum(left_rows), 0) AS row_count",
        "coalesce(sum(left_rows) FILTER (WHERE key IS NULL), 0) AS null_rows",
        f"coalesce(sum(left_rows) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )
