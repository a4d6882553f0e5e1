"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.storage import ROWS_PER_TASK_KEY

# Force the large-table execution plans (slices, blocks and salted joins) on small test data.
LARGE_TABLE_SETTINGS = {
    ROWS_PER_TASK_KEY: 30,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query's, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a relative tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(
                _close(a, b, tolerance)
                for a, b in zip(actual_row, expected_row, strict=True)
            )
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so rounding error cannot reorder rows that differ in them."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected
