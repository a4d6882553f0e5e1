"""Run SQL over named tables and validate generated SQL against a reference query."""

from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens.operators.reconcile import compare_multisets, schemas_compatible
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.storage import snapshot

_VERDICT_SCHEMA = "candidate string, verdict string, missing_rows bigint, extra_rows bigint, detail string"
# SQLSTATE classes for errors caused by the query: unsupported feature, cardinality violation, data
# exception, syntax or access error, program limit exceeded, and user-raised error.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a session-scoped temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame],
    **parameters: object,
) -> DataFrame:
    """Run a query over the named tables, binding its `:name` markers to `parameters`."""
    register_views(tables)
    return spark.sql(text, args=parameters)


def check_candidates(
    spark: SparkSession,
    reference_sql: str,
    candidates: Mapping[str, str],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run each candidate query and compare its result with that of the reference query.

    The verdict is `match`, `mismatch` or, if planning or execution fails, `error`. A query error
    does not stop the other candidates, but cluster and storage failures are raised. Candidates run
    as subqueries, so a command such as `DROP TABLE` is an error and has no effect. This is not a
    sandbox: a candidate can read anything the session can.
    """
    register_views(tables)
    expected = snapshot(_run_as_subquery(spark, reference_sql))
    checks = (
        partial(_evaluate_candidate, expected, text) for text in candidates.values()
    )
    verdicts = zip(candidates, run_concurrently(spark, *checks), strict=True)
    return create_literal_df(
        spark, [(name, *verdict) for name, verdict in verdicts], _VERDICT_SCHEMA
    )


def _run_as_subquery(spark: SparkSession, text: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)")


def _evaluate_candidate(
    expected: DataFrame, text: str
) -> tuple[str, int | None, int | None, str]:
    try:
        actual = _run_as_subquery(expected.sparkSession, text)
        counts = compare_multisets(expected, actual).first()
    except PySparkException as error:
        if not _is_query_error(error):
            raise
        return "error", None, None, str(error).strip().splitlines()[0]
    if counts.missing_rows == counts.extra_rows == 0:
        return "match", 0, 0, f"all {counts.expected_rows} rows agree"
    cause = (
        _diagnose_mismatch(counts)
        if schemas_compatible(expected, actual)
        else _describe_schema_mismatch(expected, actual)
    )
    return "mismatch", counts.missing_rows, counts.extra_rows, cause


def _is_query_error(error: PySparkException) -> bool:
    sql_state = error.getSqlState() or ""
    return isinstance(error, AnalysisException) or sql_state.startswith(
        _QUERY_ERROR_SQLSTATE_CLASSES
    )


def _describe_schema_mismatch(expected: DataFrame, actual: DataFrame) -> str:
    return f"returns {actual.schema.simpleString()} instead of {expected.schema.simpleString()}"


def _diagnose_mismatch(counts: Row) -> str:
    if counts.actual_rows == 0:
        return (
            "returns no rows: a filter may assume a category value that does not occur"
        )
    if counts.actual_rows == counts.expected_rows:
        return "returns as many rows but other values: check the aggregation"
    return (
        f"returns {counts.actual_rows} rows instead of {counts.expected_rows}: "
        "check the filters, joins and grouping"
    )
