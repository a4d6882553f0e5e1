"""Predefined data preparation queries over a folder containing the `churn_accounts` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.churn import cohort, job
from cohortlens.churn.covariates import (
    AFT_INDICATORS,
    COX_INDICATORS,
    sanitize_indicator_names,
)
from cohortlens.functions.numbers import finite, parse_decimal
from cohortlens.functions.text import map_labels
from cohortlens.operators.encoding import (
    build_design_matrix,
    find_indicators,
    one_hot_encode,
    with_indicator_digits,
)
from cohortlens.operators.groups import with_share
from cohortlens.operators.profiling import count_levels
from cohortlens.operators.sql import check_candidates
from cohortlens.plans.storage import run_folder
from cohortlens.sources.tables import load

TABLE = "churn_accounts"
FREE_TEXT_COLUMNS = ("customer_id", "total_charges")

_CHURN_BY_CONTRACT_TEMPLATE = (
    "SELECT contract, {measure} FROM churn_accounts WHERE {condition} GROUP BY contract"
)
REFERENCE_SQL = _CHURN_BY_CONTRACT_TEMPLATE.format(
    measure="count(*)", condition="churn = 'Yes'"
)
# One equivalent query, followed by three typical errors in generated SQL.
CANDIDATE_SQL = {
    "rephrased": _CHURN_BY_CONTRACT_TEMPLATE.format(
        measure="sum(1)", condition="churn = 'Yes'"
    ),
    "wrong_column": _CHURN_BY_CONTRACT_TEMPLATE.format(
        measure="count(*)", condition="churned = 'Yes'"
    ),
    "wrong_aggregate": _CHURN_BY_CONTRACT_TEMPLATE.format(
        measure="count(DISTINCT tenure)", condition="churn = 'Yes'"
    ),
    "wrong_category": _CHURN_BY_CONTRACT_TEMPLATE.format(
        measure="count(*)", condition="churn = 'True'"
    ),
}


def silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned table of month-to-month internet customers."""
    return cohort.build_silver_table(load(spark, folder, TABLE))


def saved_silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver table as CSV and return it."""
    return job.save_csv(
        silver_table(spark, folder), run_folder(spark, "churn"), "silver"
    )


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and the retained rows a model cannot use."""
    return cohort.compute_cohort_funnel(load(spark, folder, TABLE))


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct values of each categorical column with their counts and proportions."""
    accounts_df = load(spark, folder, TABLE).drop(*FREE_TEXT_COLUMNS)
    categorical_columns = [
        name for name, data_type in accounts_df.dtypes if data_type == "string"
    ]
    return with_share(
        count_levels(accounts_df, categorical_columns), "row_count", ["column_name"]
    )


def encoded_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort with five categorical columns one-hot encoded."""
    columns = job.ENCODED_COLUMNS
    silver_df = silver_table(spark, folder).select(
        "customer_id", "tenure", "churn", *columns
    )
    return one_hot_encode(silver_df, find_indicators(silver_df, columns))


def indicator_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the encoded cohort and its lookup table; return each row's indicators as one string."""
    silver_df = silver_table(spark, folder)
    _, indicators = job.encode_cohort(silver_df, run_folder(spark, "churn"))
    encoded_df = with_indicator_digits(silver_df, indicators, "indicators")
    return encoded_df.select("customer_id", "tenure", "churn", "indicators")


def cox_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Cox model's design matrix: the outcome and four indicators."""
    silver_df = silver_table(spark, folder)
    return build_design_matrix(
        silver_df,
        "customer_id",
        "tenure",
        "churn",
        sanitize_indicator_names(COX_INDICATORS),
    )


def aft_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the accelerated failure time model's design matrix: the outcome and nine indicators."""
    silver_df = silver_table(spark, folder)
    return build_design_matrix(
        silver_df,
        "customer_id",
        "tenure",
        "churn",
        sanitize_indicator_names(AFT_INDICATORS),
    )


def all_contracts_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a combined Cox and AFT design matrix for all contracts, dropping incomplete rows."""
    accounts_df = cohort.with_survival_columns(load(spark, folder, TABLE))
    return build_design_matrix(
        accounts_df,
        "customer_id",
        "tenure",
        "churn",
        sanitize_indicator_names(COX_INDICATORS + AFT_INDICATORS),
    )


def generated_sql_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate four candidate churn-by-contract queries against the reference query."""
    return check_candidates(
        spark, REFERENCE_SQL, CANDIDATE_SQL, {TABLE: load(spark, folder, TABLE)}
    )


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source rows before cleaning."""
    return load(spark, folder, TABLE).agg(F.count("*").alias("raw_rows"))


def accounts_with_numeric_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accounts with an added numeric column for total charges."""
    return cohort.with_numeric_charges(load(spark, folder, TABLE))


def account_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's tenure and charges as doubles, with invalid values set to null."""
    measures = (finite(name).alias(name) for name in ("tenure", "monthly_charges"))
    total_charges = parse_decimal("total_charges").alias("total_charges")
    return load(spark, folder, TABLE).select("customer_id", *measures, total_charges)


def churn_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's churn label and its code: 1, 0, or null for an unrecognized label."""
    churn_code = map_labels("churn", cohort.CHURN_CODES).alias("churn_code")
    return load(spark, folder, TABLE).select("customer_id", "churn", churn_code)


def internet_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that are known to have internet service."""
    return load(spark, folder, TABLE).filter(
        cohort.build_cohort_filters()["no_internet"]
    )


def known_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return tenure and churn code for accounts where both are non-null."""
    accounts_df = cohort.with_survival_columns(load(spark, folder, TABLE))
    return accounts_df.select("customer_id", "tenure", "churn").dropna(
        subset=["tenure", "churn"]
    )


def cohort_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's outcomes with the column names that other survival tools expect."""
    column_mapping = {"customer_id": "subject", "tenure": "duration", "churn": "event"}
    return (
        silver_table(spark, folder)
        .select(*column_mapping)
        .withColumnsRenamed(column_mapping)
    )
