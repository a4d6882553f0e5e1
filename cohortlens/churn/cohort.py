"""Build the cohort of month-to-month internet customers from the raw subscriber export.

Strings are matched exactly. Rows are not deduplicated, so duplicates count as separate subjects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName
from cohortlens.functions.numbers import finite, parse_decimal
from cohortlens.functions.text import map_labels
from cohortlens.operators.cleaning import first_failed_check, all_checks_pass
from cohortlens.operators.groups import fill_missing_groups
from cohortlens.plans.literals import create_literal_df
from cohortlens.survival.tables import survival_table

SCHEMA = """
    customer_id string, gender string, senior_citizen int, partner string, dependents string,
    tenure int, phone_service string, multiple_lines string, internet_service string,
    online_security string, online_backup string, device_protection string, tech_support string,
    streaming_tv string, streaming_movies string, contract string, paperless_billing string,
    payment_method string, monthly_charges double, total_charges string, churn string
"""
CHURN_CODES = {"Yes": 1, "No": 0}
# Categorical customer attributes used to compare retention.
FACTORS = (
    "gender",
    "partner",
    "dependents",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "paperless_billing",
    "payment_method",
)


def build_cohort_filters() -> dict[str, Column]:
    """Return the cohort inclusion predicates, keyed by the exclusion reason for failing rows."""
    return {
        "other_contract": F.col("contract") == "Month-to-month",
        "no_internet": F.col("internet_service") != "No",
        "missing_tenure": finite("tenure").isNotNull(),
        "bad_label": F.col("churn").isin(*CHURN_CODES),
    }


def with_survival_columns(accounts: DataFrame) -> DataFrame:
    """Cast `tenure` to double and encode `churn` as 1 for "Yes", 0 for "No" and null otherwise."""
    survival_cols = {
        "tenure": finite("tenure"),
        "churn": map_labels("churn", CHURN_CODES),
    }
    return accounts.withColumns(survival_cols)


def with_numeric_charges(accounts: DataFrame) -> DataFrame:
    """Add `total_charges_num`, which is null where `total_charges` is not a valid number."""
    return accounts.withColumn("total_charges_num", parse_decimal("total_charges"))


def build_silver_table(accounts: DataFrame) -> DataFrame:
    """Return the cleaned cohort with all columns.

    Zero and negative tenures are kept. Supports streaming.
    """
    return with_numeric_charges(
        with_survival_columns(accounts.filter(all_checks_pass(build_cohort_filters())))
    )


def build_survival_table(customers: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Build the survival table for customers with an encoded outcome and non-negative tenure."""
    return survival_table(
        customers.filter("tenure >= 0"), "tenure", "churn", *extra_cols
    )


def compute_cohort_funnel(accounts: DataFrame) -> DataFrame:
    """Count raw rows by the first cohort filter they fail, or by tenure sign if they pass all."""
    tenure = finite("tenure")
    checks = build_cohort_filters() | {
        "negative_tenure": tenure >= 0,
        "zero_tenure": tenure > 0,
    }
    outcomes = [*checks, "positive_tenure"]
    outcome = F.coalesce(first_failed_check(checks), F.lit(outcomes[-1])).alias(
        "outcome"
    )
    counts = accounts.groupBy(outcome).agg(F.count("*").alias("row_count"))
    outcomes_df = create_literal_df(
        accounts.sparkSession, zip(outcomes), "outcome string"
    )
    stage = F.array_position(F.lit(outcomes), F.col("outcome")).cast("int")
    return fill_missing_groups(counts, outcomes_df).select(
        stage.alias("stage"), "outcome", "row_count"
    )
