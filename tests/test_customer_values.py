"""Tests for customer lifetime values: comparison with a NumPy reference fit, and job outputs."""

import numpy as np
import pytest

from cohortlens.churn.covariates import AFT_INDICATORS
from cohortlens.churn.survival_queries import saved_customer_values
from cohortlens.churn.value import LOG_CHARGES, customer_values, value_customers
from cohortlens.cli import build_parser
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.tables import load, table_path
from cohortlens.survival.newton import FitError
from tests import textbook
from tests.helpers import assert_same_rows, connect_duckdb

INDICATORS_SQL = ", ".join(
    f"coalesce({ind.source} = '{ind.level}', false)::INT" for ind in AFT_INDICATORS
)
PAYING_CUSTOMERS_SQL = f"""
    SELECT customer_id, monthly_charges, tenure::DOUBLE, (churn = 'Yes')::INT,
           ln(monthly_charges), {INDICATORS_SQL}
    FROM churn_accounts
    WHERE contract = 'Month-to-month' AND internet_service != 'No' AND churn IN ('Yes', 'No')
      AND tenure > 0 AND monthly_charges > 0 AND isfinite(monthly_charges)
"""


def test_values_match_numpy_reference(spark, awkward, either_size):
    with connect_duckdb(awkward) as connection:
        rows = connection.sql(PAYING_CUSTOMERS_SQL).fetchall()
    subjects = textbook.Subjects.of([row[2:] for row in rows])
    intercept, *slopes, log_shape = textbook.fit_reference_log_logistic(subjects)[0]
    expected = []
    for customer_id, charge, tenure, churned, *x in rows:
        times = tenure + np.arange(61)
        survival = 1 / (
            1 + (times / np.exp(intercept + np.dot(x, slopes))) ** np.exp(log_shape)
        )
        months = float(survival[1:].sum() / survival[0])
        if not churned:
            expected.append((customer_id, tenure, charge, months, charge * months))
    assert_same_rows(saved_customer_values(spark, awkward), expected, 1e-6)


def test_doubling_all_charges_doubles_every_value(spark, tiny):
    accounts = load(spark, tiny, "churn_accounts")
    baseline, _ = customer_values(accounts)
    doubled_charges = 2 * accounts["monthly_charges"]
    actual, _ = customer_values(accounts.withColumn("monthly_charges", doubled_charges))
    expected = baseline.selectExpr("customer_id", "2 * lifetime_value")
    assert_same_rows(actual.select("customer_id", "lifetime_value"), expected, 1e-7)


def test_rerun_overwrites_outputs_unless_fit_fails(spark, tiny, empty, tmp_path):
    source = table_path(tiny, "churn_accounts")
    output = str(tmp_path)
    customer_count = value_customers(spark, source, output).count()
    args = build_parser().parse_args(
        ["value-customers", source, output, "--horizon", "1"]
    )
    args.run(spark, args)
    with pytest.raises(FitError):
        value_customers(spark, table_path(empty, "churn_accounts"), output)
    with pytest.raises(ValueError, match="horizon"):
        value_customers(spark, source, output, horizon=0)

    output_df = spark.read.parquet(f"{output}/customer_values")
    assert (
        output_df.count()
        == output_df.filter("expected_months BETWEEN 0 AND 1").count()
        == customer_count
    )
    covariates = [
        row.covariate for row in read_csv(spark, f"{output}/coefficients").collect()
    ]
    assert LOG_CHARGES in covariates and len(covariates) == len(AFT_INDICATORS) + 3
