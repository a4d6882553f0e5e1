"""Lifetime value of active customers: monthly charges times expected remaining months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.churn.cohort import build_silver_table, build_survival_table
from cohortlens.churn.covariates import AFT_INDICATORS, build_indicator_columns, names
from cohortlens.churn.job import save_csv
from cohortlens.functions.numbers import finite
from cohortlens.sources.tables import read_job_input, write_table
from cohortlens.survival.aft import LogLogisticModel, fit_log_logistic

HORIZON_MONTHS = 60
LOG_CHARGES = "log_monthly_charges"


def customer_values(
    accounts_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> tuple[DataFrame, LogLogisticModel]:
    """Return each active customer's expected months and revenue within `horizon`, and the model.

    Retention is estimated by a log-logistic model of the service indicators and log monthly
    charges. Only cohort rows with positive tenure and a finite, positive charge are used for
    fitting and scoring. Revenue is not discounted. Raises `FitError` if there is no unique finite
    fit.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, not {horizon}")
    silver_df = build_silver_table(accounts_df).withColumn(
        "monthly_charges", finite("monthly_charges")
    )
    survival_df = build_survival_table(
        silver_df.filter("tenure > 0 AND monthly_charges > 0"),
        "customer_id",
        "monthly_charges",
        F.log("monthly_charges").alias(LOG_CHARGES),
        *build_indicator_columns(AFT_INDICATORS),
    )
    model = fit_log_logistic(
        survival_df, [LOG_CHARGES, *names(AFT_INDICATORS)], collapse=False
    )
    active_df = survival_df.filter("censored > 0").select(
        "customer_id",
        F.col("time").alias("tenure"),
        "monthly_charges",
        model.expected_periods("time", horizon).alias("expected_months"),
    )
    return (
        active_df.selectExpr(
            "*", "monthly_charges * expected_months AS lifetime_value"
        ),
        model,
    )


def value_customers(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    horizon: int = HORIZON_MONTHS,
    schema: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Write and return the `customer_values` table, and write the model's `coefficients` as CSV.

    `input_path` is Parquet or CSV with a header. Existing outputs are overwritten unless the fit
    fails.
    """
    accounts_df = read_job_input(spark, input_path, schema, multiline=multiline)
    lifetime_values_df, model = customer_values(accounts_df, horizon)
    output_df = write_table(lifetime_values_df, f"{output_dir}/customer_values")
    save_csv(model.summary(spark), output_dir, "coefficients")
    return output_df
