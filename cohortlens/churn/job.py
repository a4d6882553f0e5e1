"""Entry points for the churn study."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlens.churn.cohort import build_silver_table
from cohortlens.churn.covariates import AFT_INDICATORS, COX_INDICATORS
from cohortlens.churn.models import (
    CohortCounts,
    cox_concordance,
    fit_churn_aft,
    fit_churn_cox,
)
from cohortlens.operators.encoding import (
    Indicator,
    find_indicators,
    build_indicator_lookup,
    one_hot_encode,
)
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.overlap import run_concurrently
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.files import write_text
from cohortlens.sources.tables import read_job_input, write_table
from cohortlens.survival.aft import LogLogisticModel
from cohortlens.survival.cox import CoxModel
from cohortlens.survival.kaplan_meier import kaplan_meier, median_survival
from cohortlens.survival.logrank import pairwise_logrank

ENCODED_COLUMNS = (
    "dependents",
    "internet_service",
    "online_backup",
    "tech_support",
    "paperless_billing",
)


class KeyMetrics(NamedTuple):
    """Summary metrics for the churn study."""

    raw_rows: int
    silver_rows: int
    km_median: float | None
    cox_concordance: float | None
    aft_log_likelihood: float

    def as_table(self, spark: SparkSession) -> DataFrame:
        schema = (
            "raw_rows bigint, silver_rows bigint, km_median double, cox_concordance double, "
            "aft_log_likelihood double"
        )
        return create_literal_df(spark, [self], schema)


@dataclass(frozen=True)
class StudyResults:
    """DataFrames, fitted models and metrics produced by the churn study."""

    silver: DataFrame
    curve: DataFrame
    gender_tests: DataFrame
    cox: CoxModel
    aft: LogLogisticModel
    metrics: KeyMetrics


def compute_study_results(accounts_df: DataFrame) -> StudyResults:
    """Clean the raw accounts, estimate retention, compare genders and fit both survival models.

    All estimates are computed from a single scan. Raises `FitError` if a model has no unique
    finite fit.
    """
    silver_df = build_silver_table(accounts_df)
    counts = CohortCounts(silver_df, COX_INDICATORS + AFT_INDICATORS, "gender")

    def fit_and_evaluate_cox() -> tuple[CoxModel, float | None]:
        model = fit_churn_cox(counts)
        return model, cox_concordance(counts, model).first()["concordance"]

    def compute_curve_and_median() -> tuple[DataFrame, float | None]:
        curve_df = kaplan_meier(counts.from_zero, also_at=[0], alpha=0.05)
        return curve_df, median_survival(curve_df).first()["median"]

    (
        (cox_model, concordance),
        (curve_df, median),
        aft_model,
        gender_tests_df,
        raw_count,
        silver_count,
    ) = run_concurrently(
        accounts_df.sparkSession,
        fit_and_evaluate_cox,
        compute_curve_and_median,
        lambda: fit_churn_aft(counts),
        lambda: pairwise_logrank(counts.from_zero, "gender"),
        accounts_df.count,
        counts.rows,
    )
    metrics = KeyMetrics(
        raw_count, silver_count, median, concordance, aft_model.log_likelihood
    )
    return StudyResults(
        silver_df, curve_df, gender_tests_df, cox_model, aft_model, metrics
    )


def run_study(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    schema: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Run the full study, write all results and return the key metrics as a single row.

    `input_path` is Parquet or CSV with a header. CSV types are inferred unless `schema` is given.
    Both models are fitted before anything is written, so a `FitError` leaves existing outputs
    unchanged. Otherwise the following are overwritten:

    * `silver`, `survival_curve`, `logrank_gender`, `cox_summary` and `aft_summary`, as CSV;
    * `median.txt` and `key_metrics.txt`.
    """
    results = compute_study_results(
        read_job_input(spark, input_path, schema, multiline=multiline)
    )
    run_concurrently(
        spark,
        lambda: save_csv(results.silver, output_dir, "silver"),
        lambda: save_csv(results.curve, output_dir, "survival_curve", "time"),
        lambda: save_csv(
            results.gender_tests, output_dir, "logrank_gender", "group_a", "group_b"
        ),
        lambda: save_csv(results.cox.summary(spark), output_dir, "cox_summary"),
        lambda: save_csv(results.aft.summary(spark), output_dir, "aft_summary"),
    )

    metrics = results.metrics
    median_line = f"Median tenure in months: {_format_metric(metrics.km_median)}\n"
    write_text(spark, f"{output_dir}/median.txt", median_line)
    write_text(
        spark,
        f"{output_dir}/key_metrics.txt",
        f"Raw rows: {metrics.raw_rows}\n"
        f"Silver rows: {metrics.silver_rows}\n"
        f"{median_line}"
        f"Concordance of the Cox model: {_format_metric(metrics.cox_concordance)}\n"
        f"Log-likelihood of the log-logistic model: {_format_metric(metrics.aft_log_likelihood)}\n"
        f"Rows left out of the log-logistic model: {metrics.silver_rows - results.aft.subjects}\n",
    )
    return metrics.as_table(spark)


def encode_cohort(
    silver_df: DataFrame, output_dir: str, columns: tuple[str, ...] = ENCODED_COLUMNS
) -> tuple[DataFrame, list[Indicator]]:
    """Write the one-hot encoded cohort to `encoded` and its indicator lookup CSV to `legend`."""
    indicators = find_indicators(silver_df, columns)
    save_csv(
        build_indicator_lookup(silver_df.sparkSession, indicators), output_dir, "legend"
    )
    encoded_df = one_hot_encode(
        silver_df.select("customer_id", "tenure", "churn", *columns), indicators
    )
    return write_table(encoded_df, f"{output_dir}/encoded"), indicators


def save_csv(
    df: DataFrame, output_dir: str, name: str, *sort_columns: str
) -> DataFrame:
    """Write `df` as CSV with a byte order mark for spreadsheet compatibility, and return `df`."""
    write_csv(df, f"{output_dir}/{name}", sort_columns, byte_order_mark=True)
    return df


def _format_metric(value: float | None) -> str:
    return "n/a" if value is None else f"{value:.4f}"
