"""Predefined survival analysis queries over a folder containing the `churn_accounts` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.churn import job, models, stream
from cohortlens.churn.cohort import FACTORS, build_survival_table, with_survival_columns
from cohortlens.churn.covariates import (
    AFT_INDICATORS,
    COX_INDICATORS,
    build_indicator_columns,
    names,
)
from cohortlens.churn.models import CohortCounts, fit_churn_aft, fit_churn_cox
from cohortlens.churn.queries import TABLE, silver_table
from cohortlens.churn.value import value_customers
from cohortlens.functions.names import ColumnOrName
from cohortlens.functions.numbers import checked_bigint, finite
from cohortlens.plans.storage import run_folder
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.tables import load, table_path
from cohortlens.streaming.feeds import FileStreamSource
from cohortlens.survival.concordance import concordance
from cohortlens.survival.cox import check_proportional_hazards, fit_cox
from cohortlens.survival.cox_groups import fit_cox_by_group
from cohortlens.survival.kaplan_meier import (
    kaplan_meier,
    median_survival,
    restricted_mean,
)
from cohortlens.survival.logrank import pairwise_logrank
from cohortlens.survival.tables import aggregate_by_factors

HORIZONS = (6, 12, 24, 36, 60)
MIN_EVENTS_PER_MODEL = 30
_FACTOR_LEVEL_KEYS = ["factor", "level"]


def _load_cohort(
    spark: SparkSession, folder: str, *extra_columns: ColumnOrName
) -> DataFrame:
    return build_survival_table(silver_table(spark, folder), *extra_columns)


def _cast_pair_counts(concordance_df: DataFrame) -> DataFrame:
    """Cast the exact decimal pair counts to bigint, which is enough for four billion subjects."""
    pair_columns = (name for name in concordance_df.columns if name.endswith("_pairs"))
    return concordance_df.withColumns(
        {name: checked_bigint(name) for name in pair_columns}
    )


def saved_customer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each active customer's expected months and revenue over five more years."""
    return value_customers(
        spark, table_path(folder, TABLE), run_folder(spark, "customer-values")
    )


def saved_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full churn study, write all results and return the key metrics."""
    return job.run_study(
        spark, table_path(folder, TABLE), run_folder(spark, "churn-study")
    )


def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the study's key metrics without writing any results."""
    return job.compute_study_results(load(spark, folder, TABLE)).metrics.as_table(spark)


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cohort's Kaplan-Meier curve and pointwise 95% confidence band from tenure 0."""
    return kaplan_meier(_load_cohort(spark, folder), also_at=[0], alpha=0.05)


def saved_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Write the retention curve as CSV sorted by time, then read it back."""
    output_dir = run_folder(spark, "churn")
    curve_df = job.save_csv(
        retention_curve(spark, folder), output_dir, "survival_curve", "time"
    )
    return read_csv(spark, f"{output_dir}/survival_curve", curve_df.schema)


def streamed_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accounts as a stream and return the latest published retention curve."""
    source = FileStreamSource(table_path(folder, TABLE))
    return stream.maintain_curve(spark, source, run_folder(spark, "retention-stream"))


def bands_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and 95% confidence bands by gender, to plot alongside the log-rank test."""
    curves_df = kaplan_meier(
        _load_cohort(spark, folder, "gender"), ["gender"], also_at=[0], alpha=0.05
    )
    return curves_df.select("gender", "time", "survival", "ci_lower", "ci_upper")


def median_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's size, churn count and median lifetime in months."""
    median_df = median_survival(kaplan_meier(_load_cohort(spark, folder)))
    return median_df.withColumnRenamed("median", "median_tenure")


def curves_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a retention curve for each level of each customer factor."""
    level_counts_df = aggregate_by_factors(
        _load_cohort(spark, folder, *FACTORS), FACTORS
    )
    return kaplan_meier(level_counts_df, _FACTOR_LEVEL_KEYS, also_at=[0]).drop(
        "censored"
    )


def medians_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median lifetime for each factor level and for the whole cohort, labeled `all`."""
    survival_df = _load_cohort(spark, folder, *FACTORS, F.lit("all").alias("all"))
    curves_df = kaplan_meier(
        aggregate_by_factors(survival_df, [*FACTORS, "all"]), _FACTOR_LEVEL_KEYS
    )
    return median_survival(curves_df, _FACTOR_LEVEL_KEYS).withColumnRenamed(
        "median", "median_tenure"
    )


def mean_lifetimes_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the restricted mean survival time over the first 60 months for each factor level."""
    curves_df = kaplan_meier(
        aggregate_by_factors(_load_cohort(spark, folder, *FACTORS), FACTORS),
        _FACTOR_LEVEL_KEYS,
    )
    return restricted_mean(curves_df, max(HORIZONS), _FACTOR_LEVEL_KEYS)


def retention_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention at fixed horizons, grouped by contract type and internet service."""
    group_keys = ["contract", "internet_service"]
    survival_df = build_survival_table(
        with_survival_columns(load(spark, folder, TABLE)), *group_keys
    )
    curves_df = kaplan_meier(survival_df, group_keys, also_at=HORIZONS).filter(
        F.col("time").isin(*HORIZONS)
    )
    return curves_df.selectExpr(
        *group_keys, "int(time) AS horizon", "at_risk", "survival"
    )


def logrank_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Run pairwise log-rank tests between genders."""
    return pairwise_logrank(_load_cohort(spark, folder, "gender"), "gender")


def logrank_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Run pairwise log-rank tests between contract types, across all customers."""
    survival_df = build_survival_table(
        with_survival_columns(load(spark, folder, TABLE)), "contract"
    )
    return pairwise_logrank(survival_df, "contract")


def logrank_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Run pairwise log-rank tests between the levels of each customer factor."""
    level_counts_df = aggregate_by_factors(
        _load_cohort(spark, folder, *FACTORS), FACTORS
    )
    return pairwise_logrank(level_counts_df, "level", ["factor"])


def charge_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the concordance index using monthly charges as the churn risk score."""
    survival_df = _load_cohort(spark, folder, finite("monthly_charges").alias("charge"))
    return _cast_pair_counts(concordance(survival_df, "charge"))


def cox_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Cox model's coefficients and their standard errors."""
    model = fit_cox(
        _load_cohort(spark, folder, *build_indicator_columns(COX_INDICATORS)),
        names(COX_INDICATORS),
    )
    return model.summary(spark).select("covariate", "coef", "se")


def cox_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the Cox model; write and return its hazard ratios, confidence intervals and p-values."""
    model = fit_cox(
        _load_cohort(spark, folder, *build_indicator_columns(COX_INDICATORS)),
        names(COX_INDICATORS),
    )
    return job.save_csv(model.summary(spark), run_folder(spark, "churn"), "cox_summary")


def cox_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Harrell's C-index on the Cox model's training data, with pair counts as decimals."""
    counts = CohortCounts(silver_table(spark, folder), COX_INDICATORS)
    return models.cox_concordance(counts, fit_churn_cox(counts))


def cox_fit_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Cox model's fitted and null log-likelihoods and its concordance index."""
    counts = CohortCounts(silver_table(spark, folder), COX_INDICATORS)
    model = fit_churn_cox(counts)
    return _cast_pair_counts(models.cox_concordance(counts, model)).select(
        F.lit(model.subjects).cast("bigint").alias("subjects"),
        F.lit(model.events).cast("bigint").alias("events"),
        F.lit(model.log_likelihood).alias("log_likelihood"),
        F.lit(model.null_log_likelihood).alias("null_log_likelihood"),
        "*",
    )


def cox_baseline_hazard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Cox model's monthly baseline hazard and survival (all covariates at zero)."""
    counts = CohortCounts(silver_table(spark, folder), COX_INDICATORS)
    return fit_churn_cox(counts).baseline_hazard(counts.from_zero)


def cox_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed first-year retention for each Cox risk group."""
    return models.compute_cox_calibration(silver_table(spark, folder))


def cox_wide_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Cox model to all contract types with sixteen covariates, including monthly charges."""
    model = models.fit_wide_cox(load(spark, folder, TABLE))
    return model.summary(spark).select("covariate", "coef", "exp_coef", "se")


def cox_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate Cox model for each payment method with enough churn events."""
    survival_df = _load_cohort(
        spark, folder, "payment_method", *build_indicator_columns(COX_INDICATORS)
    )
    return fit_cox_by_group(
        survival_df, names(COX_INDICATORS), "payment_method", MIN_EVENTS_PER_MODEL
    )


def cox_assumption_check(spark: SparkSession, folder: str) -> DataFrame:
    """Test the proportional hazards assumption for each covariate of the Cox model."""
    return check_proportional_hazards(
        _load_cohort(spark, folder, *build_indicator_columns(COX_INDICATORS)),
        names(COX_INDICATORS),
    )


def cox_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every remaining customer's relative hazard and chance of leaving within twelve months."""
    return models.predict_churn_risk(silver_table(spark, folder))


def cox_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Cox model's held-out concordance index using four-fold cross-validation."""
    return models.cross_validate(silver_table(spark, folder))


def aft_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log-logistic model's parameters and their standard errors."""
    model = fit_churn_aft(CohortCounts(silver_table(spark, folder), AFT_INDICATORS))
    return model.summary(spark).select("param", "covariate", "coef", "se")


def aft_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the AFT model; write and return its coefficients, confidence intervals and p-values."""
    model = fit_churn_aft(CohortCounts(silver_table(spark, folder), AFT_INDICATORS))
    return job.save_csv(model.summary(spark), run_folder(spark, "churn"), "aft_summary")


def aft_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log-logistic model's log-likelihood, split into event and censored terms."""
    counts = CohortCounts(silver_table(spark, folder), AFT_INDICATORS)
    model = fit_churn_aft(counts)
    return model.log_likelihood_parts(counts.positive).select(
        F.lit(model.subjects).cast("bigint").alias("subjects"),
        F.lit(model.events).cast("bigint").alias("events"),
        F.lit(model.shape).alias("shape"),
        "*",
    )


def aft_lifetime_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every remaining customer's median lifetime and chance of staying another year."""
    return models.predict_lifetimes(silver_table(spark, folder))


def aft_beside_kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the log-logistic model's mean survival curve with Kaplan-Meier to check its fit."""
    return models.compare_aft_to_kaplan_meier(silver_table(spark, folder))
