"""Fitting, evaluation and scoring for the churn cohort's Cox and log-logistic survival models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.churn.cohort import build_survival_table, with_survival_columns
from cohortlens.churn.covariates import (
    AFT_INDICATORS,
    COX_INDICATORS,
    WIDE_COX_INDICATORS,
    build_indicator_columns,
    names,
)
from cohortlens.functions.names import quoted
from cohortlens.functions.numbers import finite
from cohortlens.operators.encoding import Indicator
from cohortlens.operators.groups import with_group_aggregates
from cohortlens.plans.storage import summary_snapshot
from cohortlens.survival.aft import LogLogisticModel, fit_log_logistic
from cohortlens.survival.concordance import concordance
from cohortlens.survival.cox import CoxModel, fit_cox
from cohortlens.survival.cox_groups import cross_validate_cox
from cohortlens.survival.kaplan_meier import kaplan_meier

log = logging.getLogger(__name__)

HORIZON_MONTHS = 12


class CohortCounts:
    """Event and censoring counts by tenure and indicators, from a single scan of the silver table.

    These aggregates hold everything the models need, and their size does not grow with the number
    of customers.
    """

    def __init__(
        self, silver_df: DataFrame, indicators: Sequence[Indicator], *extra_keys: str
    ) -> None:
        counts_df = silver_df.groupBy(
            F.col("tenure").alias("time"),
            *build_indicator_columns(indicators),
            *extra_keys,
        ).agg(F.sum("churn").alias("events"), F.expr("sum(1 - churn) AS censored"))
        self._counts = summary_snapshot(counts_df)

    @property
    def from_zero(self) -> DataFrame:
        """The survival table filtered to tenure >= 0, for curves, tests and the Cox model."""
        return self._counts.filter("time >= 0")

    @property
    def positive(self) -> DataFrame:
        """The survival table filtered to tenure > 0, as the log-logistic model uses log(tenure)."""
        return self._counts.filter("time > 0")

    def rows(self, condition: str = "true") -> int:
        """Count the silver rows that match a SQL condition."""
        return (
            self._counts.filter(condition)
            .selectExpr("sum(events + censored)")
            .first()[0]
            or 0
        )


def fit_churn_cox(counts: CohortCounts) -> CoxModel:
    """Fit the Cox proportional hazards model."""
    return fit_cox(counts.from_zero, names(COX_INDICATORS))


def fit_churn_aft(counts: CohortCounts) -> LogLogisticModel:
    """Fit the log-logistic model, logging a warning if rows with tenure <= 0 are excluded."""
    if excluded_count := counts.rows("time <= 0"):
        log.warning(
            "The log-logistic model leaves out %d rows with tenure 0 or less",
            excluded_count,
        )
    return fit_log_logistic(counts.positive, names(AFT_INDICATORS))


def fit_wide_cox(accounts_df: DataFrame) -> CoxModel:
    """Fit a Cox model across all contract types, using monthly charges and fifteen indicators."""
    charges = finite("monthly_charges").alias("monthly_charges")
    survival_df = build_survival_table(
        with_survival_columns(accounts_df),
        charges,
        *build_indicator_columns(WIDE_COX_INDICATORS),
    )
    return fit_cox(
        survival_df, ["monthly_charges", *names(WIDE_COX_INDICATORS)], collapse=False
    )


def cox_concordance(counts: CohortCounts, model: CoxModel) -> DataFrame:
    """Compute the Cox model's concordance index on its training data."""
    return concordance(counts.from_zero.withColumn("risk", model.risk()), "risk")


def compute_cox_calibration(silver_df: DataFrame) -> DataFrame:
    """Compare predicted and Kaplan-Meier first-year retention for each Cox risk score.

    The result includes the Kaplan-Meier confidence interval. Concordance only measures how well
    the model ranks customers; this checks whether its probabilities are calibrated.
    """
    counts = CohortCounts(silver_df, COX_INDICATORS)
    model = fit_churn_cox(counts)
    scored_df = counts.from_zero.withColumn("relative_hazard", F.exp(model.risk()))
    curves_df = kaplan_meier(
        scored_df, ["relative_hazard"], also_at=[HORIZON_MONTHS], alpha=0.05
    )
    first_year_hazard_df = model.baseline_hazard(counts.from_zero).filter(
        F.col("time") <= HORIZON_MONTHS
    )
    return with_group_aggregates(
        curves_df.filter(F.col("time") == HORIZON_MONTHS),
        {"baseline": F.sum("hazard")},
        among=first_year_hazard_df,
    ).selectExpr(
        "relative_hazard",
        "exp(-relative_hazard * coalesce(baseline, 0)) AS predicted",
        "survival AS observed",
        "ci_lower",
        "ci_upper",
    )


def cross_validate(silver_df: DataFrame, num_folds: int = 4) -> DataFrame:
    """Compute the Cox model's concordance index on held-out folds.

    Folds are assigned from the first hex digit of the MD5 hash of `customer_id`, so a duplicated
    customer never appears in both the training and validation sets.
    """
    fold = F.expr(
        f"int(conv(left(md5(customer_id), 1), 16, 10)) % {num_folds:d} AS fold"
    )
    return cross_validate_cox(
        build_survival_table(silver_df, fold, *build_indicator_columns(COX_INDICATORS)),
        names(COX_INDICATORS),
        "fold",
        num_folds,
    )


def _get_active_customers(
    silver_df: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    return build_survival_table(
        silver_df.filter("churn = 0"),
        "customer_id",
        *build_indicator_columns(indicators),
    )


def predict_churn_risk(silver_df: DataFrame) -> DataFrame:
    """Predict each active customer's relative hazard and churn probability for the next year."""
    counts = CohortCounts(silver_df, COX_INDICATORS)
    model = fit_churn_cox(counts)
    scored_df = model.predict_event(
        _get_active_customers(silver_df, COX_INDICATORS),
        counts.from_zero,
        HORIZON_MONTHS,
    )
    return scored_df.selectExpr(
        "customer_id",
        "time AS tenure",
        "relative_hazard",
        "event_probability AS churn_12m",
    )


def predict_lifetimes(silver_df: DataFrame) -> DataFrame:
    """Predict each active customer's median lifetime and next-year retention probability."""
    model = fit_churn_aft(CohortCounts(silver_df, AFT_INDICATORS))
    return _get_active_customers(silver_df.filter("tenure > 0"), AFT_INDICATORS).select(
        "customer_id",
        F.col("time").alias("tenure"),
        model.median().alias("median_lifetime"),
        model.retention("time", HORIZON_MONTHS).alias("retention_12m"),
    )


def compare_aft_to_kaplan_meier(silver_df: DataFrame) -> DataFrame:
    """Return Kaplan-Meier survival and the cohort's mean fitted AFT survival at each tenure."""
    counts = CohortCounts(silver_df, AFT_INDICATORS)
    model = fit_churn_aft(counts)
    # Nine indicators give at most 512 fitted curves, few enough to average in a single array.
    fitted_curves_df = (
        counts.positive.groupBy(*map(quoted, model.covariates))
        .agg((F.expr("sum(events + censored)") / model.subjects).alias("share"))
        .select(F.struct(model.median().alias("median"), "share").alias("curve"))
    )
    observed_df = with_group_aggregates(
        kaplan_meier(counts.positive),
        {"curves": F.sort_array(F.collect_list("curve"))},
        among=fitted_curves_df,
    )
    mean_survival = F.aggregate(
        "curves",
        F.lit(0.0),
        lambda acc, curve: acc
        + curve["share"] * model.survival("time", curve["median"]),
    )
    return observed_df.select(
        "time",
        F.col("survival").alias("km_survival"),
        mean_survival.alias("aft_survival"),
    )
