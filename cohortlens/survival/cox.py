"""Unpenalised Cox proportional hazards regression, using Efron's method for tied times."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.distributions import p_value_columns
from cohortlens.plans.joins import join_lookup
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.ordered import OrderedTable
from cohortlens.survival.efron import partial_likelihood
from cohortlens.survival.newton import Likelihood, Optimum, is_singular, maximise
from cohortlens.survival.summary import linear_predictor, wald_summary
from cohortlens.survival.training import TrainingData, training_data


@dataclass(frozen=True)
class CoxModel:
    """A fitted model. `null_log_likelihood` is the log-likelihood with all coefficients at 0."""

    covariates: tuple[str, ...]
    coefficients: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    null_log_likelihood: float
    subjects: int
    events: int

    @property
    def standard_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def summary(self, spark: SparkSession, alpha: float = 0.05) -> DataFrame:
        """Return the coefficients with standard errors, confidence intervals and p-values.

        There is one row per covariate, and `exp_coef` is its hazard ratio.
        """
        rows = zip(
            self.covariates, self.coefficients, self.standard_errors, strict=True
        )
        estimates_df = create_literal_df(
            spark, rows, "covariate string, coef double, se double"
        )
        return wald_summary(estimates_df, alpha)

    def risk(self) -> Column:
        """Return a subject's log hazard, relative to a subject whose covariates are all 0."""
        return linear_predictor(self.covariates, self.coefficients)

    def baseline_hazard(self, table: DataFrame) -> DataFrame:
        """Estimate the baseline `hazard`, `cumulative_hazard` and `survival` at each time.

        Uses the Breslow estimator, with all covariates at 0.
        """
        return _compute_cumulative_hazard(
            self._exposure(table), ["time"]
        ).rows.selectExpr(
            "time",
            "events",
            "hazard",
            "cumulative_hazard",
            "exp(-cumulative_hazard) AS survival",
        )

    def predict_event(
        self, subjects_df: DataFrame, table: DataFrame, horizon: float
    ) -> DataFrame:
        """Score subjects who have survived to their `time`, using the baseline hazard of `table`.

        Adds `relative_hazard` and `event_probability`, the probability of an event within `horizon`.
        """
        # Add a zero-weight row at each time + horizon to look up the cumulative hazard there
        # without a range join. It sorts after any observed row with the same time.
        endpoints_df = self._exposure(table).selectExpr(
            "time AS start",
            f"""inline(array(
                (double(time) AS time, 0 AS is_end, events AS events, weight AS weight),
                (time + {float(horizon)!r}D AS time, 1 AS is_end, 0L AS events, 0D AS weight)))""",
        )
        timeline = _compute_cumulative_hazard(endpoints_df, ["time", "is_end", "start"])
        horizon_hazard_df = timeline.rows.groupBy(F.col("start").alias("time")).agg(
            F.expr("max(cumulative_hazard) - min(cumulative_hazard) AS _ahead")
        )
        return (
            join_lookup(
                subjects_df, horizon_hazard_df, ["time"], lookup_rows=timeline.size // 2
            )
            .withColumn("relative_hazard", F.exp(self.risk()))
            .withColumn(
                "event_probability", F.expr("abs(expm1(-relative_hazard * _ahead))")
            )
            .drop("_ahead")
        )

    def _exposure(self, table: DataFrame) -> DataFrame:
        weight = F.exp(self.risk()) * F.expr("events + censored")
        return (
            table.withColumn("weight", weight)
            .dropna(subset="weight")
            .groupBy("time")
            .agg(F.sum("events").alias("events"), F.sum("weight").alias("weight"))
        )


def _compute_cumulative_hazard(
    exposure_df: DataFrame, sort_cols: Sequence[str]
) -> OrderedTable:
    hazard = F.expr("if(events > 0, events / weight_at_risk, 0D)")
    return (
        OrderedTable.of(exposure_df, sort_cols)
        .with_running_sums({"weight_at_risk": F.col("weight")}, descending=True)
        .with_columns({"hazard": hazard})
        .with_running_sums({"cumulative_hazard": F.col("hazard")})
    )


def fit_cox(
    table: DataFrame, covariates: Sequence[str], collapse: bool = True
) -> CoxModel:
    """Fit the model to a survival table, or raise `FitError` if no unique finite fit exists.

    Covariates are numeric or boolean columns; rows with a missing covariate are dropped. Disable
    `collapse` if any is continuous: aggregating identical rows would then cost a shuffle without
    reducing the row count.
    """
    with _prepare_cox_data(table, covariates, collapse) as data:
        return fit_cox_from_blocks(data)


def fit_cox_from_blocks(data: TrainingData) -> CoxModel:
    """Fit the model to training data that is already split into blocks."""
    profile = data.profile
    optimum = _maximise_partial_likelihood(data)
    return CoxModel(
        covariates=profile.covariates,
        coefficients=optimum.parameters / profile.spread,
        covariance=np.linalg.inv(optimum.final.information)
        / np.outer(profile.spread, profile.spread),
        log_likelihood=optimum.final.value,
        null_log_likelihood=optimum.initial.value,
        subjects=profile.subjects,
        events=profile.events,
    )


def check_proportional_hazards(
    table: DataFrame, covariates: Sequence[str], collapse: bool = True
) -> DataFrame:
    """Fit the model, then test each covariate for a time-varying effect.

    This is the score test for a covariate-by-time interaction (Grambsch and Therneau 1994), using
    the exact information matrix. `test_statistic` and `p` are null where that matrix is singular.
    """
    with _prepare_cox_data(table, covariates, collapse) as data:
        likelihoods = partial_likelihood(
            data, _maximise_partial_likelihood(data).parameters, powers=3
        )
    statistics = [
        (name, _score_test(index, *likelihoods))
        for index, name in enumerate(covariates)
    ]
    results_df = create_literal_df(
        table.sparkSession, statistics, "covariate string, test_statistic double"
    )
    return results_df.withColumn("p", p_value_columns("test_statistic")["p"])


def _score_test(
    index: int,
    unweighted: Likelihood,
    time_weighted: Likelihood,
    time_squared_weighted: Likelihood,
) -> float | None:
    cross_info = time_weighted.information[index]
    interaction_info = time_squared_weighted.information[index, index]
    augmented_info = np.block(
        [[unweighted.information, cross_info[:, None]], [cross_info, interaction_info]]
    )
    if is_singular(augmented_info, np.diag(augmented_info)):
        return None
    score_variance = interaction_info - cross_info @ np.linalg.solve(
        unweighted.information, cross_info
    )
    return time_weighted.gradient[index] ** 2 / score_variance


def _prepare_cox_data(
    table: DataFrame, covariates: Sequence[str], collapse: bool
) -> AbstractContextManager[TrainingData]:
    if not covariates:
        raise ValueError("a Cox model needs at least one covariate")
    return training_data(table, covariates, collapse, for_risk_sets=True)


def _maximise_partial_likelihood(data: TrainingData) -> Optimum:
    initial_beta = np.zeros(len(data.profile.covariates))
    return maximise(
        lambda beta: partial_likelihood(data, beta)[0],
        initial_beta,
        data.profile.events,
    )
