"""The log-logistic accelerated failure time model (Bennett 1983).

Survival is `1 / (1 + (t / scale) ** shape)`, with `scale = exp(intercept + x @ a)` and a shape
shared by all subjects. The model is fitted on the event log odds, `shape * ln t - x @ b`, because
the log-likelihood is concave in that parameterisation. The estimates are converted back afterwards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column
from cohortlens.plans.literals import create_literal_df
from cohortlens.survival.newton import FitError, Likelihood, Optimum, maximise
from cohortlens.survival.summary import linear_predictor, wald_summary
from cohortlens.survival.training import Profile, training_data


@dataclass(frozen=True)
class LogLogisticModel:
    """A fitted model. `parameters` holds the intercept, the coefficients, then the log shape."""

    covariates: tuple[str, ...]
    parameters: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    subjects: int
    events: int

    @property
    def shape(self) -> float:
        return math.exp(self.parameters[-1])

    def summary(self, spark: SparkSession, alpha: float = 0.05) -> DataFrame:
        """Return the estimates with standard errors, confidence intervals and p-values.

        `param` is `alpha_` for the log-scale terms, where `exp_coef` is a covariate's time ratio,
        and `beta_` for the log shape.
        """
        params = ["alpha_"] * (len(self.covariates) + 1) + ["beta_"]
        names = ["Intercept", *self.covariates, "Intercept"]
        rows = zip(
            params,
            names,
            self.parameters,
            np.sqrt(np.diag(self.covariance)),
            strict=True,
        )
        schema = "param string, covariate string, coef double, se double"
        return wald_summary(create_literal_df(spark, rows, schema), alpha)

    def median(self) -> Column:
        """Return a subject's median survival time, which equals their scale parameter."""
        return F.exp(self._log_median())

    def survival(self, time: ColumnOrName, median: Column | None = None) -> Column:
        """Return the probability of surviving past `time`, using the row's median by default."""
        scale = self.median() if median is None else median
        return 1 / (1 + F.pow(column(time) / scale, self.shape))

    def retention(self, time: ColumnOrName, horizon: float) -> Column:
        """Return the probability of surviving a further `horizon`, given survival to `time`."""
        time = column(time)
        cumulative_hazard = F.coalesce(_softplus(self._log_odds(time)), F.lit(0.0))
        return F.exp(cumulative_hazard - _softplus(self._log_odds(time + horizon)))

    def expected_periods(self, time: ColumnOrName, periods: int) -> Column:
        """Return the expected number of the next `periods` completed, given survival to `time`.

        This is the sum of `retention` over the horizons from 1 to `periods`. Both `time` and
        `periods` must be positive.
        """
        time, steps = column(time), F.sequence(F.lit(1), F.lit(periods))

        def sum_retention(current_survival: Column) -> Column:
            def add_period(acc: Column, step: Column) -> Column:
                return acc + 1 / (
                    current_survival
                    + (1 - current_survival) * F.pow(1 + step / time, self.shape)
                )

            return F.aggregate(steps, F.lit(0.0), add_period)

        # Wrap the current survival in an array so it is evaluated once per row, not once per step.
        return F.transform(
            F.array(F.exp(-_softplus(self._log_odds(time)))), sum_retention
        )[0]

    def log_likelihood_parts(self, table: DataFrame) -> DataFrame:
        """Return the event, censored and total log-likelihood of any survival table."""
        log_odds = F.col("log_odds")
        neg_log_survival = _softplus(F.col("log_odds"))
        log_density = (
            math.log(self.shape) - F.log("time") + log_odds - 2 * neg_log_survival
        )
        parts = {
            "event_log_likelihood": F.col("events") * log_density,
            "censored_log_likelihood": -F.col("censored") * neg_log_survival,
        }
        return (
            table.withColumn("log_odds", self._log_odds(F.col("time")))
            .agg(
                *(
                    F.coalesce(F.sum(part), F.lit(0.0)).alias(name)
                    for name, part in parts.items()
                )
            )
            .selectExpr(
                "*", "event_log_likelihood + censored_log_likelihood AS log_likelihood"
            )
        )

    def _log_median(self) -> Column:
        return linear_predictor(
            self.covariates, self.parameters[1:-1], self.parameters[0]
        )

    def _log_odds(self, time: Column) -> Column:
        return self.shape * (F.log(time) - self._log_median())


def _softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def fit_log_logistic(
    table: DataFrame, covariates: Sequence[str], collapse: bool = True
) -> LogLogisticModel:
    """Fit the model to a survival table, or raise `FitError` if no unique finite fit exists.

    All times must be positive. Covariates are numeric or boolean columns; rows with a missing
    covariate are dropped. Disable `collapse` if any is continuous; the fit then needs no shuffle.
    """
    num_params = len(covariates) + 2
    with training_data(table, covariates, collapse) as data:
        profile = data.profile
        if profile.min_time <= 0:
            raise FitError("a log-logistic model needs durations above 0")

        def evaluate(weights: np.ndarray) -> Likelihood:
            sums = data.blocks.reduce(partial(_block_log_likelihood, profile, weights))
            return Likelihood.unpack(sums[0, 1:], num_params)

        return _to_model(
            profile, maximise(evaluate, np.eye(num_params)[-1], profile.events)
        )


def _block_log_likelihood(
    profile: Profile, weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute one block's contribution to the log-likelihood, gradient and information matrix.

    The log odds are the dot product of `weights` and (1, covariates, centred log time).
    """
    time, events, censored = block[:, :3].T
    log_time = np.log(time)
    design = np.column_stack(
        [profile.standardised(block), log_time - np.log(profile.mean_time)]
    )
    shape, total_events = weights[-1], events.sum()
    # The density contains the squared survival function, so each event has a weight of 2.
    survival_weights = 2 * events + censored
    with np.errstate(all="ignore"):
        log_odds = design @ weights
        log_survival = -np.logaddexp(0, log_odds)
        cdf = np.exp(log_odds + log_survival)
        log_likelihood = total_events * np.log(shape) + events @ (log_odds - log_time)
        log_likelihood += survival_weights @ log_survival
        gradient = design.T @ (events - survival_weights * cdf)
        gradient[-1] += total_events / shape
        information = (
            design.T * (survival_weights * cdf * np.exp(log_survival))
        ) @ design
        information[-1, -1] += total_events / shape**2
    return np.concatenate([[0, log_likelihood], gradient, information.ravel()])[None]


def _to_model(profile: Profile, optimum: Optimum) -> LogLogisticModel:
    """Convert the fit to log scale and log shape. The delta method is exact at the maximum."""
    num_params = len(optimum.parameters)
    unscale_matrix = np.diag([1, *(1 / profile.spread), 1.0])
    unscale_matrix[0, 1:] = [
        *(-profile.centre / profile.spread),
        -np.log(profile.mean_time),
    ]
    *slopes, shape = unscale_matrix @ optimum.parameters
    coefficients = -np.array(slopes) / shape

    reparam_jacobian = -np.eye(num_params) / shape
    reparam_jacobian[:, -1] = [*(-coefficients / shape), 1 / shape]
    jacobian = reparam_jacobian @ unscale_matrix
    return LogLogisticModel(
        covariates=profile.covariates,
        parameters=np.append(coefficients, np.log(shape)),
        covariance=jacobian @ np.linalg.inv(optimum.final.information) @ jacobian.T,
        log_likelihood=optimum.final.value,
        subjects=profile.subjects,
        events=profile.events,
    )
