"""Unoptimized NumPy reference implementations used to verify the Spark estimators."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.literals import create_literal_df
from cohortlens.survival.tables import survival_table

# Weeks of remission in the leukaemia trial of Freireich et al. (Blood, 1963); + marks censoring.
TREATED_TIMES = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
PLACEBO_TIMES = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


@dataclass(frozen=True)
class Subjects:
    time: np.ndarray
    event: np.ndarray
    x: np.ndarray

    @classmethod
    def of(cls, rows) -> "Subjects":
        """Create subjects from rows of (time, event, *covariates)."""
        matrix = np.array(rows, dtype=float)
        return cls(matrix[:, 0], matrix[:, 1] == 1, matrix[:, 2:])

    @property
    def names(self) -> list[str]:
        return [f"x{index}" for index in range(self.x.shape[1])]

    def __getitem__(self, mask: np.ndarray) -> "Subjects":
        return Subjects(self.time[mask], self.event[mask], self.x[mask])

    def table(self, spark: SparkSession) -> DataFrame:
        rows = np.column_stack([self.time, self.event, self.x]).tolist()
        schema = ", ".join(
            f"{name} double" for name in ["duration", "event", *self.names]
        )
        return survival_table(
            create_literal_df(spark, rows, schema), "duration", "event", *self.names
        )


def load_remission_trial() -> Subjects:
    """Return the Freireich trial data, with a placebo indicator as the only covariate."""
    return Subjects.of(
        [
            (int(weeks.rstrip("+")), not weeks.endswith("+"), is_placebo)
            for is_placebo, arm in enumerate((TREATED_TIMES, PLACEBO_TIMES))
            for weeks in arm.split()
        ]
    )


def simulate_subjects(size: int, seed: int, ties: str) -> Subjects:
    """Simulate right-censored survival data with three covariates.

    `ties` is "none" (continuous times), "heavy" (times binned to integers) or
    "hot" (a third of the subjects share one time).
    """
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(0, 2, size), rng.normal(50, 10, size), rng.integers(0, 4, size)]
    )
    time = rng.exponential(10 * np.exp(-(x - x.mean(0)) @ [0.7, -0.03, 0.2]))
    if ties == "heavy":
        time = np.ceil(time / 5)
    if ties == "hot":
        time[: size // 3] = np.median(time)
    return Subjects(time, rng.random(size) < 0.7, x)


def efron_partial_likelihood(
    subjects: Subjects, beta: np.ndarray, covariates_at: Callable | None = None
) -> tuple:
    """Compute Efron's log partial likelihood, gradient and information matrix, event by event."""
    log_likelihood = 0.0
    gradient = np.zeros(len(beta))
    information = np.zeros((len(beta), len(beta)))
    for event_time in np.unique(subjects.time[subjects.event]):
        x = subjects.x if covariates_at is None else covariates_at(event_time)
        event_mask = (subjects.time == event_time) & subjects.event
        log_likelihood += (x[event_mask] @ beta).sum()
        gradient += x[event_mask].sum(0)
        for tie_fraction in np.arange(event_mask.sum()) / event_mask.sum():
            weights = np.exp(x @ beta) * (
                (subjects.time >= event_time) - tie_fraction * event_mask
            )
            mean = np.average(x, axis=0, weights=weights)
            log_likelihood -= np.log(weights.sum())
            gradient -= mean
            information += ((x - mean).T * weights) @ (x - mean) / weights.sum()
    return log_likelihood, gradient, information


def cox(subjects: Subjects) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a Cox model and return its coefficients, standard errors and log partial likelihood."""
    beta = np.zeros(subjects.x.shape[1])
    for _ in range(10):
        log_likelihood, gradient, information = efron_partial_likelihood(subjects, beta)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information))), log_likelihood


def time_trend_statistic(
    subjects: Subjects, beta: np.ndarray, covariate_index: int
) -> float:
    """Return the score statistic for adding a covariate-by-time interaction to a fitted model."""
    _, gradient, information = efron_partial_likelihood(
        subjects,
        np.append(beta, 0),
        lambda time: np.column_stack(
            [subjects.x, subjects.x[:, covariate_index] * time]
        ),
    )
    return gradient[-1] ** 2 * np.linalg.inv(information)[-1, -1]


def cumulative_hazard(subjects: Subjects, beta: np.ndarray, end_time: float) -> float:
    """Return the Breslow cumulative baseline hazard up to and including `end_time`."""
    relative_hazard = np.exp(subjects.x @ beta)
    event_times = subjects.time[subjects.event & (subjects.time <= end_time)]
    return float(
        sum(1 / relative_hazard[subjects.time >= time].sum() for time in event_times)
    )


def survival(subjects: Subjects, end_time: float) -> float:
    """Return the Kaplan-Meier survival estimate just after `end_time`."""
    factors = [
        1
        - (subjects.event & (subjects.time == time)).sum()
        / (subjects.time >= time).sum()
        for time in np.unique(subjects.time[subjects.time <= end_time])
    ]
    return float(np.prod(factors))


def brute_force_concordance(
    subjects: Subjects, risk: np.ndarray
) -> tuple[int, int, int, float]:
    """Compare all pairs and return the comparable, concordant and tied counts and the C-index."""
    time, event = subjects.time, subjects.event
    comparable = event[:, None] & (
        (time[:, None] < time) | ((time[:, None] == time) & ~event)
    )
    num_pairs = int(comparable.sum())
    num_concordant = int((comparable & (risk[:, None] > risk)).sum())
    num_tied = int((comparable & (risk[:, None] == risk)).sum())
    return (
        num_pairs,
        num_concordant,
        num_tied,
        (num_concordant + num_tied / 2) / num_pairs,
    )


def log_logistic_terms(subjects: Subjects, parameters: np.ndarray) -> np.ndarray:
    """Return each subject's log-likelihood: log density for an event, log survival if censored.

    `parameters` holds the intercept, coefficients and log shape, in that order.
    """
    shape = np.exp(parameters[-1])
    odds = (
        subjects.time / np.exp(parameters[0] + subjects.x @ parameters[1:-1])
    ) ** shape
    density = shape / subjects.time * odds / (1 + odds) ** 2
    return np.log(np.where(subjects.event, density, 1 / (1 + odds)))


def fit_reference_log_logistic(
    subjects: Subjects,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a log-logistic model using only numerical derivatives.

    Return the parameters, standard errors and log-likelihood.
    """
    basis = np.eye(subjects.x.shape[1] + 2)

    def compute_scores(theta: np.ndarray) -> np.ndarray:
        return np.array(
            [
                log_logistic_terms(subjects, theta + 1e-20j * v).imag * 1e20
                for v in basis
            ]
        )

    parameters = basis[0] * np.log(subjects.time).mean()
    for _ in range(40):
        scores = compute_scores(parameters)
        parameters = parameters + np.linalg.solve(scores @ scores.T, scores.sum(1)) / 2
    for _ in range(4):
        score_diffs = [
            compute_scores(parameters - 1e-5 * v)
            - compute_scores(parameters + 1e-5 * v)
            for v in basis
        ]
        information = np.sum(score_diffs, axis=2) / 2e-5
        parameters = parameters + np.linalg.solve(
            information, compute_scores(parameters).sum(1)
        )
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    return parameters, std_errors, log_logistic_terms(subjects, parameters).sum()
