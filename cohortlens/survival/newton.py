"""Newton's method for concave log-likelihoods where each evaluation requires a table scan."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_STEPS = 100
_MAX_HALVINGS = 30
_STEP_TOLERANCE = 1e-9
_FIRST_STEP_LIMIT = 4.0
_LIKELIHOOD_TOLERANCE = 1e-11
_MIN_INFORMATION = 1e-13
_SINGULARITY_TOLERANCE = 1e-9


class FitError(ValueError):
    """Raised when the data do not yield a unique, finite estimate."""


class Likelihood(NamedTuple):
    """A log-likelihood at one point, with its gradient and observed information matrix."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    @classmethod
    def unpack(cls, sums: np.ndarray, dim: int) -> "Likelihood":
        """Unpack the value, gradient and information for `dim` parameters from a flat array."""
        return cls(float(sums[0]), sums[1 : dim + 1], sums[dim + 1 :].reshape(dim, dim))


class Optimum(NamedTuple):
    """The fitted parameters, with the final and initial likelihoods."""

    parameters: np.ndarray
    final: Likelihood
    initial: Likelihood


def maximise(
    evaluate: Callable[[np.ndarray], Likelihood], start: np.ndarray, num_events: float
) -> Optimum:
    """Maximise the log-likelihood from `start`.

    Covariates should be scaled to a range of about 1 among subjects with an event.
    """
    parameters = start
    initial = current = evaluate(start)
    scale = np.diag(initial.information)
    if np.any(scale <= _MIN_INFORMATION * num_events) or is_singular(
        initial.information, scale
    ):
        raise FitError(
            "the covariates are collinear, so their effects cannot be told apart"
        )
    # With this scaling, the event count bounds the information from events. Any excess comes from
    # outliers and decays as they lose weight, which must not be mistaken for divergence.
    scale = np.minimum(scale, num_events)

    for _ in range(MAX_STEPS):
        step = np.linalg.solve(current.information, current.gradient)
        step_norm = np.abs(step).max()
        parameter_norm = np.abs(parameters).max()
        # Also check the Newton decrement: while an outlier still has weight, steps are tiny even
        # far from the optimum.
        convergence_error = max(
            step_norm, np.sqrt(abs(step @ current.gradient) / num_events)
        )
        if convergence_error < _STEP_TOLERANCE * max(parameter_norm, 1):
            return Optimum(parameters, current, initial)
        # Cap the step size: a large early step can reach a plateau that looks like divergence.
        step *= min(1, max(parameter_norm, _FIRST_STEP_LIMIT) / step_norm)
        parameters, current = _backtracking_line_search(
            evaluate, parameters, step, current.value
        )
        if is_singular(current.information, scale):
            raise FitError(
                "an estimate grows without bound: a covariate separates the outcomes"
            )
    raise FitError(f"the fit did not converge in {MAX_STEPS} steps")


def is_singular(information: np.ndarray, scale: np.ndarray) -> bool:
    """Return whether the information matrix is nearly singular relative to the diagonal `scale`."""
    if np.any(scale <= 0):
        return True
    sqrt_scale = np.sqrt(scale)
    return bool(
        np.linalg.eigvalsh(information / np.outer(sqrt_scale, sqrt_scale))[0]
        < _SINGULARITY_TOLERANCE
    )


def _backtracking_line_search(
    evaluate: Callable[[np.ndarray], Likelihood],
    start: np.ndarray,
    step: np.ndarray,
    value: float,
) -> tuple[np.ndarray, Likelihood]:
    """Halve the step until the likelihood is finite and does not decrease, within tolerance."""
    for _ in range(_MAX_HALVINGS):
        candidate = evaluate(start + step)
        is_finite = all(np.isfinite(component).all() for component in candidate)
        if is_finite and candidate.value >= value - _LIKELIHOOD_TOLERANCE * max(
            abs(value), 1
        ):
            return start + step, candidate
        step = step / 2
    raise FitError("the fit is stuck: no step improves the likelihood")
