"""Coefficient tables and linear predictors, shared by the regression models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distributions import critical_value, p_value_columns
from cohortlens.functions.names import quoted


def wald_summary(estimates: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add exp(coef), confidence intervals, z-scores and two-sided p-values from `coef` and `se`.

    The result has one row per parameter and is coalesced so that it is written as a single file.
    """
    label_columns = [name for name in estimates.columns if name not in ("coef", "se")]
    margin = f"{critical_value(alpha)}D * se"
    return (
        estimates.selectExpr(
            *label_columns,
            "coef",
            "exp(coef) AS exp_coef",
            "se",
            f"coef - {margin} AS coef_lower",
            f"coef + {margin} AS coef_upper",
            f"exp(coef - {margin}) AS exp_coef_lower",
            f"exp(coef + {margin}) AS exp_coef_upper",
            "coef / se AS z",
            "pow(coef / se, 2) AS chi_square",
        )
        .withColumns(p_value_columns("chi_square"))
        .drop("chi_square")
        .coalesce(1)
    )


def linear_predictor(
    covariates: Sequence[str], coefficients: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the intercept plus the dot product of the coefficients and covariates.

    Rows with identical covariates get identical results.
    """
    terms = (
        f"{float(coefficient)!r}D * double({quoted(name)})"
        for name, coefficient in zip(covariates, coefficients, strict=True)
    )
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))
