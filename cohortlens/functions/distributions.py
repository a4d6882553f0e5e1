"""Tail probabilities, for which Spark has no built-in function.

Large tables produce test statistics whose p-value underflows a double, so the tail is computed in
log space. The two expansions are 26.2.11 and 26.2.14 of Abramowitz and Stegun (1964).
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.names import quoted

MIN_P_VALUE = 1e-300

# Use a power series near zero and a continued fraction in the tail, both evaluated last term first.
_LOG_TAIL_TEMPLATE = """
CASE WHEN {s} < 6.25D
THEN log1p(-sqrt(2 * {s} / pi()) * exp(-{s} / 2)
           * aggregate(sequence(40, 1), 1D, (_rest, _n) -> 1 + _rest * {s} / (2 * _n + 1)))
ELSE ln(2 / pi()) / 2 - {s} / 2
     - ln(aggregate(sequence(80, 1), sqrt({s}), (_rest, _n) -> sqrt({s}) + _n / _rest))
END
"""


def log_chi_square_tail(statistic: str) -> Column:
    """Return ln P(X > statistic) for a chi-square X with one degree of freedom."""
    return F.expr(_LOG_TAIL_TEMPLATE.format(s=f"CAST({quoted(statistic)} AS DOUBLE)"))


def p_value_columns(statistic: str) -> dict[str, Column]:
    """Build `p` and `neg_log2_p` columns for a chi-square statistic with one degree of freedom.

    `p` is 0 below `MIN_P_VALUE`, while `neg_log2_p` stays finite so those results can be ranked.
    """
    log_p = log_chi_square_tail(statistic)
    return {
        "p": F.when(log_p < math.log(MIN_P_VALUE), 0.0).otherwise(F.exp(log_p)),
        "neg_log2_p": F.abs(log_p) / math.log(2),
    }


def critical_value(alpha: float) -> float:
    """Return the two-sided critical z-value to the usual six decimals: 1.959964 for alpha 0.05."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    return round(NormalDist().inv_cdf(1 - alpha / 2), 6)
