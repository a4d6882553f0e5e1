"""Kaplan-Meier (1958) survival curves with Greenwood's (1926) variance estimate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distributions import critical_value
from cohortlens.plans.ordered import OrderedTable
from cohortlens.survival.tables import aggregate_by_time

# Allow for floating-point error when the survival probability is exactly 0.5.
_MEDIAN_LEVEL = 0.5 + 1e-12

_LOG_SURVIVAL_STEP = """
    CASE WHEN events = 0 THEN 0D
         WHEN events = at_risk THEN double('-infinity')
         ELSE log1p(-events / at_risk) END
"""
_GREENWOOD_STEP = "try_divide(events, double(at_risk) * (at_risk - events))"


def kaplan_meier(
    table: DataFrame,
    by: Sequence[str] = (),
    also_at: Sequence[float] = (),
    alpha: float | None = None,
) -> DataFrame:
    """Estimate each group's curve as `time`, `at_risk`, `events`, `censored` and `survival`.

    Returns one row per time observed in the group or listed in `also_at`. Censored subjects count
    as at risk at their censoring time. If `alpha` is set, `ci_lower` and `ci_upper` hold the
    pointwise confidence interval, computed on the log-log scale to keep it between 0 and 1.
    """
    counts = aggregate_by_time(table, by)
    if also_at:
        counts = aggregate_by_time(_add_time_points(counts, by, also_at), by)
    steps = {
        "log_survival": F.expr(_LOG_SURVIVAL_STEP),
        "greenwood": F.expr(_GREENWOOD_STEP),
    }
    curve = (
        OrderedTable.of(counts, ["time"], by)
        .with_running_sums({"at_risk": F.expr("events + censored")}, descending=True)
        .with_running_sums(steps)
        .rows.withColumn("survival", F.exp("log_survival"))
    )
    ci_columns = [] if alpha is None else _confidence_band(alpha)
    return curve.select(
        *by, "time", "at_risk", "events", "censored", "survival", *ci_columns
    )


def _add_time_points(
    counts: DataFrame, by: Sequence[str], times: Sequence[float]
) -> DataFrame:
    exploded_times = F.posexplode(F.array("time", *map(F.lit, times))).alias(
        "added", "time"
    )
    return counts.select(*by, "events", "censored", exploded_times).selectExpr(
        *by,
        "time",
        "if(added = 0, events, 0) AS events",
        "if(added = 0, censored, 0) AS censored",
    )


def _confidence_band(alpha: float) -> list[Column]:
    margin = f"{critical_value(alpha)}D * sqrt(greenwood) / abs(log_survival)"
    return [
        F.expr(
            f"if(survival IN (0D, 1D), survival, pow(survival, exp({sign}{margin}))) AS {name}"
        )
        for name, sign in (("ci_lower", "+"), ("ci_upper", "-"))
    ]


def median_survival(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `subjects`, `events` and the `median` survival time for each curve.

    The median is the first time at which survival is at most 0.5, or null if there is none.
    """
    return curve.groupBy(*by).agg(
        F.max("at_risk").alias("subjects"),
        F.sum("events").alias("events"),
        F.expr(f"min(time) FILTER (WHERE survival <= {_MEDIAN_LEVEL!r}D) AS median"),
    )


def restricted_mean(
    curve: DataFrame, horizon: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return `subjects` and `restricted_mean`, the area under each curve from 0 to `horizon`.

    Unlike the median, the restricted mean is defined for every curve. It is computed as `horizon`
    minus the time lost at each drop in survival. The size of a drop to 0 cannot be derived from
    its own row, so it is taken as 1 minus the sum of the other drops.
    """
    remaining_time = f"greatest({float(horizon)!r}D - time, 0)"
    drop = "try_divide(survival * events, at_risk - events)"
    time_lost = f"coalesce(sum({drop} * {remaining_time}), 0)"
    final_time_lost = (
        f"(1 - coalesce(sum({drop}), 0)) * max(if(survival = 0, {remaining_time}, 0))"
    )
    return curve.groupBy(*by).agg(
        F.max("at_risk").alias("subjects"),
        F.expr(
            f"{float(horizon)!r}D - {time_lost} - {final_time_lost} AS restricted_mean"
        ),
    )
