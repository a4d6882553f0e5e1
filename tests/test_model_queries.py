"""Tests comparing the model queries with NumPy reference fits on subjects selected by DuckDB."""

import hashlib
import math

import numpy as np
import pytest

from cohortlens.churn import expected_sql as churn_sql
from cohortlens.churn import survival_queries as queries
from cohortlens.churn.covariates import (
    AFT_INDICATORS,
    COX_INDICATORS,
    WIDE_COX_INDICATORS,
    names,
)
from cohortlens.retail.expected_sql import SHOPPERS
from cohortlens.retail.queries import repurchase_cox
from cohortlens.retail.repurchase import FIRST_ORDER_COVARIATES
from cohortlens.survival.newton import FitError
from tests import textbook
from tests.helpers import assert_same_rows, connect_duckdb
from tests.textbook import Subjects

TOLERANCE = 1e-6


def select(data_dir, sql):
    """Run `sql` in DuckDB; return its first column and the rest as Subjects (time, event, covariates)."""
    with connect_duckdb(data_dir) as connection:
        rows = connection.sql(sql).fetchall()
    return np.array([row[0] for row in rows]), Subjects.of([row[1:] for row in rows])


def indicators_sql(indicators):
    return ", ".join(
        f"{ind.source} IS NOT DISTINCT FROM {ind.level!r}" for ind in indicators
    )


def load_cohort(data_dir, indicators, condition, key_col="customer_id"):
    columns = f"{key_col}, tenure, churn, {indicators_sql(indicators)}"
    return select(
        data_dir, f"SELECT {columns} FROM ({churn_sql.SILVER_TABLE}) WHERE {condition}"
    )


def reference_wald_summary(coef, se):
    lower = coef - 1.959964 * se
    upper = coef + 1.959964 * se
    p = math.erfc(abs(coef / se) / math.sqrt(2))
    ci_bounds = (lower, upper, math.exp(lower), math.exp(upper))
    return coef, math.exp(coef), se, *ci_bounds, coef / se, p, -math.log2(p)


def compute_risk_scores(subjects, beta):
    return (subjects.x * beta).sum(1)


@pytest.fixture(scope="module")
def cox(awkward):
    ids, subjects = load_cohort(awkward, COX_INDICATORS, "tenure >= 0")
    return ids, subjects, *textbook.cox(subjects)


@pytest.fixture(scope="module")
def aft(awkward):
    ids, subjects = load_cohort(awkward, AFT_INDICATORS, "tenure > 0")
    return ids, subjects, *textbook.fit_reference_log_logistic(subjects)


def test_cox_summary(spark, awkward, cox):
    _, _, beta, std_errors, _ = cox
    estimates = list(zip(names(COX_INDICATORS), beta, std_errors))
    assert_same_rows(queries.cox_coefficients(spark, awkward), estimates, TOLERANCE)
    summary = [
        (name, *reference_wald_summary(coef, se)) for name, coef, se in estimates
    ]
    assert_same_rows(queries.cox_summary(spark, awkward), summary, TOLERANCE)


def test_cox_fit_statistics(spark, awkward, cox, either_size):
    _, subjects, beta, _, loglik = cox
    concordance = textbook.brute_force_concordance(
        subjects, compute_risk_scores(subjects, beta)
    )
    counts = len(subjects.time), subjects.event.sum()
    expected = (
        *counts,
        loglik,
        textbook.efron_partial_likelihood(subjects, 0 * beta)[0],
        *concordance,
    )
    assert_same_rows(queries.cox_fit_statistics(spark, awkward), [expected])
    assert_same_rows(queries.cox_concordance(spark, awkward), [concordance])


def test_cox_assumption_check(spark, awkward, cox):
    _, subjects, beta, _, _ = cox
    stats = [
        textbook.time_trend_statistic(subjects, beta, index)
        for index in range(len(COX_INDICATORS))
    ]
    expected = [
        (name, s, math.erfc(math.sqrt(s / 2)))
        for name, s in zip(names(COX_INDICATORS), stats)
    ]
    assert_same_rows(queries.cox_assumption_check(spark, awkward), expected, TOLERANCE)


def test_cox_risk_scores(spark, awkward, cox, either_size):
    ids, subjects, beta, _, _ = cox
    times = {*subjects.time, *(subjects.time + 12)}
    hazard = {time: textbook.cumulative_hazard(subjects, beta, time) for time in times}
    censored = subjects[~subjects.event]
    expected = [
        (
            str(key),
            time,
            relative_hazard,
            1 - math.exp(-relative_hazard * (hazard[time + 12] - hazard[time])),
        )
        for key, time, relative_hazard in zip(
            ids[~subjects.event], censored.time, np.exp(censored.x @ beta)
        )
    ]
    assert_same_rows(queries.cox_risk_scores(spark, awkward), expected, TOLERANCE)


def test_cox_baseline_hazard(spark, awkward, cox):
    _, subjects, beta, _, _ = cox
    times = np.unique(subjects.time)
    events = [int(subjects.event[subjects.time == time].sum()) for time in times]
    cum_hazard = np.array(
        [textbook.cumulative_hazard(subjects, beta, time) for time in times]
    )
    expected = zip(
        times, events, np.diff(cum_hazard, prepend=0), cum_hazard, np.exp(-cum_hazard)
    )
    assert_same_rows(queries.cox_baseline_hazard(spark, awkward), expected, TOLERANCE)


def test_cox_calibration(spark, awkward, cox):
    _, subjects, beta, _, _ = cox
    hazards = np.exp(compute_risk_scores(subjects, beta))
    baseline = textbook.cumulative_hazard(subjects, beta, 12)

    def estimate_survival_with_ci(group):
        survival = textbook.survival(group, 12)
        if survival in (0, 1):
            return survival, survival, survival
        times, events = np.unique(
            group.time[group.event & (group.time <= 12)], return_counts=True
        )
        at_risk = (group.time >= times[:, None]).sum(axis=1)
        se = math.sqrt((events / at_risk / (at_risk - events)).sum()) / -math.log(
            survival
        )
        return survival, *(survival ** math.exp(z * se) for z in (1.959964, -1.959964))

    expected = [
        (
            hazard,
            math.exp(-hazard * baseline),
            *estimate_survival_with_ci(subjects[hazards == hazard]),
        )
        for hazard in np.unique(hazards)
    ]
    assert_same_rows(queries.cox_calibration(spark, awkward), expected, TOLERANCE)


def test_cox_cross_validation(spark, awkward, cox):
    ids, subjects, *_ = cox
    folds = np.array(
        [int(hashlib.md5(key.encode()).hexdigest()[0], 16) % 4 for key in ids]
    )
    expected = []
    for fold in range(4):
        train = subjects[folds != fold]
        test = subjects[folds == fold]
        c_index = textbook.brute_force_concordance(
            test, compute_risk_scores(test, textbook.cox(train)[0])
        )[-1]
        expected.append((fold, len(train.time), len(test.time), c_index))
    assert_same_rows(queries.cox_cross_validation(spark, awkward), expected)


def test_cox_by_payment_method(spark, small):
    methods, subjects = load_cohort(
        small, COX_INDICATORS, "tenure >= 0", "payment_method"
    )
    expected = []
    for method in set(methods) - {None}:
        group = subjects[methods == method]
        counts = len(group.time), int(group.event.sum())
        if counts[1] >= 30:
            beta, std_errors, _ = textbook.cox(group)
            expected += [
                (method, n, *counts, b, se)
                for n, b, se in zip(names(COX_INDICATORS), beta, std_errors)
            ]
    assert_same_rows(queries.cox_by_payment_method(spark, small), expected, TOLERANCE)


def test_cox_wide_model(spark, awkward):
    _, subjects = select(
        awkward,
        f"""
        SELECT customer_id, tenure, churn = 'Yes', monthly_charges, {indicators_sql(WIDE_COX_INDICATORS)}
        FROM churn_accounts WHERE churn IN ('Yes', 'No') AND tenure >= 0
        AND isfinite(monthly_charges)
        """,
    )
    beta, std_errors, _ = textbook.cox(subjects)
    expected = zip(
        ["monthly_charges", *names(WIDE_COX_INDICATORS)], beta, np.exp(beta), std_errors
    )
    assert_same_rows(queries.cox_wide_model(spark, awkward), expected, TOLERANCE)


def test_repurchase_cox(spark, awkward):
    columns = ", ".join(["level", "time", "event", *FIRST_ORDER_COVARIATES])
    beta, std_errors, _ = textbook.cox(
        select(awkward, f"SELECT {columns} FROM ({SHOPPERS})")[1]
    )
    expected = zip(FIRST_ORDER_COVARIATES, beta, std_errors)
    assert_same_rows(repurchase_cox(spark, awkward), expected, TOLERANCE)


def test_aft_summary_logs_excluded_rows(spark, awkward, aft, caplog):
    _, _, parameters, std_errors, _ = aft
    labels = [("alpha_", name) for name in ("Intercept", *names(AFT_INDICATORS))] + [
        ("beta_", "Intercept")
    ]
    estimates = [
        (*label, coef, se) for label, coef, se in zip(labels, parameters, std_errors)
    ]
    assert_same_rows(queries.aft_coefficients(spark, awkward), estimates, TOLERANCE)
    summary = [(*row[:2], *reference_wald_summary(*row[2:])) for row in estimates]
    assert_same_rows(queries.aft_summary(spark, awkward), summary, TOLERANCE)
    assert (
        f"leaves out {len(load_cohort(awkward, AFT_INDICATORS, 'tenure <= 0')[0])} rows"
        in caplog.text
    )


def test_aft_log_likelihood(spark, awkward, aft):
    _, subjects, parameters, _, loglik = aft
    terms = textbook.log_logistic_terms(subjects, parameters)
    churned = subjects.event
    logliks = terms[churned].sum(), terms[~churned].sum(), loglik
    expected = (len(churned), churned.sum(), math.exp(parameters[-1]), *logliks)
    assert_same_rows(queries.aft_log_likelihood(spark, awkward), [expected], TOLERANCE)


def test_aft_predictions_and_mean_curve(spark, awkward, aft):
    ids, subjects, parameters, _, _ = aft
    medians = np.exp(parameters[0] + subjects.x @ parameters[1:-1])

    def survival(time, median):
        return 1 / (1 + (time / median) ** math.exp(parameters[-1]))

    predictions = [
        (str(key), time, median, survival(time + 12, median) / survival(time, median))
        for key, time, median, churned in zip(
            ids, subjects.time, medians, subjects.event
        )
        if not churned
    ]
    assert_same_rows(
        queries.aft_lifetime_predictions(spark, awkward), predictions, TOLERANCE
    )
    curves = [
        (time, textbook.survival(subjects, time), survival(time, medians).mean())
        for time in np.unique(subjects.time)
    ]
    assert_same_rows(queries.aft_beside_kaplan_meier(spark, awkward), curves, TOLERANCE)


def test_key_metrics(spark, awkward, cox, aft):
    _, subjects, beta, _, _ = cox
    with connect_duckdb(awkward) as connection:
        (sql_metrics,) = connection.sql(f"""
            SELECT ({churn_sql.RAW_ROW_COUNT}), (SELECT count(*) FROM ({churn_sql.SILVER_TABLE})),
                   (SELECT median_tenure FROM ({churn_sql.MEDIAN_TENURE}))
            """).fetchall()
    expected = (
        *sql_metrics,
        textbook.brute_force_concordance(subjects, compute_risk_scores(subjects, beta))[
            -1
        ],
        aft[-1],
    )
    assert_same_rows(queries.key_metrics(spark, awkward), [expected])
    assert_same_rows(queries.saved_study(spark, awkward), [expected])


@pytest.mark.parametrize(
    "query",
    [queries.saved_study, queries.cox_wide_model, queries.aft_summary, repurchase_cox],
)
def test_empty_tables_raise_fit_error(spark, empty, query):
    with pytest.raises(FitError, match="no events"):
        query(spark, empty)
