"""Test Cox and log-logistic regression against published values and NumPy reference fits."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.plans import blocks
from cohortlens.survival import efron, training
from cohortlens.survival.aft import fit_log_logistic
from cohortlens.survival.cox import check_proportional_hazards, fit_cox
from cohortlens.survival.cox_groups import cross_validate_cox, fit_cox_by_group
from cohortlens.survival.newton import FitError
from tests import textbook
from tests.helpers import assert_same_rows
from tests.textbook import Subjects, load_remission_trial, simulate_subjects

parametrize_models = pytest.mark.parametrize("fit", [fit_cox, fit_log_logistic])
parametrize_collapse = pytest.mark.parametrize("collapse", [True, False])


@pytest.fixture
def in_time_ranges(as_if_large, monkeypatch):
    """Force partitioning by time range, even when there are few enough distinct times to collect."""
    monkeypatch.setattr(training, "_FEW_TIMES", 0)
    monkeypatch.setattr(efron, "_CHUNK_BUDGET", 100)


def assert_cox_matches(model, subjects):
    coefficients, std_errors, log_likelihood = textbook.cox(subjects)
    assert model.coefficients == pytest.approx(coefficients, rel=1e-7)
    assert model.standard_errors == pytest.approx(std_errors, rel=1e-7)
    assert model.log_likelihood == pytest.approx(log_likelihood, rel=1e-11)
    assert model.null_log_likelihood == pytest.approx(
        textbook.efron_partial_likelihood(subjects, 0 * std_errors)[0]
    )
    assert (model.subjects, model.events) == (len(subjects.time), subjects.event.sum())


@parametrize_collapse
def test_cox_fit_matches_published_values(spark, collapse):
    model = fit_cox(load_remission_trial().table(spark), ["x0"], collapse)
    row = model.summary(spark).first()
    assert (row.coef, row.se) == pytest.approx((1.572125, 0.412397), abs=1e-6)
    assert model.log_likelihood == pytest.approx(-85.008425, abs=1e-6)
    assert row.exp_coef_lower == pytest.approx(math.exp(row.coef - 1.959964 * row.se))
    assert row.p == pytest.approx(math.erfc(row.z / math.sqrt(2)))


@parametrize_collapse
def test_log_logistic_fit_matches_published_values(spark, collapse):
    model = fit_log_logistic(load_remission_trial().table(spark), ["x0"], collapse)
    expected = [
        ("alpha_", "Intercept", 3.158154, 0.248363),
        ("alpha_", "x0", -1.265463, 0.325661),
        ("beta_", "Intercept", 0.604123, 0.150122),
    ]
    summary_df = model.summary(spark).select("param", "covariate", "coef", "se")
    assert_same_rows(summary_df, expected, tolerance=1e-5)
    assert model.log_likelihood == pytest.approx(-107.661417, abs=1e-6)


@pytest.mark.parametrize("ties", ["none", "heavy", "hot"])
def test_cox_fit(spark, either_size, ties):
    subjects = simulate_subjects(500, seed=5, ties=ties)
    assert_cox_matches(fit_cox(subjects.table(spark), subjects.names), subjects)


@pytest.mark.parametrize("ties", ["none", "heavy", "hot"])
def test_cox_fit_partitioned_by_time_range(spark, in_time_ranges, ties):
    subjects = simulate_subjects(500, seed=6, ties=ties)
    assert_cox_matches(
        fit_cox(subjects.table(spark), subjects.names, collapse=False), subjects
    )


@pytest.mark.parametrize("merged_tasks", [1, 256], ids=["two levels", "one level"])
def test_cox_fit_with_shuffle_aggregation(
    spark, in_time_ranges, monkeypatch, merged_tasks
):
    monkeypatch.setattr(blocks, "MAX_MERGED_TASKS", merged_tasks)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_TASKS", 1)
    subjects = simulate_subjects(300, seed=7, ties="hot")
    assert_cox_matches(
        fit_cox(subjects.table(spark), subjects.names, collapse=False), subjects
    )


@parametrize_models
@pytest.mark.parametrize(
    ("outlier", "collapse"), [(-999_999_999, False), (-1e14, True)]
)
def test_censored_outlier_does_not_change_fit(spark, fit, outlier, collapse):
    trial_df = load_remission_trial().table(spark)
    with_outlier_df = trial_df.union(
        Subjects.of([(20, 0, outlier)]).table(spark)
    ).coalesce(1)
    summaries = (
        fit(df, ["x0"], collapse).summary(spark) for df in (with_outlier_df, trial_df)
    )
    assert_same_rows(*summaries, tolerance=1e-6)


def test_cox_fit_converges_for_rare_covariate_with_large_effect(spark):
    baseline_rows = [(time, 1, 0) for time in [2.5, *range(10, 1500)]]
    subjects = Subjects.of([(1, 1, 1), (2, 1, 1), (3, 1, 1), *baseline_rows])
    model = fit_cox(subjects.table(spark), ["x0"])
    assert model.coefficients[0] > 7
    assert textbook.efron_partial_likelihood(subjects, model.coefficients)[
        1
    ] == pytest.approx(0, abs=1e-7)


def test_cox_fit_handles_trillions_of_tied_events(spark):
    df = load_remission_trial().table(spark)

    def fit_with_scaled_counts(factor):
        scaled_counts = {
            name: F.col(name).cast("long") * factor for name in ("events", "censored")
        }
        return fit_cox(df.withColumns(scaled_counts), ["x0"])

    base_model = fit_with_scaled_counts(10**7)
    scaled_model = fit_with_scaled_counts(10**11)
    assert scaled_model.events == 3 * 10**12
    assert scaled_model.coefficients == pytest.approx(base_model.coefficients, rel=1e-6)
    assert scaled_model.standard_errors == pytest.approx(
        base_model.standard_errors / 100, rel=1e-6
    )


@given(st.floats(0, 1e12), st.integers(1, 5000))
def test_tie_sums_match_direct_summation(offset, ties):
    x = offset + np.arange(1, ties + 1)
    sums = efron.tie_sums(np.array([offset]), np.array([float(ties)]))[:, 0]
    expected = [np.log(x).sum(), (1 / x).sum(), (1 / x**2).sum()]
    assert sums == pytest.approx(expected, rel=1e-12, abs=0)


def test_log_logistic_fit(spark, either_size):
    subjects = simulate_subjects(500, seed=8, ties="none")
    df = subjects.table(spark)
    model = fit_log_logistic(df, subjects.names)
    parameters, std_errors, log_likelihood = textbook.fit_reference_log_logistic(
        subjects
    )
    assert model.parameters == pytest.approx(parameters, rel=1e-7)
    assert np.sqrt(np.diag(model.covariance)) == pytest.approx(std_errors, rel=1e-5)
    terms = textbook.log_logistic_terms(subjects, parameters)
    expected = (
        terms[subjects.event].sum(),
        terms[~subjects.event].sum(),
        log_likelihood,
    )
    assert_same_rows(model.log_likelihood_parts(df), [expected], tolerance=1e-7)


def test_log_logistic_fit_without_covariates(spark):
    trial = load_remission_trial()
    model = fit_log_logistic(trial.table(spark), [])
    expected = textbook.fit_reference_log_logistic(
        Subjects(trial.time, trial.event, trial.x[:, :0])
    )
    assert model.parameters == pytest.approx(expected[0])


def test_retention_from_time_zero_equals_survival(spark):
    df = load_remission_trial().table(spark)
    model = fit_log_logistic(df, ["x0"])
    for retention, survival in df.select(
        model.retention(F.lit(0.0), 12), model.survival(F.lit(12.0))
    ).collect():
        assert retention == pytest.approx(survival)


def test_log_logistic_fit_rejects_zero_durations(spark):
    with pytest.raises(FitError, match="above 0"):
        fit_log_logistic(Subjects.of([(0, 1, 0), (1, 1, 1)]).table(spark), ["x0"])


@parametrize_models
@parametrize_collapse
@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(1, 0, 0, 1), (2, 0, 1, 0)], "no events"),
        ([(1, 1, 0, 7), (2, 1, 1, 7), (3, 1, 0, 7)], "constant .*: x1$"),
        ([(1, 1, 0, 7), (2, 1, math.inf, 8), (3, 1, 0, 7)], "finite: x0$"),
        ([(1, 1, 0, 2), (2, 1, 1, 0), (3, 1, 0, 2), (4, 0, 1, 0)], "collinear"),
    ],
)
def test_fit_rejects_invalid_training_data(spark, fit, collapse, rows, message):
    with pytest.raises(FitError, match=message):
        fit(Subjects.of(rows).table(spark), ["x0", "x1"], collapse)


@parametrize_models
@pytest.mark.parametrize("copies", [1, 10**6])
def test_fit_raises_when_covariate_level_has_no_events(spark, fit, copies):
    df = Subjects.of([(time, 1, 0) for time in range(1, 30)] + [(20, 0, 1)]).table(
        spark
    )
    with pytest.raises(FitError):
        fit(df.withColumn("events", F.col("events") * copies), ["x0"])


@parametrize_models
def test_fit_drops_rows_with_missing_covariates(spark, fit):
    trial_df = load_remission_trial().table(spark)
    missing_dfs = [
        trial_df.withColumn("x0", F.lit(value).cast("double"))
        for value in (None, math.nan)
    ]
    df = (
        trial_df.union(missing_dfs[0])
        .union(missing_dfs[1])
        .withColumnRenamed("x0", "a.b (c)")
    )
    assert fit(df, ["a.b (c)"]).log_likelihood == pytest.approx(
        fit(trial_df, ["x0"]).log_likelihood
    )


@parametrize_models
def test_fit_unpersists_cached_blocks(spark, fit):
    fit(load_remission_trial().table(spark), ["x0"], collapse=False)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("layout", [None, "in_time_ranges"])
def test_proportional_hazards_check(spark, request, layout):
    if layout:
        request.getfixturevalue(layout)
    subjects = simulate_subjects(300, seed=9, ties="hot")
    beta = textbook.cox(subjects)[0]
    statistics = [
        textbook.time_trend_statistic(subjects, beta, index) for index in range(3)
    ]
    expected = [
        (f"x{i}", s, math.erfc(math.sqrt(s / 2))) for i, s in enumerate(statistics)
    ]
    result_df = check_proportional_hazards(subjects.table(spark), subjects.names)
    assert_same_rows(result_df, expected, tolerance=1e-6)


def test_proportional_hazards_check_ignores_extreme_final_censoring_time(spark):
    trial = load_remission_trial()
    with_outlier = Subjects(
        np.where(trial.time == 35, 2**31, trial.time), trial.event, trial.x
    )
    results = (
        check_proportional_hazards(subjects.table(spark), ["x0"])
        for subjects in (trial, with_outlier)
    )
    assert_same_rows(*results)


@pytest.mark.parametrize("censored_at", [3, 7])
def test_proportional_hazards_check_is_null_with_one_event_time(spark, censored_at):
    rows = [(3, 1, 0), (3, 1, 1), (3, 1, 1), (censored_at, 0, 0), (censored_at, 0, 1)]
    result_df = check_proportional_hazards(Subjects.of(rows).table(spark), ["x0"])
    assert_same_rows(result_df, [("x0", None, None)])


def test_event_predictions_and_baseline_hazard_match_reference(spark, either_size):
    subjects = simulate_subjects(200, seed=10, ties="hot")
    df = subjects.table(spark)
    model = fit_cox(df, subjects.names)

    def cumulative_hazard(end_time):
        return textbook.cumulative_hazard(subjects, model.coefficients, end_time)

    expected = [
        (
            time,
            rel_hazard,
            1
            - math.exp(
                -rel_hazard * (cumulative_hazard(time + 2.5) - cumulative_hazard(time))
            ),
        )
        for time, rel_hazard in zip(
            subjects.time, np.exp(subjects.x @ model.coefficients)
        )
    ]
    scored_df = model.predict_event(df, df, 2.5)
    assert_same_rows(
        scored_df.select("time", "relative_hazard", "event_probability"), expected
    )
    baseline_df = model.baseline_hazard(df).select("time", "cumulative_hazard")
    assert_same_rows(
        baseline_df,
        [(time, cumulative_hazard(time)) for time in np.unique(subjects.time)],
    )


def test_cox_by_group_fits_independently_and_returns_nulls_on_failure(
    spark, either_size
):
    trial = load_remission_trial()
    simulated = simulate_subjects(150, seed=11, ties="none")
    groups = {
        "trial": trial[trial.time < 20],
        "large": Subjects(simulated.time, simulated.event, simulated.x[:, :1]),
        "constant": trial[trial.x[:, 0] == 1],
        "few events": trial[trial.time > 22],
        None: trial,
    }
    df, *other_dfs = (
        subjects.table(spark).withColumn("site", F.lit(name).cast("string"))
        for name, subjects in groups.items()
    )
    for other_df in other_dfs:
        df = df.union(other_df)

    expected = [("constant", "x0", 21, 21, None, None)]
    for name in ("trial", "large"):
        (coef,), (se,), _ = textbook.cox(groups[name])
        expected.append(
            (name, "x0", len(groups[name].time), sum(groups[name].event), coef, se)
        )
    actual = (
        fit_cox_by_group(df, ["x0"], "site", min_events=5).orderBy("site").collect()
    )
    for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row)


def test_cross_validation_returns_row_for_empty_fold(spark):
    subjects = simulate_subjects(200, seed=12, ties="heavy")
    df = subjects.table(spark).withColumn("fold", F.col("x2").cast("int"))
    folds = cross_validate_cox(df, ["x0", "x1"], "fold", 5).orderBy("fold").collect()
    assert [row.test_rows for row in folds] == [
        *np.bincount(subjects.x[:, 2].astype(int)),
        0,
    ]
    assert folds[-1] == (4, 200, 0, None)
