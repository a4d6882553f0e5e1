"""Tests for Kaplan-Meier curves, log-rank statistics and concordance."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.storage import ROWS_PER_TASK_KEY
from cohortlens.survival.concordance import concordance, count_inversions
from cohortlens.survival.kaplan_meier import kaplan_meier, median_survival
from cohortlens.survival.logrank import pairwise_logrank
from cohortlens.survival.tables import survival_table, aggregate_by_time
from tests import textbook
from tests.helpers import assert_same_rows, settings
from tests.textbook import Subjects, load_remission_trial, simulate_subjects

COUNTS_SCHEMA = "time double, events bigint, censored bigint"


def test_curve_confidence_intervals_and_medians_match_published_values(spark):
    curves_df = kaplan_meier(load_remission_trial().table(spark), ["x0"], alpha=0.05)
    treated_rows = curves_df.where("x0 = 0 AND events > 0").orderBy("time").collect()
    assert [row.survival for row in treated_rows] == pytest.approx(
        [0.857143, 0.806723, 0.752941, 0.690196, 0.627451, 0.537815, 0.448179], abs=1e-6
    )
    assert treated_rows[0][-2:] == pytest.approx((0.619718, 0.951552), abs=1e-6)
    assert treated_rows[-1][-2:] == pytest.approx((0.188052, 0.680143), abs=1e-6)
    assert_same_rows(
        median_survival(curves_df, ["x0"]), [(0.0, 21, 9, 23.0), (1.0, 21, 21, 8.0)]
    )


def test_logrank_matches_published_values(spark, either_size):
    logrank_df = pairwise_logrank(load_remission_trial().table(spark), "x0")
    expected = (0.0, 1.0, 16.792941, 4.168809e-05, -math.log2(4.168809e-05))
    assert_same_rows(logrank_df, [expected], tolerance=1e-6)


def test_sliced_curve_is_non_increasing_and_matches_reference(spark, as_if_large):
    subjects = simulate_subjects(900, seed=1, ties="hot")
    curve = kaplan_meier(subjects.table(spark), alpha=0.05).orderBy("time").collect()
    assert np.all(np.diff([row.survival for row in curve]) <= 0)
    assert all(0 <= row.ci_lower <= row.survival <= row.ci_upper <= 1 for row in curve)
    for row in curve[::50]:
        assert row.at_risk == (subjects.time >= row.time).sum()
        assert row.survival == pytest.approx(textbook.survival(subjects, row.time))


def test_curve_has_no_rounding_drift_at_slice_boundaries(spark):
    counts_df = spark.range(20_000).selectExpr(
        "id AS time", "if(id % 5 = 0, 1 + id % 11, 0) AS events", "1L AS censored"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: 2000}):
        curve_pdf = kaplan_meier(counts_df).toPandas().sort_values("time")
    assert (curve_pdf["survival"].diff()[curve_pdf["events"] == 0] == 0).all()


def test_curve_stays_at_zero_and_includes_requested_times(spark):
    counts_df = create_literal_df(spark, [(2, 1, 0), (4, 1, 0)], COUNTS_SCHEMA)
    curve_df = kaplan_meier(counts_df, also_at=[0, 2, 9], alpha=0.05).where("time != 2")
    expected = [
        (0.0, 2, 0, 0, 1.0, 1.0, 1.0),
        (4.0, 1, 1, 0, 0.0, 0.0, 0.0),
        (9.0, 0, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(curve_df, expected)


@pytest.mark.parametrize("size", [2, 14, 150])
def test_median_is_reached_when_survival_is_exactly_one_half(spark, size):
    counts_df = create_literal_df(
        spark, [(time + 1, 1, 0) for time in range(size)], COUNTS_SCHEMA
    )
    assert median_survival(kaplan_meier(counts_df)).first()["median"] == size / 2


def test_median_is_null_if_all_subjects_are_censored(spark):
    curve_df = kaplan_meier(create_literal_df(spark, [(3, 0, 5)], COUNTS_SCHEMA))
    assert_same_rows(median_survival(curve_df), [(5, 0, None)])


def test_survival_table_drops_missing_outcomes_and_rejects_negative_durations(spark):
    rows = [(1.0, 1.0), (None, 1.0), (math.nan, 0.0), (2.0, None), (2.0, math.nan)]
    schema = "duration double, event double"
    survival_df = survival_table(
        create_literal_df(spark, rows, schema), "duration", "event"
    )
    assert_same_rows(survival_df, [(1.0, 1, 0)])
    with pytest.raises(
        PySparkException, match="duration must be finite and not negative"
    ):
        survival_table(
            create_literal_df(spark, [(-1, 1)], schema), "duration", "event"
        ).collect()


def test_logrank_is_null_when_variance_is_zero(spark, either_size):
    rows = [(1, 0, 3, "early"), (5, 0, 2, "late"), (9, 2, 0, "last"), (9, 1, 0, None)]
    logrank_df = pairwise_logrank(
        create_literal_df(spark, rows, f"{COUNTS_SCHEMA}, arm string"), "arm"
    )
    pairs = [("early", "last"), ("early", "late"), ("last", "late")]
    assert_same_rows(logrank_df, [(*pair, None, None, None) for pair in pairs])


def test_logrank_is_empty_for_single_group(spark):
    counts_df = create_literal_df(
        spark, [(1, 2, 3, "only")], f"{COUNTS_SCHEMA}, arm string"
    )
    assert pairwise_logrank(counts_df, "arm").isEmpty()


def test_pairwise_logrank_ignores_other_groups(spark, as_if_large):
    survival_df = simulate_subjects(600, seed=2, ties="hot").table(spark)
    pair_df = pairwise_logrank(survival_df, "x2").where("group_a = 1 AND group_b = 3")
    assert_same_rows(pair_df, pairwise_logrank(survival_df.where("x2 IN (1, 3)"), "x2"))


def test_log_p_value_is_finite_for_large_logrank_statistic(spark):
    rows = [(1, 10**11, 0, "a"), (2, 0, 10**11, "b")]
    result = pairwise_logrank(
        create_literal_df(spark, rows, f"{COUNTS_SCHEMA}, arm string"), "arm"
    ).first()
    assert result.test_statistic == pytest.approx(2e11)
    assert (result.p, result.neg_log2_p) == (0, pytest.approx(1e11 / math.log(2)))


def test_concordance_matches_published_values(spark):
    scores_df = concordance(load_remission_trial().table(spark), "x0")
    assert_same_rows(scores_df, [(713, 335, 314, 0.690042)], tolerance=1e-6)


@pytest.mark.parametrize(
    ("ties", "risk"), [("none", 1), ("hot", 1), ("heavy", 1), ("none", 2)]
)
def test_concordance_matches_brute_force(spark, either_size, ties, risk):
    subjects = simulate_subjects(700, seed=3, ties=ties)
    groups = {arm: subjects[subjects.x[:, 0] == arm] for arm in (0.0, 1.0)}
    expected = [
        (arm, *textbook.brute_force_concordance(g, g.x[:, risk]))
        for arm, g in groups.items()
    ]
    scores = (
        concordance(subjects.table(spark), f"x{risk}", ["x0"]).orderBy("x0").collect()
    )
    assert scores == expected


def test_concordance_pair_counts_can_exceed_bigint_range(spark):
    large_count = 10**11
    rows = [
        (1, large_count, 0, 2.0),
        (2, 0, large_count, 1.0),
        (2, 0, large_count, 2.0),
        (2, 0, 5, None),
    ]
    scores_df = concordance(
        create_literal_df(spark, rows, f"{COUNTS_SCHEMA}, risk double"), "risk"
    )
    assert scores_df.collect() == [
        (2 * large_count**2, large_count**2, large_count**2, 0.75)
    ]


def test_concordance_is_null_without_comparable_pairs(spark):
    survival_df = Subjects.of([(1, 1, 0.5), (1, 1, 0.7), (0.5, 0, 0.1)]).table(spark)
    assert concordance(survival_df, "x0").collect() == [(0, 0, 0, None)]


def test_aggregated_and_subject_level_tables_give_same_results(spark):
    subjects_df = simulate_subjects(300, seed=4, ties="heavy").table(spark)
    aggregated_df = aggregate_by_time(subjects_df, ["x2"])
    assert_same_rows(kaplan_meier(aggregated_df), kaplan_meier(subjects_df))
    assert_same_rows(
        pairwise_logrank(aggregated_df, "x2"), pairwise_logrank(subjects_df, "x2")
    )
    assert_same_rows(concordance(aggregated_df, "x2"), concordance(subjects_df, "x2"))


@given(st.lists(st.tuples(*[st.integers(0, 20)] * 3), min_size=1, max_size=60))
def test_count_inversions_matches_brute_force(cells):
    pairs = [(a, b) for index, a in enumerate(cells) for b in cells[index + 1 :]]
    expected_inversions = sum(a[1] * b[2] for a, b in pairs if a[0] > b[0])
    expected_ties = sum(a[1] * b[2] for a, b in pairs if a[0] == b[0])
    assert count_inversions(*np.array(cells).T) == (expected_inversions, expected_ties)
