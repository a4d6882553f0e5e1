"""Tests for the generic DataFrame operators."""

import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cohortlens.operators.classes import class_trend
from cohortlens.operators.cleaning import CleaningRules
from cohortlens.operators.encoding import (
    Indicator,
    build_design_matrix,
    find_indicators,
    build_indicator_lookup,
    one_hot_encode,
    with_indicator_digits,
)
from cohortlens.operators.numbering import add_row_numbers_by_position, add_row_numbers
from cohortlens.operators.placement import Placement, audit_partitions
from cohortlens.operators.ranking import min_row_per_group, top_k
from cohortlens.operators.reconcile import compare_multisets, reconcile
from cohortlens.operators.sql import check_candidates, run_sql
from cohortlens.plans.literals import create_literal_df
from tests.helpers import assert_same_rows, settings


def test_row_numbering_spreads_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("if(id < 1000, 1500, nullif(id, 2999)) AS score")
    numbered = add_row_numbers(df, [F.desc_nulls_last("score")], "place", start=1)
    scores = sorted([1500] * 1000 + list(range(1000, 2999)), reverse=True) + [None]
    assert_same_rows(numbered, zip(scores, range(1, 3001)))
    max_partition_rows = (
        numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 400


@pytest.mark.parametrize("stored_in_order", [True, False])
def test_row_numbering_by_position_handles_arbitrary_gaps(
    spark, either_size, stored_in_order
):
    positions = sorted(
        [-(2**63), -5, 2**63 - 1, *range(100), *(n << 33 for n in range(1, 700))]
    )
    input_positions = positions if stored_in_order else positions[::2] + positions[1::2]
    df = create_literal_df(spark, zip(input_positions), "position bigint")
    numbered = add_row_numbers_by_position(df, "position", "row_id").select(
        "row_id", "position"
    )
    assert_same_rows(numbered, enumerate(positions))


@pytest.mark.parametrize(
    ("keys", "sizes"),
    [
        (["hot", "a", None, "HOT", "hot", "b"], [2, 1, 1, 2]),
        (["hot"] * 3, [3, 0, 0, 0]),
        (["a", "b"], [0, 1, 1, 0]),
        ([], [0, 0, 0, 0]),
    ],
)
def test_rows_are_routed_to_assigned_partitions(spark, keys, sizes):
    df = create_literal_df(spark, enumerate(keys), "id bigint, key string")
    partitioned = Placement.isolating("hot", 4).apply(df, "key", "id")
    audit = audit_partitions(partitioned, 4, hot=F.count_if(F.col("key") == "hot"))
    assert_same_rows(audit, zip(range(4), sizes, [sizes[0], 0, 0, 0]))


def test_hot_key_can_span_multiple_partitions(spark):
    df = spark.range(-30, 30).selectExpr("id", "if(id < 0, 'hot', 'cold') AS key")
    placement = Placement.isolating("hot", 5, hot_partitions=3)
    partition_keys = spark.range(5).select("id", placement.owner("id"))
    assert_same_rows(partition_keys, enumerate(["hot", "hot", "hot", None, None]))
    audit = audit_partitions(placement.apply(df, "key", "id"), 5)
    assert_same_rows(audit, enumerate([10, 10, 10, 15, 15]))


@pytest.mark.parametrize(
    ("partitions", "hot_partitions"), [(1, 1), (0, 1), (4, 4), (4, 0)]
)
def test_too_few_partitions_are_rejected(partitions, hot_partitions):
    with pytest.raises(ValueError, match="at least"):
        Placement.isolating("hot", partitions, hot_partitions)


def test_min_row_per_group_sorts_nulls_first_and_breaks_ties(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, -9.0),
        ("b", 4, 1.0),
        ("b", 3, 1.0),
        (None, 5, 7.0),
    ]
    df = create_literal_df(spark, rows, "segment string, id int, total double")
    assert_same_rows(
        min_row_per_group(df, ["segment"], "total", "id"), rows[::3] + rows[4:]
    )


def test_top_k_with_fewer_than_k_rows(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        ranked = top_k(spark.range(0, 6, 1, 3), [F.desc("id")], 10)
        assert_same_rows(ranked, [(6 - rank, rank) for rank in range(1, 7)])


def test_top_k_requires_positive_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spark.range(3), ["id"], 0)


def test_cleaning_splits_rows_into_valid_and_rejected(spark):
    rows = [
        ("", 1.0),
        (None, 0.0),
        ("a", 0.0),
        ("b", None),
        ("c", math.nan),
        ("d", math.inf),
    ]
    df = create_literal_df(spark, rows, "code string, price double")
    rules = CleaningRules(required=["code"], positive=["price"])
    assert_same_rows(rules.kept(rules.kept(df)), rows[:1])
    reasons = ["missing_code"] + ["bad_price"] * 4
    assert_same_rows(
        rules.rejected(df), [(*row, reason) for row, reason in zip(rows[1:], reasons)]
    )
    assert_same_rows(CleaningRules().kept(df), rows)


def test_one_hot_levels_are_case_sensitive(spark):
    answers = ["yes", "Yes", "Yes ", "", "a.b`c", None]
    df = create_literal_df(spark, enumerate(answers), "id int, answer string")
    encoded = one_hot_encode(df, find_indicators(df, ["answer"]))
    indicator_cols = [
        "answer_",
        "answer_Yes",
        "answer_Yes ",
        "answer_a.b`c",
        "answer_yes_2",
    ]
    assert encoded.columns == ["id", *indicator_cols]
    sorted_levels = sorted(answers[:-1])
    expected = [
        (i, *(int(answer == level) for level in sorted_levels))
        for i, answer in enumerate(answers)
    ]
    assert_same_rows(encoded, expected)


def test_one_hot_distinguishes_dotted_and_dotless_i(spark):
    df = create_literal_df(spark, zip("iIıİ"), "letter string")
    indicators = find_indicators(df, ["letter"])
    encoded = one_hot_encode(df, indicators)
    assert [encoded.filter(f"`{ind.name}` = 1").count() for ind in indicators] == [
        1
    ] * 4


def test_indicator_lookup_and_digits_support_high_cardinality(spark):
    df = spark.range(10_001).selectExpr("id", "lpad(string(id), 5, '0') AS code")
    indicators = find_indicators(df, ["code"])
    assert build_indicator_lookup(spark, indicators).count() == 10_001
    encoded = with_indicator_digits(df.filter("id = 9000"), indicators, "digits")
    assert_same_rows(encoded, [(9000, "09000", "0" * 9000 + "1" + "0" * 1000)])


def test_find_indicators_enforces_max_levels(spark):
    with pytest.raises(ValueError, match="over 10 levels"):
        find_indicators(spark.range(11), ["id"], max_levels=10)


def test_design_matrix_fills_absent_levels_with_zeros(spark):
    rows = [(1, 0, 1, "DSL"), (2, 5, 0, None), (3, None, 0, "DSL")]
    df = create_literal_df(spark, rows, "id int, months int, gone int, line string")
    indicators = [
        Indicator("line", "DSL", "dsl"),
        Indicator("line", "Cable (fast)", "cable (fast)"),
    ]
    matrix = build_design_matrix(df, "id", "months", "gone", indicators)
    assert_same_rows(matrix, [(1, 1.0, 0.0, 1.0, 0.0), (2, 0.0, 5.0, 0.0, 0.0)])


def test_class_trend_directions(spark):
    measures = ["rising", "falling", "flat", "mixed", "stalls", "single"]
    rows = [
        (0, 1, 3, 0.3, 1, 1, None),
        (1, None, 2, 0.1 + 0.2, 3, 2, 4),
        (2, 3, 1, 0.3, 2, 2, None),
        (None, 0, 9, 9, 9, 9, 9),
    ]
    df = create_literal_df(
        spark, rows, ", ".join(f"{name} double" for name in ["k", *measures])
    )
    directions = (
        class_trend(df, "k", measures).select("indicator", "direction").distinct()
    )
    assert_same_rows(directions, zip(measures, [*measures[:4], "mixed", None]))


def test_reconcile_is_null_safe_and_full_join_keeps_unmatched_keys(spark):
    left = create_literal_df(
        spark, [(None, 0.1 + 0.2), (1, 5.0), (2, 1.0)], "k int, m double"
    )
    right = create_literal_df(
        spark, [(None, 0.3), (1, 3.0), (3, 1.0)], "k int, m double"
    )
    matched = reconcile(left, right, ["k"], {"gap": "m"})
    assert matched.columns == ["k", "m_left", "m_right", "gap"]
    assert {row.k: row.gap for row in matched.collect()} == {None: 0.0, 1: 2.0}
    unmatched = reconcile(left, right, ["k"], {"gap": "m"}, how="full").filter(
        "gap IS NULL"
    )
    assert_same_rows(unmatched, [(2, 1.0, None, None), (3, None, 1.0, None)])


def test_compare_multisets_counts_duplicates_and_matches_nulls(spark):
    expected = create_literal_df(
        spark, [("a", 1), ("a", 1), (None, None)], "x string, y int"
    )
    actual = create_literal_df(
        spark, [(None, None), ("a", 1.0), ("A", 1.0)], "p string, q double"
    )
    assert_same_rows(compare_multisets(expected, actual), [(3, 3, 1, 1)])


def test_sql_parameters_are_bound_not_interpolated(spark):
    tables = {
        "words": create_literal_df(spark, [("a",), ("' OR ''='",)], "word string")
    }
    result = run_sql(
        spark, "SELECT * FROM words WHERE word = :word", tables, word="' OR ''='"
    )
    assert result.count() == 1


def test_check_candidates_propagates_storage_errors(spark, tmp_path):
    # Simulate a corrupt file: plain text with a .parquet extension.
    (tmp_path / "a.parquet").write_text("not a Parquet file")
    tables = {"damaged": spark.read.schema("id int").parquet(str(tmp_path))}
    with pytest.raises(Py4JJavaError):
        check_candidates(spark, "SELECT 1", {"fine": "SELECT id FROM damaged"}, tables)


def test_check_candidates_reports_match_mismatch_or_error(spark):
    expected = {
        "WITH n AS (FROM numbers) SELECT id AS a, id AS a FROM n ORDER BY 1 DESC;": (
            "match",
            0,
            0,
        ),
        "SELECT id, id FROM numbers -- same": ("match", 0, 0),
        "SELECT id, id FROM numbers WHERE id > 0": ("mismatch", 1, 0),
        "SELECT id, string(id) FROM numbers": ("mismatch", 3, 3),
        "SELECT id FROM numbers": ("mismatch", 3, 3),
        "SELECT id, 1 / id FROM numbers": ("error", None, None),
        "DROP VIEW numbers": ("error", None, None),
        "SELECT id, number FROM numbers": ("error", None, None),
        "SELECT FROM": ("error", None, None),
    }
    candidates = {sql: sql for sql in expected}
    tables = {"numbers": spark.range(3)}
    results = check_candidates(spark, "SELECT id, id FROM numbers", candidates, tables)
    assert {row.candidate: row[1:4] for row in results.collect()} == expected
    assert spark.catalog.tableExists("numbers")
