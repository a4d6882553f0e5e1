"""Tests for scalable execution: range slices, salted joins, sketches, pushdown and checkpoints."""

import math
import re
import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.cards import expected_sql as cards_sql
from cohortlens.cards import queries as cards
from cohortlens.churn import queries as churn
from cohortlens.courses import expected_sql as courses_sql
from cohortlens.courses import queries as courses
from cohortlens.flights import queries as flights
from cohortlens.genes import queries as genes
from cohortlens.plans.blocks import cached_blocks
from cohortlens.plans.joins import join_lookup, join_on
from cohortlens.plans.ordered import SLICE_COLUMN, OrderedTable
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.sketches import approx_distinct_counts, find_frequent_values
from cohortlens.plans.storage import run_folder, get_checkpoint_dir, snapshot
from cohortlens.retail import expected_sql as retail_sql
from cohortlens.retail import orders
from cohortlens.retail import queries as retail
from cohortlens.retail.orders import RULES
from cohortlens.retail.repurchase import build_repurchase_table
from cohortlens.sources.tables import load
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    settings,
)


def largest_partition_fraction(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [[], ["g"]])
def test_sliced_running_sums_match_window_function(spark, as_if_large, by, descending):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id % 20 END AS g", "nullif(id % 7, 0) AS v"
    )
    table = OrderedTable.of(df, ["id"], by)
    assert largest_partition_fraction(table.rows, SLICE_COLUMN) < 0.15
    window = Window.partitionBy(*by).orderBy(F.desc("id") if descending else "id")
    expected_df = df.select("id", F.coalesce(F.sum("v").over(window), F.lit(0)))
    actual_df = table.with_running_sums({"total": F.col("v")}, descending).rows
    assert_same_rows(actual_df.select("id", "total"), expected_df)


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "copies"])
@pytest.mark.parametrize("hot_side", ["facts", "lookup"])
def test_join_salts_hot_key_when_too_large_to_broadcast(
    spark, as_if_large, hot_side, payload
):
    skewed_df = spark.range(0, 9000, 1, 64).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS k", f"{payload} AS payload"
    )
    uniform_df = spark.range(800).selectExpr("id % 400 AS k", "id AS label")
    fact_df, lookup_df = (
        (skewed_df, uniform_df) if hot_side == "facts" else (uniform_df, skewed_df)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(fact_df, lookup_df, ["k"])
        assert_same_rows(joined_df, fact_df.join(lookup_df, "k"))
        assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.25


def test_join_emits_each_pair_once_when_both_sides_are_skewed(spark, as_if_large):
    fact_df = spark.range(150).selectExpr("if(id % 3 = 0, 7, id) AS k", "id AS payload")
    lookup_df = spark.range(90).selectExpr(
        "int(if(id % 3 = 0, 7, id)) AS k", "id AS label"
    )
    assert_same_rows(
        join_lookup(fact_df, lookup_df, ["k"]), fact_df.join(lookup_df, "k")
    )


def test_salted_join_keeps_both_differently_named_join_keys(spark, as_if_large):
    owner_expr = "if(id % 3 = 0, 7, id % 500) AS owner"
    fact_df = spark.range(0, 9000, 1, 64).selectExpr(owner_expr, "id AS n")
    lookup_df = spark.range(400)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_on(fact_df, lookup_df, "owner", "id")
        assert_same_rows(
            joined_df, fact_df.join(lookup_df, F.col("owner") == F.col("id"))
        )
        assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.25


@pytest.mark.parametrize("query", [flights.balanced_isolation, flights.partition_sizes])
def test_partition_sizes_stay_bounded_when_input_grows_tenfold(
    spark, tiny, small, query
):
    tiny_rows, small_rows = (
        query(spark, path, partition_rows=500).collect() for path in (tiny, small)
    )
    assert max(row.row_count for row in tiny_rows + small_rows) < 550
    assert sum(row.row_count for row in small_rows) > 9 * sum(
        row.row_count for row in tiny_rows
    )


def test_hot_origin_is_split_across_dedicated_partitions(spark, small):
    audit = sorted(
        flights.hot_lines_by_partition(spark, small, partition_rows=500).collect()
    )
    hot_counts = [row.hot_count for row in audit if row.hot_count]
    assert 1 < len(hot_counts) == math.ceil(sum(hot_counts) / 500)
    assert not any(row.hot_count for row in audit[len(hot_counts) :])


def test_sorted_catalogue_matches_sql_order(spark, awkward):
    with connect_duckdb(awkward) as connection:
        order_by = "course_rating DESC NULLS LAST, created DESC NULLS LAST, id, title NULLS LAST"
        expected = (
            connection.sql(courses_sql.SORTED_CATALOGUE).order(order_by).fetchall()
        )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert courses.sorted_catalogue(spark, awkward).collect() == expected


@pytest.mark.parametrize(
    "query", [retail.orders_by_hour, retail.orders_by_country, retail.top_products]
)
def test_cleaning_filters_are_pushed_down(spark, tiny, monkeypatch, query):
    monkeypatch.setattr(orders, "summary_snapshot", lambda df: df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_filters = re.search(
            "PushedFilters: (.*?)]", get_executed_plan(query(spark, tiny))
        )[1]
    assert (
        "GreaterThan(quantity,0)" in pushed_filters
        and "IsNotNull(invoice_date)" in pushed_filters
    )


def test_instructors_are_filtered_by_semi_join_before_ranking(spark, tiny):
    plan = get_executed_plan(courses.top_instructors_by_topic(spark, tiny))
    assert (
        plan.rindex("WindowGroupLimit")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )


def test_small_lookup_join_avoids_shuffle(spark, tiny):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        courses.joined_courses(spark, tiny)
    )


def test_card_filters_are_pushed_down(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_filters = re.findall(
            "PushedFilters: (.*?)]", get_executed_plan(cards.long_gaps(spark, tiny))
        )
    assert "EqualTo(currency,CZK)" in str(pushed_filters)
    assert "GreaterThanOrEqual(year_month,201301)" in str(pushed_filters)


def test_design_matrix_uses_pruned_scan_without_shuffle(spark, tiny):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(churn.cox_design_matrix(spark, tiny))
    assert "EqualTo(contract,Month-to-month)" in plan
    assert "Exchange" not in plan
    assert "total_charges" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small):
    repurchase_df = build_repurchase_table(
        RULES.kept(load(spark, small, "retail_lines"))
    )
    for result_df in (repurchase_df, cards.lowest_annual_averages(spark, small)):
        assert re.search("WindowGroupLimit .* Partial", get_executed_plan(result_df))


@pytest.mark.parametrize("query", [genes.pairs_by_sample, churn.category_levels])
def test_shares_are_computed_in_single_scan(spark, tiny, query):
    assert get_executed_plan(query(spark, tiny)).count("FileScan") == 1


@pytest.mark.parametrize("adaptive", [True, False])
def test_finds_frequent_values_in_high_cardinality_column(spark, adaptive):
    frequencies = {-1: 0.3, -2: 0.01, -3: 0.0049}
    value_expr = """CASE WHEN id % 10000 < 3000 THEN -1 WHEN id % 10000 < 3100 THEN -2
                    WHEN id % 10000 < 3149 THEN -3 ELSE id END AS v"""
    df = spark.range(0, 400_000, 1, 16).selectExpr(value_expr)
    overpartitioned_conf = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.shuffle.partitions": 50,
    }
    with settings(spark, overpartitioned_conf):
        frequent_values = find_frequent_values(
            df.union(df.selectExpr("NULL")), "v", 0.01
        ).collect()
    assert {row.v for row in frequent_values} == {-1, -2}
    for row in frequent_values:
        assert 0 <= row.approx_rows - frequencies[row.v] * 400_000 <= 0.0025 * 400_000


def test_approx_distinct_count_is_accurate_and_ignores_duplicates_and_order(spark):
    df = spark.range(300_000).selectExpr("string(id) AS v")
    baseline, with_duplicates = (
        approx_distinct_counts(input_df, [], {"n": "v"}).first()
        for input_df in (df.coalesce(1), df.union(df).repartition(5))
    )
    assert baseline == (300_000, pytest.approx(300_000, rel=0.03))
    assert with_duplicates == (600_000, baseline.n)


def test_approx_order_counts_are_exact_at_low_cardinality(spark, awkward):
    exact_sql = f"""
        SELECT country, count(*) AS line_count, count(DISTINCT invoice_no) AS approx_orders,
               count(DISTINCT customer_id) AS approx_customers
        FROM ({retail_sql.CLEAN_LINES}) GROUP BY ALL
    """
    assert_matches_sql(
        retail.approx_orders_by_country(spark, awkward), exact_sql, awkward
    )


def test_approx_hot_customers_are_within_error_bounds(spark, small, empty):
    lines_df = load(spark, small, "retail_lines").dropna(subset="customer_id")
    exact_counts = dict(lines_df.groupBy("customer_id").count().collect())
    total = sum(exact_counts.values())
    estimates = dict(retail.approx_hot_customers(spark, small).collect())
    assert (
        set(estimates)
        >= {key for key, count in exact_counts.items() if count >= 0.01 * total}
        != set()
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])
    assert retail.approx_hot_customers(spark, empty).isEmpty()


def test_segment_quantiles_are_observed_totals_within_rank_error(spark, small):
    with connect_duckdb(small) as connection:
        totals = connection.sql(cards_sql.CUSTOMER_TOTALS).fetchall()
    quantiles = cards.segment_quantiles(spark, small).collect()
    assert len(quantiles) == 5 * len({row[0] for row in totals if row[2] is not None})
    for row in quantiles:
        sorted_totals = sorted(
            t for segment, _, t in totals if segment == row.segment and t is not None
        )
        ranks = [
            rank
            for rank, t in enumerate(sorted_totals, start=1)
            if t == row.approx_total
        ]
        assert row.customers == len(sorted_totals)
        assert (
            min(abs(r - row.quantile * len(sorted_totals)) for r in ranks)
            <= 0.005 * len(sorted_totals) + 1
        )


def test_cached_blocks_are_recomputed_after_eviction(spark):
    def sum_block(block):
        return np.array([[0, block.sum()]])

    with cached_blocks(spark.range(1000).repartitionByRange(5, "id"), 100) as blocks:
        assert blocks.reduce(sum_block).tolist() == [[0, 499_500]]
        (rdd_id,) = spark.sparkContext._jsc.getPersistentRDDs()
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
            rdd_id, True
        )
        assert blocks.reduce(sum_block).tolist() == [[0, 499_500]]


def test_snapshot_truncates_lineage_with_reliable_checkpoint(spark):
    lineage = (
        snapshot(spark.range(100).distinct())
        ._jdf.queryExecution()
        .toRdd()
        .toDebugString()
    )
    assert "ReliableCheckpointRDD" in lineage
    assert "Shuffled" not in lineage


def test_steps_run_concurrently_in_callers_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name):
        barrier.wait()
        return name, sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "report")
    try:
        results = run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [("a", "report"), ("b", "report")]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def make_stub_session(master, checkpoint_dir):
    """Return a stub session whose SparkContext has no checkpoint directory set yet."""
    recorded_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(recorded_dirs), None),
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_outputs_use_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert run_folder(session, "report").startswith("hdfs:///shared/report-")
    assert run_folder(session, "report") != run_folder(session, "report")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_checkpoint_dir_is_required_outside_local_mode():
    local_session = make_stub_session("local[2]", None)
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", None))
