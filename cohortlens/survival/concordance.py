"""Harrell's concordance index (Harrell et al. 1982), computed exactly without materialising pairs.

With subjects sorted by time, the concordant pairs are the inversions of the risk score. The rows
are range-partitioned into slices by time and then by risk, and each pair is counted exactly once:

* in its time slice, if both subjects share one;
* otherwise in its risk slice, if they share one, with time coarsened to the slice number;
* otherwise on the much smaller grid of time slices by risk slices, which is counted recursively.
"""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from cohortlens.plans.ordered import SLICE_COLUMN, OrderedTable
from cohortlens.survival.tables import aggregate_by_time

# Pair counts overflow a bigint at about four billion subjects.
_PAIR_COUNT_PRECISION = 38


def concordance(table: DataFrame, risk_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the concordance index per group: how well higher risk predicts an earlier event.

    A pair is comparable if one subject has an event and the other survives longer or is censored at
    the same time. Returns `comparable_pairs`, `concordant_pairs` and `tied_pairs` as decimals, and
    `concordance`, which gives ties half weight and is null if no pairs are comparable. Subjects
    with a null or NaN risk are dropped.
    """
    scored_df = table.withColumn("risk", F.col(risk_col)).dropna(subset="risk")
    # Within each time, events sort before censored rows, both by ascending risk. Two events at the
    # same time, which are not comparable, can therefore never form an inversion or a tie.
    outcomes_expr = """inline(array(
        (0 AS stayed, events AS events, events AS subjects),
        (1 AS stayed, 0L AS events, censored AS subjects)))"""
    counts_df = aggregate_by_time(scored_df, [*by, "risk"]).selectExpr(
        *by, "time", "risk", outcomes_expr
    )
    ordered = OrderedTable.of(
        counts_df.filter("subjects > 0"), ["time", "stayed", "risk"], by
    )
    pair_count_cols = ("comparable_pairs", "concordant_pairs", "tied_pairs")
    c_index_expr = "try_divide(double(2 * concordant_pairs + tied_pairs), double(2 * comparable_pairs))"
    return (
        _count_comparable_pairs(ordered)
        .unionByName(_partial_pair_counts(ordered), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in pair_count_cols)
        )
        .withColumn("concordance", F.expr(c_index_expr))
    )


def _count_comparable_pairs(ordered: OrderedTable) -> DataFrame:
    by_time = replace(
        ordered,
        rows=_aggregate_counts(ordered.rows, [*ordered.by, SLICE_COLUMN, "time"]),
        order=("time",),
    )
    pair_count_expr = f"CAST(sum(events) AS DECIMAL({_PAIR_COUNT_PRECISION})) * (max(onward) - sum(events))"
    return (
        by_time.with_running_sums({"onward": F.col("subjects")}, descending=True)
        .rows.groupBy(*ordered.by, "time")
        .agg(F.expr(pair_count_expr).alias("comparable_pairs"))
        .drop("time")
    )


def _partial_pair_counts(ordered: OrderedTable) -> DataFrame:
    """Return partial counts of concordant and tied pairs, to be summed per group."""
    if ordered.slices == 1:
        return _count_pairs_within_slices(ordered, ordered.order)
    keys = [*ordered.by, "time", "risk"]
    time_binned_df = _aggregate_counts(
        ordered.rows.withColumn("time", F.col(SLICE_COLUMN)), keys
    )
    by_risk = OrderedTable.of(time_binned_df, ["risk"], ordered.by)
    grid_df = _aggregate_counts(
        by_risk.rows.withColumn("risk", F.col(SLICE_COLUMN)), keys
    )
    # Ties on the grid are pairs within one risk slice, which have already been counted there.
    cross_slice_df = _partial_pair_counts(
        OrderedTable.of(grid_df, ["time", "risk"], ordered.by)
    ).drop("tied_pairs")
    return (
        _count_pairs_within_slices(ordered, ordered.order)
        .unionByName(_count_pairs_within_slices(by_risk, ["time", "risk"]))
        .unionByName(cross_slice_df, allowMissingColumns=True)
    )


def _aggregate_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*keys).agg(
        F.sum("events").alias("events"), F.sum("subjects").alias("subjects")
    )


def _count_pairs_within_slices(
    ordered: OrderedTable, sort_cols: Sequence[str]
) -> DataFrame:
    group_cols = list(ordered.by)
    schema = StructType([ordered.rows.schema[name] for name in group_cols])
    schema.add("concordant_pairs", DecimalType(_PAIR_COUNT_PRECISION))
    schema.add("tied_pairs", DecimalType(_PAIR_COUNT_PRECISION))
    output_cols = schema.names

    def count_slice_pairs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in sort_cols])
        counts = count_inversions(
            *(rows[c].to_numpy() for c in ("risk", "events", "subjects"))
        )
        count_arrays = [
            pa.array([Decimal(count)], pa.decimal128(_PAIR_COUNT_PRECISION))
            for count in counts
        ]
        return pa.table(
            [*(rows[name][:1] for name in group_cols), *count_arrays], names=output_cols
        )

    return (
        ordered.by_slice()
        .groupBy(SLICE_COLUMN, *group_cols)
        .applyInArrow(count_slice_pairs, schema)
    )


def count_inversions(
    risk: np.ndarray, events: np.ndarray, subjects: np.ndarray
) -> tuple[int, int]:
    """Count inversions and ties in `risk`, weighting each pair i < j by `events[i] * subjects[j]`.

    Two ranks are compared at the highest bit in which they differ. Each bit takes one cumulative
    sum and one stable partition, which keeps ranks with the same higher bits contiguous.
    """
    rank = np.unique(risk, return_inverse=True)[1]
    inversions = 0
    for bit in reversed(range(int(rank.max()).bit_length())):
        is_bit_set = (rank >> bit & 1).astype(bool)
        inversions += _exact_dot(
            events * is_bit_set,
            _suffix_sums_by_run(subjects * ~is_bit_set, rank >> (bit + 1)),
        )
        sort_indices = np.argsort(is_bit_set, kind="stable")
        rank = rank[sort_indices]
        events = events[sort_indices]
        subjects = subjects[sort_indices]
    return inversions, _exact_dot(events, _suffix_sums_by_run(subjects, rank))


def _suffix_sums_by_run(weights: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the exclusive suffix sums of `weights` within each run of equal `run_ids`."""
    prefix_sums = np.cumsum(weights)
    run_ends = np.append(np.flatnonzero(np.diff(run_ids)), len(run_ids) - 1)
    return np.repeat(prefix_sums[run_ends], np.diff(run_ends, prepend=-1)) - prefix_sums


def _exact_dot(left: np.ndarray, right: np.ndarray) -> int:
    if int(left.sum()) * int(right.max()) > np.iinfo(np.int64).max:
        left = left.astype(object)
        right = right.astype(object)
    return int(left @ right)
