"""Pairwise log-rank tests (Mantel 1966).

The score and variance are sums over event times, so the data is partitioned into time slices and
each task computes partial sums for one slice. Only counts per group and time are shuffled, which
avoids both a self-join of subjects and a cross join of groups and times.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.distributions import p_value_columns
from cohortlens.operators.groups import with_group_aggregates
from cohortlens.plans.ordered import SLICE_COLUMN, OrderedTable
from cohortlens.survival.tables import aggregate_by_time


def pairwise_logrank(
    table: DataFrame, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a log-rank test for each pair of non-null groups, using only that pair's subjects.

    Pairs are ordered so that `group_a` < `group_b`. Returns `test_statistic` (using the
    tie-corrected variance), `p` (not adjusted for multiple comparisons) and `neg_log2_p`. All three
    are null when the variance is 0.
    """
    labeled_df = table.withColumn("level", F.col(group_col)).filter("level IS NOT NULL")
    counts = OrderedTable.of(
        aggregate_by_time(labeled_df, [*by, "level"]), ["time"], by
    )
    counts_df = counts.rows
    if counts.slices > 1:
        counts_df = counts_df.unionByName(
            _at_risk_from_later_slices(counts)
        ).repartitionById(counts.slices, SLICE_COLUMN)

    level_type = counts_df.schema["level"].dataType
    schema = StructType([counts_df.schema[name] for name in by])
    schema.add("own", level_type).add("rival", level_type)
    schema.add("score", "double").add("variance", "double")

    def aggregate_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _logrank_partial_sums(pa.Table.from_batches(batches), by)

    pair_keys = F.expr("least(own, rival) AS group_a"), F.expr(
        "greatest(own, rival) AS group_b"
    )
    statistic = "try_divide(pow(sum(if(own < rival, score, -score)), 2), sum(variance))"
    return (
        counts_df.groupBy(SLICE_COLUMN, *by)
        .applyInArrow(aggregate_slice, schema)
        .groupBy(*by, *pair_keys)
        .agg(F.expr(statistic).alias("test_statistic"))
        .withColumns(p_value_columns("test_statistic"))
    )


def _at_risk_from_later_slices(counts: OrderedTable) -> DataFrame:
    """For each slice, return the subject counts of later slices as rows censored at infinity."""
    by = counts.by
    totals = counts.rows.groupBy(*by, "level", SLICE_COLUMN).agg(
        F.expr("sum(events + censored) AS size")
    )
    desc_window = Window.partitionBy(*by, "level").orderBy(F.desc(SLICE_COLUMN))
    return (
        with_group_aggregates(totals, {"first_slice": F.min(SLICE_COLUMN)}, by)
        .withColumn("onward", F.sum("size").over(desc_window))
        .withColumn(
            "previous",
            F.coalesce(F.lead(SLICE_COLUMN).over(desc_window), "first_slice"),
        )
        .filter(f"previous < {SLICE_COLUMN}")
        .selectExpr(
            *by,
            "level",
            "double('infinity') AS time",
            "0L AS events",
            "onward AS censored",
            f"explode(sequence(previous, {SLICE_COLUMN} - 1)) AS {SLICE_COLUMN}",
        )
    )


def _logrank_partial_sums(
    counts: pa.Table, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial score and variance of each `own` group's events against each `rival`."""
    counts = counts.sort_by([("level", "ascending"), ("time", "ascending")])
    levels = counts["level"].combine_chunks().dictionary_encode()
    group_ids = levels.indices.to_numpy()
    num_groups = len(levels.dictionary)
    time = counts["time"].to_numpy()
    events = counts["events"].to_numpy().astype(float)
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    cumulative_counts = np.concatenate(
        [[0], np.cumsum(events + counts["censored"].to_numpy())]
    )

    event_idx = np.flatnonzero(events)
    own_ids = group_ids[event_idx]
    event_times = time[event_idx]
    own_events = events[event_idx]
    own_at_risk = cumulative_counts[offsets[own_ids + 1]] - cumulative_counts[event_idx]
    keys = {name: pa.repeat(counts[name][0], num_groups - 1) for name in by}

    for other_id in range(num_groups):
        start = offsets[other_id]
        stop = offsets[other_id + 1]
        risk_set_start = start + np.searchsorted(time[start:stop], event_times)
        other_at_risk = cumulative_counts[stop] - cumulative_counts[risk_set_start]
        clipped_idx = np.minimum(risk_set_start, stop - 1)
        total_events = own_events + events[clipped_idx] * (
            time[clipped_idx] == event_times
        )
        at_risk = own_at_risk + other_at_risk
        score = own_events * other_at_risk / at_risk
        tie_correction = (at_risk - total_events) / np.maximum(at_risk - 1, 1)
        variance = score * own_at_risk / at_risk * tie_correction
        pair_mask = np.arange(num_groups) != other_id
        yield pa.record_batch(
            {
                **keys,
                "own": levels.dictionary.filter(pair_mask),
                "rival": pa.repeat(levels.dictionary[other_id], num_groups - 1),
                "score": np.bincount(own_ids, score, num_groups)[pair_mask].astype(
                    float
                ),
                "variance": np.bincount(own_ids, variance, num_groups)[
                    pair_mask
                ].astype(float),
            }
        )
