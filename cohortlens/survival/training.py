"""Prepare a survival table for iterative regression fitting.

The columns of a block are time, events and censored, followed by the covariates.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum, auto
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import column, quoted
from cohortlens.plans.blocks import BlockTable, SingleBlockTable, cached_blocks
from cohortlens.plans.ordered import get_num_slices
from cohortlens.plans.storage import get_rows_per_task, snapshot
from cohortlens.survival.newton import FitError
from cohortlens.survival.tables import OUTCOME_COLUMNS, aggregate_by_time

# Up to about this many distinct times, per-time sums can be collected on every iteration.
_FEW_TIMES = 400


class BlockLayout(Enum):
    """How the rows of a table are partitioned into blocks."""

    ONE_BLOCK = auto()
    AS_READ = auto()
    # Range-partitioned by time; blocks overlap only at their boundaries.
    TIME_RANGES = auto()


@dataclass(frozen=True)
class Profile:
    """Summary statistics of the training data, needed before the first iteration."""

    covariates: tuple[str, ...]
    rows: int
    subjects: int
    events: int
    few_times: bool
    min_time: float
    mean_time: float
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, stats: Mapping[str, Any], covariates: Sequence[str]) -> "Profile":
        """Build a profile from `stats`, raising `FitError` if the data clearly cannot be fitted.

        Covariates are centred and scaled using subjects with an event. A censored outlier ends up
        with no weight in the fit, so it must not determine the scale.
        """
        if not stats["events"]:
            raise FitError("there are no events to fit")
        full_range, event_range = (
            np.array(stats[name], float) for name in ("range", "event_range")
        )
        for message, invalid_mask in (
            ("constant covariates have no effect to estimate", full_range == 0),
            ("covariates must be finite", ~np.isfinite(full_range)),
        ):
            if invalid_mask.any():
                raise FitError(
                    f"{message}: {', '.join(np.array(covariates)[invalid_mask])}"
                )
        return cls(
            covariates=tuple(covariates),
            rows=int(stats["rows"]),
            subjects=int(stats["subjects"]),
            events=int(stats["events"]),
            few_times=stats["times"] <= _FEW_TIMES,
            min_time=float(stats["min_time"]),
            mean_time=stats["time_sum"] / stats["subjects"],
            centre=np.array(stats["event_sum"], float) / stats["events"],
            spread=np.where(event_range > 0, event_range, full_range),
        )

    def standardised(self, block: np.ndarray) -> np.ndarray:
        """Return a block's design matrix: an intercept, then the centred and scaled covariates."""
        design = np.ones((len(block), len(self.covariates) + 1), order="F")
        np.subtract(block[:, len(OUTCOME_COLUMNS) :], self.centre, out=design[:, 1:])
        design[:, 1:] /= self.spread
        return design


@dataclass(frozen=True)
class TrainingData:
    """Blocks of training rows, with their profile and layout."""

    profile: Profile
    blocks: BlockTable
    layout: BlockLayout

    @classmethod
    def in_memory(cls, counts: pa.Table, covariates: Sequence[str]) -> "TrainingData":
        """Wrap an Arrow table of counts as a single block. The caller must check its size."""
        counts = counts.select([*OUTCOME_COLUMNS, *covariates])
        profile = Profile.of(_compute_stats_from_counts(counts), covariates)
        return cls(profile, SingleBlockTable(counts), BlockLayout.ONE_BLOCK)


def select_model_columns(
    table: DataFrame, covariates: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select outcomes, covariates and `extra_cols`, dropping rows with a null or NaN covariate."""
    quoted_names = [quoted(name) for name in covariates]
    return table.dropna(subset=quoted_names).select(
        *OUTCOME_COLUMNS, *quoted_names, *extra_cols
    )


@contextmanager
def training_data(
    table: DataFrame,
    covariates: Sequence[str],
    collapse: bool,
    for_risk_sets: bool = False,
) -> Iterator[TrainingData]:
    """Cache a survival table as blocks for the duration of the context.

    With `collapse`, subjects are first aggregated by time and covariates. Indicator covariates
    produce a contingency table whose size is independent of the number of subjects. If it fits in
    one task, it is collected to the driver and fitting needs no further Spark jobs.

    Otherwise the data is profiled and cached once on the executors without a shuffle. It is
    range-partitioned by time first only if `for_risk_sets` is set and there are many distinct times.
    """
    max_rows = get_rows_per_task(table.sparkSession)
    df = select_model_columns(
        aggregate_by_time(table, covariates) if collapse else table, covariates
    )
    if collapse and len(counts := df.limit(max_rows + 1).toArrow()) <= max_rows:
        yield TrainingData.in_memory(counts, covariates)
        return

    df = snapshot(df) if collapse else df
    profile = Profile.of(_compute_table_stats(df, covariates), covariates)
    if profile.few_times or not for_risk_sets:
        with cached_blocks(df, max_rows) as blocks:
            yield TrainingData(profile, blocks, BlockLayout.AS_READ)
        return

    num_slices = get_num_slices(table.sparkSession, profile.rows)
    # The second partition key spreads a heavily skewed time value across several partitions.
    partitioned_df = (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(num_slices, "time", "_origin")
        .sortWithinPartitions("time")
        .drop("_origin")
    )
    with cached_blocks(
        partitioned_df, max(max_rows, profile.rows // num_slices)
    ) as blocks:
        yield TrainingData(
            profile,
            blocks,
            BlockLayout.TIME_RANGES if num_slices > 1 else BlockLayout.ONE_BLOCK,
        )


def _compute_table_stats(rows: DataFrame, covariates: Sequence[str]) -> dict[str, Any]:
    """Compute profile statistics in one aggregation that shuffles one small row per task."""
    values = [column(name).cast("double") for name in covariates]
    event_values = [F.when(F.col("events") > 0, value) for value in values]
    aggregates = {
        "rows": F.count("*"),
        "subjects": F.expr("sum(events + censored)"),
        "events": F.sum("events"),
        "times": F.approx_count_distinct("time", 0.1),
        "min_time": F.min("time"),
        "time_sum": F.expr("sum(double(time) * (events + censored))"),
        "range": F.array(*(F.max(value) - F.min(value) for value in values)),
        "event_range": F.array(
            *(F.max(value) - F.min(value) for value in event_values)
        ),
        "event_sum": F.array(*(F.sum(value * F.col("events")) for value in values)),
    }
    return dict(zip(aggregates, rows.agg(*aggregates.values()).first(), strict=True))


def _compute_stats_from_counts(counts: pa.Table) -> dict[str, Any]:
    """Compute profile statistics from an in-memory table of counts."""
    block = np.array([values.to_numpy() for values in counts.columns], float)
    (time, events, censored), values = (
        block[: len(OUTCOME_COLUMNS)],
        block[len(OUTCOME_COLUMNS) :],
    )
    if not events.any():
        return {"events": 0}
    with np.errstate(invalid="ignore"):
        return {
            "rows": len(time),
            "subjects": (events + censored).sum(),
            "events": events.sum(),
            "times": len(np.unique(time)),
            "min_time": time.min(),
            "time_sum": time @ (events + censored),
            "range": np.ptp(values, axis=1),
            "event_range": np.ptp(values[:, events > 0], axis=1),
            "event_sum": values @ events,
        }
