"""Running sums without a global window.

A window over a whole table, or over one large group, runs in a single task. To avoid this, the
table is range-partitioned into slices by its sort order. Running sums are computed within each
slice and then offset by the totals of the preceding slices.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.plans.joins import join_null_safe
from cohortlens.plans.storage import snapshot_with_count, get_rows_per_task, snapshot

SLICE_COLUMN = "_slice"


def get_num_slices(spark: SparkSession, row_count: int) -> int:
    """Return the slice count: one if the rows fit in a task, otherwise at least one per core.

    The result is capped at sqrt(`row_count`) / 2, so that even a cross join of the slices is
    smaller than the input. For example, 10^12 rows give slices of two million rows.
    """
    required_tasks = math.ceil(row_count / get_rows_per_task(spark))
    if required_tasks <= 1:
        return 1
    return max(
        1,
        min(
            max(required_tasks, spark.sparkContext.defaultParallelism),
            math.isqrt(row_count) // 2,
        ),
    )


@dataclass(frozen=True)
class OrderedTable:
    """A table range-partitioned by (`by`, `order`), with the slice index in `SLICE_COLUMN`."""

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    size: int
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ) -> "OrderedTable":
        """Count and range-partition `df`. Ties share a slice, so aggregate large ties first."""
        snapshot_df, row_count = snapshot_with_count(
            df.withColumn(SLICE_COLUMN, F.lit(0))
        )
        num_slices = get_num_slices(df.sparkSession, row_count)
        if num_slices > 1:
            # Range bounds are sampled, so checkpoint to keep them the same for every reader.
            partitioned_df = snapshot_df.repartitionByRange(
                num_slices, *group_by, *order_by
            )
            sliced_df = partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
            snapshot_df = snapshot(sliced_df.sortWithinPartitions(*group_by, *order_by))
        return cls(snapshot_df, tuple(group_by), tuple(order_by), row_count, num_slices)

    def with_running_sums(
        self, values: Mapping[str, Column], descending: bool = False
    ) -> "OrderedTable":
        """Add a per-group running sum of each value, including the current row.

        Nulls count as 0. With `descending`, the sums accumulate in reverse sort order.
        """
        direction = F.desc if descending else F.asc
        running_window = (
            Window.partitionBy(SLICE_COLUMN, *self.by)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        terms = {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
        local_sums = {
            name: F.sum(term).over(running_window) for name, term in terms.items()
        }
        if self.slices == 1:
            return replace(self, rows=self.rows.withColumns(local_sums))

        offset_window = (
            Window.partitionBy(*self.by)
            .orderBy(direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_cols = {name: f"_carried_{name}" for name in terms}
        # At most one group spans each slice boundary, so there are fewer offset rows than slices.
        # Summing in window order makes each total round exactly like its slice's last running sum.
        offsets_df = (
            self.rows.sortWithinPartitions(*map(direction, self.order))
            .groupBy(SLICE_COLUMN, *self.by)
            .agg(
                *(F.sum(term).alias(offset_cols[name]) for name, term in terms.items())
            )
            .withColumns(
                {
                    offset: F.sum(offset).over(offset_window)
                    for offset in offset_cols.values()
                }
            )
            .dropna(how="all", subset=list(offset_cols.values()))
        )
        joined_df = join_null_safe(
            self.by_slice().withColumns(local_sums),
            F.broadcast(offsets_df),
            [SLICE_COLUMN, *self.by],
            "left",
        )
        running_sums = {
            name: F.coalesce(offset, F.lit(0)) + F.col(name)
            for name, offset in offset_cols.items()
        }
        return replace(
            self, rows=joined_df.withColumns(running_sums).drop(*offset_cols.values())
        )

    def by_slice(self) -> DataFrame:
        """Return the rows with exactly one slice per partition."""
        return (
            self.rows.repartitionById(self.slices, SLICE_COLUMN)
            if self.slices > 1
            else self.rows
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "OrderedTable":
        """Add columns computed from row-level expressions."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))
