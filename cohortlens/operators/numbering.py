"""Consecutive row numbering for DataFrames of any size.

All variants number rows within bounded chunks and then offset each chunk by the row count of the
preceding chunks, so no single task has to process a large table in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName
from cohortlens.plans.joins import can_broadcast
from cohortlens.plans.ordered import OrderedTable, get_num_slices
from cohortlens.plans.storage import snapshot_with_count, snapshot

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33
# Unique positions that differ only in this many low bits form a chunk of at most 65,536 rows.
_CHUNK_BITS = 16


def add_row_numbers(
    df: DataFrame, sort_cols: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Number rows in `sort_cols` order. Ties get consecutive numbers, however many there are."""
    snapshot_df, row_count = snapshot_with_count(df)
    num_partitions = get_num_slices(df.sparkSession, row_count)
    if num_partitions == 1:
        sorted_df = snapshot_df.coalesce(1).sortWithinPartitions(*sort_cols)
        return sorted_df.withColumn(output_col, F.monotonically_increasing_id() + start)
    partitioned_df = (
        snapshot_df.withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *sort_cols, "_copy")
        .sortWithinPartitions(*sort_cols)
        .withColumn("_range", F.spark_partition_id())
        .drop("_copy")
    )
    return add_row_numbers_in_read_order(
        partitioned_df, ["_range"], output_col, start
    ).drop("_range")


def add_row_numbers_in_read_order(
    df: DataFrame, chunk_cols: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Number rows by `chunk_cols`, then by read order within each chunk.

    Each chunk must be a contiguous range of rows in one partition, such as a file split.
    """
    snapshot_df = snapshot(df.withColumn(output_col, F.monotonically_increasing_id()))
    # An id's high bits encode its partition, so join on ids to avoid transferring the chunk keys.
    offsets_df = _compute_chunk_offsets(
        snapshot_df, chunk_cols, F.min(output_col), start
    ).drop(*chunk_cols)
    join_condition = F.expr(
        f"shiftright({output_col}, {ROW_BITS}) = shiftright(_first, {ROW_BITS}) "
        f"AND {output_col} - _first BETWEEN 0 AND _size - 1"
    )
    return _apply_chunk_offsets(
        snapshot_df.join(offsets_df, join_condition), output_col
    )


def add_row_numbers_by_position(
    df: DataFrame, position_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Number rows by a unique, non-null integer column that may have gaps.

    Uniqueness bounds the chunk size, so the input does not need to be sampled or materialised.
    """
    chunked_df = df.withColumn("_chunk", F.shiftright(position_col, _CHUNK_BITS))
    local_row_number = F.row_number().over(
        Window.partitionBy("_chunk").orderBy(position_col)
    )
    offsets_df = _compute_chunk_offsets(chunked_df, ["_chunk"], F.lit(1), start)
    return _apply_chunk_offsets(
        chunked_df.withColumn(output_col, local_row_number).join(offsets_df, "_chunk"),
        output_col,
    ).drop("_chunk")


def _compute_chunk_offsets(
    df: DataFrame, chunk_cols: Sequence[str], local_start: Column, start: int
) -> DataFrame:
    """Compute each chunk's offset from local row numbers (starting at `local_start`) to global."""
    sizes_df = df.groupBy(*chunk_cols).agg(
        F.count("*").alias("_size"), local_start.alias("_first")
    )
    running_totals = OrderedTable.of(sizes_df, chunk_cols).with_running_sums(
        {"_through": F.col("_size")}
    )
    offsets_df = running_totals.rows.selectExpr(
        *sizes_df.columns, f"_through - _size - _first + {start:d} AS _shift"
    )
    return (
        F.broadcast(offsets_df)
        if can_broadcast(offsets_df, running_totals.size)
        else offsets_df
    )


def _apply_chunk_offsets(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_first", "_size", "_shift"
    )
