"""Iterative numeric aggregation over a cached table, used for model fitting.

Rows are serialised once into Arrow blocks and cached on the executors. Each pass applies a NumPy
kernel to every block and merges the partial results, so only aggregates (sums, minima and maxima)
leave the executors. A lost block is recomputed from its lineage.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps a block, sorted by its first column, to result rows keyed by their first column.
Kernel = Callable[[np.ndarray], np.ndarray]

# Above this task count, partial results are shuffled and merged by key before being collected.
MAX_COLLECTED_TASKS = 16
# Above this task count, an extra shuffle first merges them into sqrt(tasks) groups.
MAX_MERGED_TASKS = 256
_RESULT_SCHEMA = "key double, result binary"


class BlockTable(Protocol):
    """A numeric table stored as blocks of rows."""

    def reduce(self, kernel: Kernel, merge: np.ufunc = np.add) -> np.ndarray:
        """Apply the kernel to each block and merge results into one row per key, sorted by key."""


class SingleBlockTable:
    """A table already known to fit in a single in-memory block."""

    def __init__(self, table: pa.Table) -> None:
        self._block = _to_matrix(_sort_by_first_column(table))

    def reduce(self, kernel: Kernel, merge: np.ufunc = np.add) -> np.ndarray:
        return _merge_by_key(merge, [kernel(self._block)] if len(self._block) else [])


@dataclass(frozen=True)
class _CachedBlockTable:
    packed: DataFrame
    tasks: int

    def reduce(self, kernel: Kernel, merge: np.ufunc = np.add) -> np.ndarray:
        results = self.packed.mapInArrow(
            partial(_apply_kernel, kernel, merge), _RESULT_SCHEMA
        )
        combine = partial(_merge_partial_results, merge)
        if self.tasks > MAX_MERGED_TASKS:
            num_groups = math.isqrt(self.tasks)
            grouped_df = results.withColumn(
                "group", F.spark_partition_id() % num_groups
            )
            results = grouped_df.repartitionById(num_groups, "group").mapInArrow(
                combine, _RESULT_SCHEMA
            )
        if self.tasks > MAX_COLLECTED_TASKS:
            results = results.repartition("key").mapInArrow(combine, _RESULT_SCHEMA)
        return _merge_by_key(
            merge, [np.frombuffer(row.result)[None] for row in results.collect()]
        )


@contextmanager
def cached_blocks(rows: DataFrame, block_rows: int) -> Iterator[BlockTable]:
    """Cache numeric or boolean columns as Arrow blocks, unpersisting them on context exit."""
    blocks_df = rows.mapInArrow(partial(_pack_blocks, block_rows), "block binary")
    blocks_df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield _CachedBlockTable(blocks_df, blocks_df.rdd.getNumPartitions())
    finally:
        blocks_df.unpersist()


def _pack_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= block_rows:
            yield _serialise(pending)
            pending = []
    if pending:
        yield _serialise(pending)


def _serialise(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as writer:
        writer.write_table(_sort_by_first_column(pa.Table.from_batches(batches)))
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _sort_by_first_column(table: pa.Table) -> pa.Table:
    return table.combine_chunks().sort_by(table.column_names[0])


def _to_matrix(table: pa.Table) -> np.ndarray:
    matrix = np.empty(table.shape, order="F")
    for index, values in enumerate(table.columns):
        matrix[:, index] = values.to_numpy()
    return matrix


def _apply_kernel(
    kernel: Kernel, merge: np.ufunc, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers = (block.as_buffer() for batch in batches for block in batch["block"])
    blocks = (_to_matrix(pa.ipc.open_stream(buffer).read_all()) for buffer in buffers)
    return _reduce_partition(merge, map(kernel, blocks))


def _merge_partial_results(
    merge: np.ufunc, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    serialised = (batch["result"].to_pylist() for batch in batches)
    return _reduce_partition(
        merge, (np.stack([np.frombuffer(row) for row in rows]) for rows in serialised)
    )


def _reduce_partition(
    merge: np.ufunc, results: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    acc: list[np.ndarray] = []
    for result in results:
        acc = [_merge_by_key(merge, [*acc, result])]
    for rows in acc:
        yield pa.record_batch(
            {"key": rows[:, 0], "result": [row.tobytes() for row in rows]}
        )


def _merge_by_key(merge: np.ufunc, results: list[np.ndarray]) -> np.ndarray:
    if not results:
        return np.empty((0, 1))
    rows = np.concatenate(results)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    keys, start_indices = np.unique(rows[:, 0], return_index=True)
    return np.column_stack([keys, merge.reduceat(rows[:, 1:], start_indices)])
