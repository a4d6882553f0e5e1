"""Exact deduplication against a persistent digest index, using only DataFrame operations.

Text comparison is ASCII case-insensitive, and null text is treated as an empty string.
"""

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import (
    salted_join,
    select_rows_by_key,
    row_key,
    get_shuffle_partitions,
    sanitize_text,
)
from cohortlens.plans.storage import snapshot
from cohortlens.sources.files import list_directory

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKETS_FOLDER = "buckets-"
_ENTRY_SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of `text` after lowercasing ASCII letters."""
    text = sanitize_text()
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()))
    return F.unhex(F.sha2(lowercased, 256))


class DigestIndex:
    """A persistent index of text digests, stored as a table bucketed and sorted by digest.

    Each new batch is repartitioned to match the buckets and sort-merge joined against them, so the
    index is never shuffled or rewritten. A text is kept from the first batch that contains it.
    Within that batch, the row with the largest id is kept; null ids sort lowest, and identical
    rows are reduced to one.

    Reopening `folder` in any session loads the index with its original bucket count. Batches must
    be added sequentially. Adding the same rows under the same `batch` name is idempotent: it
    returns the same result and appends nothing, so a failed job is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        bucket_dirs = [
            name
            for name in list_directory(spark, folder)
            if name.startswith(_BUCKETS_FOLDER)
        ]
        if bucket_dirs:
            buckets = int(bucket_dirs[0].removeprefix(_BUCKETS_FOLDER))
        self.buckets = buckets or get_shuffle_partitions(spark)
        location = f"{folder.rstrip('/')}/{_BUCKETS_FOLDER}{self.buckets}"
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_ENTRY_SCHEMA}) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets:d} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return one row per indexed text: `digest`, `keep_id` (the kept row's id) and `batch`."""
        return self._spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return rows whose `digest` is not in the index, using a bucketed sort-merge anti-join."""
        indexed_digests = self.entries().select("digest").hint("merge")
        return digests.repartition(self.buckets, "digest").join(
            indexed_digests, "digest", "left_anti"
        )

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Index a batch and return one result row per input row; an empty batch returns no rows.

        The columns are `doc_id`, `keep_id` (the row kept for this text, possibly from an earlier
        batch), `group_size` (the number of rows in this batch with the text), `kept` and `digest`.
        """
        rows, groups = self._append(docs, batch)
        return salted_join(rows, groups, "digest", spread="serial").select(
            F.col("key.doc_id").cast("long").alias("doc_id"),
            "keep_id",
            "group_size",
            (F.col("is_new") & (F.col("serial") == F.col("best.serial"))).alias("kept"),
            "digest",
        )

    def keep_new(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Index a batch and return its new, deduplicated rows with all their columns."""
        _, groups = self._append(docs, batch)
        return select_rows_by_key(docs, groups.filter("is_new").select("best.key"))

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new folder, compacting the per-batch files into one per bucket."""
        target = DigestIndex(self._spark, folder, buckets or self.buckets)
        target.unseen(self.entries()).write.insertInto(target._table)
        return target

    def _append(
        self, docs: DataFrame, batch: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Insert new digests; return the per-row digests and their groups joined to the index."""
        batch_name = F.lit(batch or uuid.uuid4().hex)
        rows = snapshot(
            docs.select(
                row_key().alias("key"),
                F.monotonically_increasing_id().alias("serial"),
                text_digest().alias("digest"),
            )
        )
        best_row = F.max(F.struct("key", "serial")).alias("best")
        # Without this snapshot, Spark may join before aggregating, sending all duplicates to one task.
        groups = snapshot(
            rows.groupBy("digest").agg(best_row, F.count("*").alias("group_size"))
        )
        candidates = groups.select(
            "digest", F.col("best.key.doc_id").cast("long"), batch_name
        )
        self.unseen(candidates).write.insertInto(self._table)
        entries = self.entries().select(
            "digest", "keep_id", (F.col("batch") == batch_name).alias("is_new")
        )
        return rows, groups.repartition(self.buckets, "digest").join(
            entries.hint("merge"), "digest"
        )
