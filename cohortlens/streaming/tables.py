"""Versioned Parquet tables with exactly-once streaming updates.

Each batch writes its own version directory, named by batch ID, containing a full snapshot, the
changed rows, or all rows appended since an earlier batch. A batch replayed after a crash overwrites
the same directory, and readers skip uncommitted versions. Once a later batch has committed,
compacted versions are never read again and can be left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.operators.ranking import top_k
from cohortlens.sources.files import exists, list_directory

_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since-"


@dataclass(frozen=True)
class BatchTable:
    """A versioned table in `folder`. If `keys` are set, newer rows replace older ones by key."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    keys: Sequence[str] = ()
    compact_every: int = 32

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows as a full snapshot that replaces the table's contents."""
        self._write(rows, batch_id, _WHOLE)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows to a table without keys.

        Compaction is tiered: every `compact_every` versions spanning the same number of batches
        are merged into one. Read and write amplification therefore grow only logarithmically with
        the number of batches.
        """
        span = 1
        while (batch_id + 1) % (next_span := span * max(self.compact_every, 2)) == 0:
            span = next_span
        if span == 1:
            self._write(rows, batch_id, _CHANGES)
            return
        first_batch_id = batch_id + 1 - span
        versions_to_compact = [
            name
            for name in self._live_versions(batch_id)
            if name >= _version(first_batch_id, "")
        ]
        existing_df = self._scan(versions_to_compact).drop("_version")
        self._write(
            rows.unionByName(existing_df), batch_id, f"{_SINCE}{first_batch_id}"
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key.

        Most batches write only the changed rows. Every `compact_every` batches, the changes are
        compacted into a full snapshot to keep reads cheap.
        """
        previous_versions = self._live_versions(before=batch_id)
        if not previous_versions:
            self.replace(rows, batch_id)
        elif len(previous_versions) < self.compact_every:
            self._write(rows, batch_id, _CHANGES)
        else:
            updates_df = rows.withColumn(
                "_version", F.lit(_version(batch_id, _CHANGES))
            )
            self.replace(
                self._latest(updates_df.unionByName(self._scan(previous_versions))),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        versions = self._live_versions()
        df = self._scan(versions)
        return (
            self._latest(df) if self.keys and len(versions) > 1 else df.drop("_version")
        )

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.folder}/{_version(batch_id, kind)}", mode="overwrite")

    def _live_versions(self, before: int | None = None) -> list[str]:
        """List the committed versions that have not been superseded, newest first."""
        versions = []
        for name in reversed(list_directory(self.spark, self.folder)):
            batch_id, _, kind = name.partition("-")
            is_before_cutoff = before is None or int(batch_id) < before
            if is_before_cutoff and exists(
                self.spark, f"{self.folder}/{name}/_SUCCESS"
            ):
                versions.append(name)
                if kind == _WHOLE:
                    break
                if kind.startswith(_SINCE):
                    before = int(kind.removeprefix(_SINCE))
        return versions

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        paths = (f"{self.folder}/{name}" for name in versions)
        version = F.expr("split_part(_metadata.file_path, '/', -2)")
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("_version", version)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return top_k(rows, [F.desc("_version")], 1, self.keys).drop("_version", "place")


def _version(batch_id: int, kind: str) -> str:
    return f"{batch_id:012d}-{kind}"
