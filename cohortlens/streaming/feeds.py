"""Read incoming files as a stream and run streaming queries over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.functions.names import column
from cohortlens.plans.storage import is_local
from cohortlens.sources.csv_files import get_read_options, strip_byte_order_mark
from cohortlens.sources.csv_types import cast_to_schema
from cohortlens.sources.files import has_files, is_file

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SUMMARY_PARTITIONS = 4


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source and its trigger settings.

    `path` is a directory, a glob pattern or a single file, in `parquet` or `csv` format. Without a
    trigger `interval` such as "1 minute", a run processes the available files and stops.
    `files_per_batch` splits a backlog into separately committed micro-batches. With `multiline`,
    quoted CSV values may contain line breaks, and an unclosed quote that spans other records fails
    the stream.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None
    multiline: bool = False

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema, in a cloned session.

        The clone inherits the caller's configuration and can be changed without affecting other
        queries. CSV column order comes from the header of the existing files, or from the schema
        if there are none. A file with a different header fails the stream.
        """
        session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        reader = session.readStream.format(self.file_format)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # File streams only accept directories and globs, so convert a single file path to a glob.
        path = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if is_file(spark, self.path)
            else self.path
        )
        if self.file_format != "csv":
            return reader.schema(schema).load(path)

        options, column_names = (
            get_read_options(self.multiline),
            StructType.fromDDL(schema).names,
        )
        if has_files(spark, path):
            column_names = session.read.options(**options).csv(path).columns
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
        raw_df = strip_byte_order_mark(
            reader.options(**options, enforceSchema=False).load(path)
        )
        return cast_to_schema(
            raw_df.filter(_assert_quotes_closed(raw_df)) if self.multiline else raw_df,
            schema,
        )

    def run(self, writer: DataStreamWriter, output_path: str) -> None:
        """Run a streaming query, resuming from the checkpoint under `output_path`."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{output_path}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
        output_path: str,
    ) -> None:
        """Run a stream derived from `read`, passing each micro-batch and its ID to `write_batch`."""
        _configure_state_store(stream_df.sparkSession, output_mode)
        self.run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
            output_path,
        )


def _configure_state_store(session: SparkSession, output_mode: str) -> None:
    """Choose the state store provider, unless already set, and cap the state partition count.

    Update-mode queries accept arbitrarily late rows, so their state is unbounded and belongs on
    disk. Partitions are capped because each one writes state files in every micro-batch.
    Complete-mode results are small regardless of stream size, and local mode gains nothing from
    more partitions than cores.
    """
    if output_mode == "update" and session.conf.get(STATE_STORE_SETTING, None) is None:
        session.conf.set(STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        session.conf.set(_CHANGELOG_CHECKPOINTING_SETTING, True)
    configured_partitions = max_partitions = int(
        session.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    )
    if output_mode == "complete":
        max_partitions = _SUMMARY_PARTITIONS
    elif is_local(session):
        max_partitions = session.sparkContext.defaultParallelism
    session.conf.set(
        _SHUFFLE_PARTITIONS_SETTING, min(configured_partitions, max_partitions)
    )


def _assert_quotes_closed(raw_df: DataFrame) -> Column:
    """Return a predicate that raises an error on an unclosed quote and is otherwise true.

    A quote is considered unclosed if a record's last non-null value contains a line break followed
    by enough fields for a full record.
    """
    last_value = F.coalesce(*map(column, reversed(raw_df.columns)))
    has_unclosed_quote = last_value.rlike(
        rf"\n(?:[^,\n]*,){{{len(raw_df.columns) - 1}}}"
    )
    error_message = F.concat(
        F.lit("a quote is never closed before "), F.substring(last_value, 1, 80)
    )
    return F.when(has_unclosed_quote, F.raise_error(error_message).isNull()).otherwise(
        True
    )
