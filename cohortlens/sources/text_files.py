"""Read text files in parallel and number their lines in file order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.numbering import add_row_numbers_in_read_order

_SPLIT_KEYS = ["file", "split_start"]


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per `line`, with its `file` and the byte offset `split_start` of its split."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
    )


def first_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first `line` of each non-empty `file`, given unmodified `read_lines` output."""
    first_splits_df = lines_df.filter("split_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    return first_splits_df.groupBy("file").agg(F.min_by("line", "place").alias("line"))


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `row_id` and `line` for all non-header lines, without shuffling them.

    The header is the first line of the first file. Every exact copy of it is dropped, because
    concatenated exports repeat it. `row_id` starts at 0, ordered by file name, then line position.
    """
    lines_df = read_lines(spark, path)
    data_df = lines_df.filter(F.col("line") != F.lit(_read_first_line(lines_df, path)))
    return add_row_numbers_in_read_order(data_df, _SPLIT_KEYS, "row_id").select(
        "row_id", "line"
    )


def _read_first_line(lines_df: DataFrame, path: str) -> str | None:
    # When `content` is not selected, the binaryFile source lists files without opening them.
    listing_df = lines_df.sparkSession.read.format("binaryFile").load(path)
    files_df = listing_df.filter("length > 0").selectExpr("_metadata.file_path AS file")
    while (file_path := files_df.agg(F.min("file")).first()[0]) is not None:
        if first_row := lines_df.filter(
            (F.col("file") == file_path) & (F.col("split_start") == 0)
        ).first():
            return first_row.line
        files_df = files_df.filter(F.col("file") > file_path)
    return None
