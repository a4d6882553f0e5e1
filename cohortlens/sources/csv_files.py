"""Read and write CSV with headers, using RFC 4180 quoting so that arbitrary text round-trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.names import ColumnOrName, quoted
from cohortlens.sources.csv_types import infer_schema, cast_to_schema
from cohortlens.sources.files import validate_overwrite_path

BYTE_ORDER_MARK = "\ufeff"

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 1_000_000,
}
# Spark zero-pads part file numbers to five digits, so more partitions would not sort by file name.
_MAX_ORDERED_TASKS = 100_000


def get_read_options(multiline: bool) -> dict[str, object]:
    """Return the CSV reader options shared by batch and streaming reads."""
    # In multiline mode, a quote closing mid-field means other records were parsed into that field.
    strict_options = {"unescapedQuoteHandling": "RAISE_ERROR"} if multiline else {}
    return {**_DIALECT_OPTIONS, "multiLine": multiline, **strict_options}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Read CSV files with headers, treating empty fields as null.

    Columns in `schema` are resolved by name, as in `cast_to_schema`, and must be in the same order
    in all files. Without a schema, types are inferred from all values at the cost of a scan.

    By default each line is one record, so an unbalanced quote corrupts only that record. With
    `multiline`, quoted values may contain line breaks; files are then not splittable, and an
    unclosed quote raises an error.
    """
    raw_df = read_csv_as_text(spark, path, multiline, same_headers=schema is not None)
    return cast_to_schema(
        raw_df, infer_schema(raw_df) if schema is None else schema, keep_unreadable
    )


def read_csv_as_text(
    spark: SparkSession, path: str, multiline: bool = False, same_headers: bool = False
) -> DataFrame:
    """Read CSV files with all columns as strings. With `same_headers`, a header mismatch fails."""
    if multiline:
        _check_balanced_quotes(spark, path)
    reader = spark.read.options(
        **get_read_options(multiline), enforceSchema=not same_headers
    )
    return strip_byte_order_mark(reader.csv(path))


def strip_byte_order_mark(texts: DataFrame) -> DataFrame:
    """Remove any byte order mark (BOM) that was read as part of the first column name."""
    return texts.toDF(*(name.removeprefix(BYTE_ORDER_MARK) for name in texts.columns))


def write_csv(
    rows: DataFrame,
    path: str,
    order: Sequence[ColumnOrName] = (),
    byte_order_mark: bool = False,
) -> None:
    """Write a directory of UTF-8 CSV files with headers, overwriting any previous output.

    Values are preserved, except that empty strings are written like nulls and line breaks are
    normalised to LF. With `order`, rows are globally sorted when the files are read in name order.
    With `byte_order_mark`, each file starts with a BOM so that spreadsheets detect UTF-8.
    """
    spark = rows.sparkSession
    validate_overwrite_path(spark, path)
    if (
        order
        and int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_ORDERED_TASKS
    ):
        rows = rows.repartitionByRange(_MAX_ORDERED_TASKS, *order).sortWithinPartitions(
            *order
        )
    elif order:
        rows = rows.orderBy(*order)
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    rows = rows.withColumns(
        {name: _normalise_newlines(quoted(name)) for name in string_cols}
    )
    if byte_order_mark:
        rows = rows.toDF(BYTE_ORDER_MARK + rows.columns[0], *rows.columns[1:])
    rows.write.options(**_DIALECT_OPTIONS, **_WRITE_OPTIONS).csv(path, mode="overwrite")


def _check_balanced_quotes(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if a file has an unclosed quote (an odd count at field boundaries)."""
    quote_count_sql = """regexp_count(replace(value, '""'), '(?<![^,])"|"(?![^,])')"""
    lines = spark.read.text(path).filter(F.col("value").contains('"'))
    counts = lines.groupBy("_metadata.file_path").agg(
        F.expr(f"sum({quote_count_sql}) AS quotes")
    )
    if unbalanced := counts.filter("quotes % 2 = 1").first():
        raise ValueError(f"a quote is never closed in {unbalanced.file_path}")


def _normalise_newlines(column_sql: str) -> Column:
    return F.expr(rf"replace(replace({column_sql}, '\r\n', '\n'), '\r', '\n')")
