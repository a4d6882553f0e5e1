"""Ingest malformed CSV exports, validating each line independently without dropping any.

Spark's CSV reader skips blank lines, repairs unclosed quotes and assumes one column order for all
files. This module reads files as text and parses them with column expressions, using each file's
own header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.operators.cleaning import first_failed_check
from cohortlens.operators.groups import fill_missing_groups
from cohortlens.plans.joins import join_lookup
from cohortlens.plans.literals import create_literal_df
from cohortlens.plans.overlap import run_concurrently
from cohortlens.plans.storage import snapshot_with_count, summary_snapshot
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.csv_types import try_cast_text, normalise_header
from cohortlens.sources.files import validate_overwrite_path
from cohortlens.sources.tables import write_table
from cohortlens.sources.text_files import first_lines, read_lines

OPEN_QUOTE, FIELD_COUNT, BAD_VALUE, OK = STATUSES = (
    "open_quote",
    "field_count",
    "bad_value",
    "ok",
)

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent a stack
# overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
# A file's path and header are roughly the size of this many rows of a narrow lookup table.
_LAYOUT_WEIGHT = 10


@dataclass(frozen=True)
class IngestResult:
    """Output tables and line counts by status. Each data line is either typed or quarantined."""

    typed: DataFrame
    quarantine: DataFrame
    status_counts: DataFrame


def ingest_csv(
    spark: SparkSession,
    input_paths: Sequence[str],
    schema: StructType | str,
    output: str,
) -> IngestResult:
    """Load valid CSV lines into the `typed` table and malformed lines into `quarantine`.

    Lines are validated by `read_validated_lines`, and invalid ones are quarantined unchanged with
    the failure reason. Line counts by status are written to `status_counts` as CSV. A rerun
    overwrites all three outputs. An invalid header, or an output path containing unrelated files,
    fails before anything is written.
    """
    output_paths = [
        f"{output}/{name}" for name in ("typed", "quarantine", "status_counts")
    ]
    for path in output_paths:
        validate_overwrite_path(spark, path)
    typed_path, quarantine_path, counts_path = output_paths

    lines = read_validated_lines(spark, input_paths, schema)
    is_ok = F.col("status") == OK
    typed, quarantine = run_concurrently(
        spark,
        lambda: write_table(lines.filter(is_ok).select("record.*"), typed_path),
        lambda: write_table(lines.filter(~is_ok).drop("record"), quarantine_path),
    )
    written_statuses = quarantine.select("status").union(typed.select(F.lit(OK)))
    observed_counts = written_statuses.groupBy("status").agg(
        F.count("*").alias("line_count")
    )
    all_statuses = create_literal_df(spark, zip(STATUSES), "status string")
    counts = summary_snapshot(fill_missing_groups(observed_counts, all_statuses))
    write_csv(counts, counts_path, ["status"])
    return IngestResult(typed, quarantine, counts)


def read_validated_lines(
    spark: SparkSession, input_paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Return each data `line` with its `file`, validation `status` and, if valid, typed `record`.

    A file's first line is its header, and exact repeats of it are skipped. Headers may use any
    naming style and column order, and may include extra columns. A missing or duplicate schema
    column raises `ValueError`. The status is the first that applies:

    * `open_quote`: a field starts with a quote that does not close at its end;
    * `field_count`: the line has more or fewer fields than its header;
    * `bad_value`: `bad_text` cannot be cast to the type of `bad_column`;
    * `ok`. Empty fields are null. Spaces, and quotes inside an unquoted field, are read literally.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lines = read_lines(spark, input_paths)
    layouts, file_count = _get_file_layouts(lines, struct_type.names)
    joined_df = join_lookup(
        lines.select("file", "line"), layouts, ["file"], file_count * _LAYOUT_WEIGHT
    )

    text_exprs, value_exprs, cast_errors = {}, {}, []
    for index, field in enumerate(struct_type):
        text_col = f"text_{index}"
        value_col = f"value_{index}"
        text_exprs[text_col] = _unquote(
            F.try_element_at("fields", F.col("places")[index])
        )
        value_exprs[value_col] = try_cast_text(F.col(text_col), field.dataType)
        error = F.struct(
            F.lit(field.name).alias("bad_column"), F.col(text_col).alias("bad_text")
        )
        cast_errors.append(F.when(F.isnull(value_col) & F.isnotnull(text_col), error))

    field_count_ok = F.size("fields") == F.col("width")
    checks = {
        OPEN_QUOTE: ~F.isnull("fields"),
        FIELD_COUNT: field_count_ok,
        BAD_VALUE: F.isnull("fault"),
    }
    record_cols = (
        F.col(col).alias(name)
        for col, name in zip(value_exprs, struct_type.names, strict=True)
    )
    record = F.when(F.col("status") == OK, F.struct(*record_cols)).alias("record")
    validation_result = F.struct("status", "fault.bad_column", "fault.bad_text", record)
    return (
        joined_df.filter("line != header")
        .withColumn("fields", _split_fields(F.col("line")))
        .withColumns(text_exprs)
        .withColumns(value_exprs)
        .withColumn("fault", F.when(field_count_ok, F.coalesce(*cast_errors)))
        .withColumn("status", F.coalesce(first_failed_check(checks), F.lit(OK)))
        # The generator blocks predicate pushdown. A pushed-down filter would inline all the steps
        # above for every column, generating more code than the JVM can compile.
        .select("file", "line", F.inline(F.array(validation_result)))
    )


def _get_file_layouts(lines: DataFrame, names: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the layout of each file and the number of files.

    A layout is the `header`, its field count (`width`) and the positions of `names` (`places`).
    """
    raw_names = F.coalesce(_split_fields(F.col("line")), F.array())
    normalised_names = F.transform(
        raw_names, lambda name: F.regexp_replace(F.lower(name), r'["\s_-]', "")
    )
    headers, file_count = snapshot_with_count(
        first_lines(lines).withColumn("keys", normalised_names)
    )

    def occurs_once(name: str) -> Column:
        return (
            F.size("keys") - F.size(F.array_remove("keys", normalise_header(name))) == 1
        )

    unresolved_name = first_failed_check({name: occurs_once(name) for name in names})
    if (
        invalid := headers.select("file", "line", unresolved_name.alias("name"))
        .dropna()
        .first()
    ):
        raise ValueError(
            f"expected one column {invalid.name!r}, but the header of {invalid.file} is {invalid.line}"
        )
    positions = F.array(
        *(
            F.array_position("keys", normalise_header(name)).cast("int")
            for name in names
        )
    )
    layout = (
        F.col("line").alias("header"),
        F.size("keys").alias("width"),
        positions.alias("places"),
    )
    return headers.select("file", *layout), file_count


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if a quote is unclosed."""
    terminated_line = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"),
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )
