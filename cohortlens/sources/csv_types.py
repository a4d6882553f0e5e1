"""Schema inference and type casting for string columns."""

from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cohortlens.functions.dates import parse_utc_timestamp
from cohortlens.functions.names import column, quoted, snake_case
from cohortlens.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from cohortlens.operators.cells import label_by_position, cells

UNREADABLE_COLUMN = "unreadable"
_INITIAL_SAMPLE_ROWS = 1000


class _ValueKind(IntFlag):
    BIGINT = auto()
    HUGE_INTEGER = auto()
    FRACTION = auto()
    BOOLEAN = auto()
    DATE = auto()
    INSTANT = auto()
    TEXT = auto()
    INTEGER = BIGINT | HUGE_INTEGER
    NUMBER = INTEGER | FRACTION


_ISO_8601_PATTERN = (
    r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:?\d\d)?)?"
)
_VALUE_KIND_SQL = rf"""CASE
    WHEN %(value)s RLIKE r'\A{INTEGER_PATTERN}\z'
        THEN nvl2(try_cast(%(value)s AS BIGINT), {_ValueKind.BIGINT}, {_ValueKind.HUGE_INTEGER})
    WHEN %(value)s RLIKE r'\A(?:{DECIMAL_PATTERN}|(?i:nan|[+-]?inf(?:inity)?))\z'
        THEN {_ValueKind.FRACTION}
    WHEN lower(%(value)s) IN ('true', 'false') THEN {_ValueKind.BOOLEAN}
    WHEN %(value)s RLIKE r'\A{_ISO_8601_PATTERN}\z' AND try_cast(%(value)s AS TIMESTAMP_NTZ) IS NOT NULL
        THEN if(contains(%(value)s, ':'), {_ValueKind.INSTANT}, {_ValueKind.DATE})
    WHEN %(value)s IS NOT NULL THEN {_ValueKind.TEXT}
END"""
# Order matters: a column gets the first type whose bitmask covers all of its value kinds.
_KIND_TO_SPARK_TYPE = {
    _ValueKind.BIGINT: "bigint",
    _ValueKind.INTEGER: "string",
    _ValueKind.NUMBER: "double",
    _ValueKind.BOOLEAN: "boolean",
    _ValueKind.DATE: "date",
    _ValueKind.DATE | _ValueKind.INSTANT: "timestamp_ntz",
}
_NUMERIC_KIND_NAMES = {_ValueKind.INTEGER: "integer", _ValueKind.NUMBER: "double"}


def cast_to_schema(
    df: DataFrame, schema: StructType | str, keep_unreadable: bool = False
) -> DataFrame:
    """Select and cast string columns to `schema`, matching names regardless of naming style.

    Values that fail to cast become null. With `keep_unreadable`, an extra `unreadable` column maps
    each failed column name to its raw value, and is null for rows with no cast errors.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_cols = {
        field.name: column(_resolve_header(field.name, df.columns))
        for field in struct_type
    }
    typed_cols = {
        field.name: try_cast_text(raw_cols[field.name], field.dataType)
        for field in struct_type
    }
    if keep_unreadable:
        invalid_values = (
            F.when(value.isNull(), raw_cols[name]) for name, value in typed_cols.items()
        )
        invalid_by_name = F.map_from_arrays(
            F.lit(list(typed_cols)), F.array(*invalid_values)
        )
        cast_errors = F.map_filter(invalid_by_name, lambda _, text: text.isNotNull())
        typed_cols[UNREADABLE_COLUMN] = F.when(F.size(cast_errors) > 0, cast_errors)
    return df.select(*(value.alias(name) for name, value in typed_cols.items()))


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Classify each string column as `integer`, `double` or `string` based on all its values.

    This is stricter than Spark's inference, which treats `7d` or a padded number as a double.
    """
    return _classify_columns(df, _NUMERIC_KIND_NAMES)


def infer_schema(df: DataFrame) -> StructType:
    """Infer a schema from all values, detecting numbers, booleans and ISO 8601 dates and times.

    Integer columns that overflow bigint remain strings to avoid losing precision.
    """
    inferred_types = sorted(_classify_columns(df, _KIND_TO_SPARK_TYPE).collect())
    return StructType(
        [StructField(name, DataType.fromDDL(ddl)) for _, name, ddl, _ in inferred_types]
    )


def normalise_header(name: str) -> str:
    """Normalise a column name for matching, ignoring case and separators."""
    return snake_case(name).replace("_", "")


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null where the cast fails."""
    if isinstance(data_type, TimestampNTZType):
        return parse_utc_timestamp(text)
    if isinstance(data_type, IntegralType):
        # Integers converted to floating point upstream are exported as e.g. `17850.0`.
        text = F.when(
            text.contains("."), F.regexp_replace(text, r"\.0*\z", "")
        ).otherwise(text)
    return text.try_cast(data_type)


def _resolve_header(name: str, headers: list[str]) -> str:
    matches = [
        header
        for header in headers
        if normalise_header(header) == normalise_header(name)
    ]
    if name not in headers and len(matches) != 1:
        raise ValueError(
            f"expected one column {name!r}, but the header has {', '.join(headers)}"
        )
    return name if name in headers else matches[0]


def _classify_columns(df: DataFrame, type_names: dict[_ValueKind, str]) -> DataFrame:
    """Return each column's non-null count and first compatible type in `type_names`, or `string`.

    A single plain text value makes a column a string. Sampling the first rows identifies nearly
    all such columns, so only the rest need every value matched against the patterns.
    """
    sample_cells = cells(df.limit(_INITIAL_SAMPLE_ROWS), df.columns, "string")
    text_cells = sample_cells.filter(
        f"{_VALUE_KIND_SQL % {'value': 'value'}} = {_ValueKind.TEXT}"
    )
    text_positions = text_cells.agg(F.collect_set("column_position")).first()[0]

    def build_stats_sql(position: int, name: str) -> str:
        kinds = (
            _ValueKind.TEXT
            if position in text_positions
            else f"bit_or({_VALUE_KIND_SQL % {'value': name}})"
        )
        return f"({kinds} AS kinds, count({name}) AS filled)"

    stats_sql = ", ".join(
        build_stats_sql(i, quoted(name)) for i, name in enumerate(df.columns)
    )
    cases = (
        f"WHEN found.kinds | {mask} = {mask} THEN '{name}'"
        for mask, name in type_names.items()
    )
    return (
        df.selectExpr(f"array({stats_sql}) AS found")
        .selectExpr("posexplode(found) AS (column_position, found)")
        .select(
            "column_position",
            label_by_position(df.columns).alias("column_name"),
            F.expr(f"CASE {' '.join(cases)} ELSE 'string' END AS inferred_kind"),
            F.col("found.filled").alias("filled_count"),
        )
    )
