"""Date and billing month expressions, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column
from cohortlens.functions.text import matches_fully

_ZONE_SUFFIX = r":[0-9.]+ ?(Z|[+-][0-9]{2}(:?[0-9]{2})?) *$"


def billing_year(year_month: ColumnOrName) -> Column:
    """Return the four-digit year Y if the yyyyMM string sorts from `Y01` to `Y12`, else null."""
    text = column(year_month)
    # A five-character prefix that starts and ends with a digit casts to int only if all are digits.
    in_range = (text >= "0") & F.substr(text, F.lit(5)).between("01", "12")
    return F.when(
        in_range, F.floor(F.substring(text, 1, 5).try_cast("int") / 10).cast("int")
    )


def to_month_index(year_month: ColumnOrName) -> Column:
    """Convert a yyyyMM string to months since year 0, or null if it is malformed."""
    text = column(year_month)
    yyyymm = F.when(
        matches_fully(text, "[0-9]{4}(?:0[1-9]|1[0-2])"), text.try_cast("int")
    )
    return F.floor(yyyymm / 100).cast("int") * 12 + yyyymm % 100


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or TIMESTAMP_NTZ as yyyyMM."""
    return F.date_format(column(timestamp).cast("date"), "yyyyMM")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, dropping rows where it is null.

    Avoids `date_trunc`, which converts through the session time zone.
    """
    return F.window(column(timestamp), "1 hour")["start"]


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed between two TIMESTAMP_NTZ values."""
    return (column(end) - column(start)).cast("long")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a TIMESTAMP_NTZ in UTC, or null if it is invalid."""
    text = column(text)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    since_epoch = F.unix_micros(text.try_cast("timestamp_ltz")) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return F.when(text.rlike(_ZONE_SUFFIX), epoch + since_epoch).otherwise(
        text.try_cast("timestamp_ntz")
    )


def utc_timestamp_literal(text: str) -> Column:
    """Convert an ISO 8601 string to a TIMESTAMP_NTZ literal in UTC. Raise ValueError if invalid."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
