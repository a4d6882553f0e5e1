"""String expressions for field extraction, title matching and label encoding."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.names import ColumnOrName, column


def split_field(line: ColumnOrName, index: int, separator: str = ",") -> Column:
    """Return the field at a zero-based index, or null if out of range. Quoting is not supported."""
    line = column(line)
    # Unlike `split`, `substring_index` operates on bytes and does not allocate an array.
    field = F.substring_index(
        F.substring_index(line, separator, index + 1), separator, -1
    )
    return (
        F.when(F.substring_index(line, separator, index) != line, field)
        if index
        else field
    )


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def contains_keyword(text: ColumnOrName, keyword: str) -> Column:
    """Check whether the text contains the keyword as a case-insensitive substring."""
    return F.lower(column(text)).contains(keyword.lower())


def matches_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regular expression matches anywhere in the lowercased text."""
    return F.lower(column(text)).rlike(pattern)


def map_labels(label: ColumnOrName, codes: Mapping[str, object]) -> Column:
    """Map labels to codes by exact match. Unmapped labels become null."""
    label = column(label)
    return F.coalesce(*(F.when(label == name, code) for name, code in codes.items()))
